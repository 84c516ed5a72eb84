"""Update case details in the registry from the status log."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from tallyworks.cases.columns import CASE_ID, FETCHED_AT, PAYLOAD
from tallyworks.cases.payloads import (
    DETAIL_COLUMNS,
    extract_case_fields,
    get_latest_payloads,
)
from tallyworks.functions.dates import start_of_day, timestamp_ntz_literal


def apply_latest_payloads(
    cases_df: DataFrame, log_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Overwrite each case's details with the values in its latest payload, including nulls, if it is parseable.

    Adds ``status_fetched_at``, the payload and a ``refreshed`` flag. Log rows for unregistered
    cases are ignored. With ``how="inner"``, cases without a payload are dropped.
    """
    updates_df = extract_case_fields(get_latest_payloads(log_df)).select(
        col(CASE_ID).alias("id"),
        col(FETCHED_AT).alias("status_fetched_at"),
        PAYLOAD,
        when(col("readable"), struct(*DETAIL_COLUMNS)).alias("_new"),
    )
    new_details = col("_new")
    is_refreshed = new_details.isNotNull()
    detail_exprs = {
        name: when(is_refreshed, new_details[name]).otherwise(col(name))
        for name in DETAIL_COLUMNS
    }
    # Force a sort-merge join: both sides grow with the registry but compress so well that Spark would broadcast them.
    joined_df = cases_df.join(updates_df.hint("merge"), "id", how)
    return joined_df.withColumns({**detail_exprs, "refreshed": is_refreshed}).drop(
        "_new"
    )


def has_unparseable_payload() -> Column:
    """Return a predicate for cases where ``apply_latest_payloads`` found a payload but could not parse it."""
    return isnotnull("status_fetched_at") & ~col("refreshed")


def refresh_cases(cases_df: DataFrame, log_df: DataFrame, now: datetime) -> DataFrame:
    """Apply the latest payloads and set each refreshed case's update timestamp to ``now``, even if nothing changed."""
    updated_at = when(col("refreshed"), timestamp_ntz_literal(now)).otherwise(
        col("ultima_atualizacao")
    )
    return apply_latest_payloads(cases_df, log_df).withColumn(
        "ultima_atualizacao", updated_at
    )


def get_cases_as_of(cases_df: DataFrame, log_df: DataFrame, day: date) -> DataFrame:
    """Return a point-in-time snapshot by applying the latest payloads fetched by the end of ``day``."""
    return apply_latest_payloads(
        cases_df,
        log_df.filter(
            col(FETCHED_AT)
            < timestamp_ntz_literal(start_of_day(day + timedelta(days=1)))
        ),
    )
