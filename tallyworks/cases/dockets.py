"""Extract dockets, the lists of procedural steps, from case payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
)

from tallyworks.cases import schemas
from tallyworks.cases.columns import CASE_ID, CUSTOMER_ID, FETCHED_AT, CASE_NUMBER
from tallyworks.cases.payloads import DOCUMENT, get_latest_payloads, parse_payload
from tallyworks.functions.json import scalar_text
from tallyworks.functions.numbers import parse_integer
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize


def _parse_docket(log_df: DataFrame) -> DataFrame:
    """Keep log rows with a parseable payload and add their entry array, if any, as ``docket``."""
    parsed_df = parse_payload(log_df, schemas.DOCKET_SCHEMA).filter(isnotnull(DOCUMENT))
    return parsed_df.withColumn("docket", col(DOCUMENT)["movimentos"])


def _entry_columns(entry: Column) -> list[Column]:
    return [
        scalar_text(entry["nome"]).alias("nome"),
        parse_integer(scalar_text(entry["codigo"])).alias("codigo"),
        scalar_text(entry["dataHora"]).alias("data_hora"),
        scalar_text(entry["orgaoJulgador"]["nome"]).alias("orgao_nome"),
    ]


def join_status_to_cases(statuses_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Add the case number and customer id to statuses (one row per case), dropping unregistered cases."""
    return statuses_df.join(
        cases_df.select(col("id").alias(CASE_ID), CASE_NUMBER, CUSTOMER_ID), CASE_ID
    )


def get_latest_entry(entries: Column) -> Column:
    """Return the entry with the greatest ``dataHora``, compared as a string.

    Missing values sort lowest, and ties go to the first entry in the array.
    """

    def sort_key(entry: Column, index: Column) -> Column:
        return struct(
            coalesce(scalar_text(entry["dataHora"]), lit("")),
            (-index).alias("earliness"),
        )

    return get(entries, -array_max(transform(entries, sort_key))["earliness"])


def latest_docket_entries(cases_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the most recent entry in each case's latest payload, or nulls if the payload has no docket."""
    return (
        _parse_docket(join_status_to_cases(get_latest_payloads(log_df), cases_df))
        .withColumn("entry", get_latest_entry(col("docket")))
        .select(CASE_ID, CASE_NUMBER, FETCHED_AT, *_entry_columns(col("entry")))
    )


def explode_docket_entries(cases_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return one row per docket entry in each case's latest payload, with its array position."""
    return (
        _parse_docket(join_status_to_cases(get_latest_payloads(log_df), cases_df))
        .select(
            CASE_ID,
            CASE_NUMBER,
            CUSTOMER_ID,
            posexplode("docket").alias("entry_pos", "entry"),
        )
        .select(
            CASE_ID,
            "entry_pos",
            CASE_NUMBER,
            CUSTOMER_ID,
            *_entry_columns(col("entry"))
        )
    )


def new_docket_entries(cases_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return entries added after each case's first fetched docket, with the time each was first seen."""
    entry_keys = [CASE_ID, "codigo", "nome", "data_hora"]
    # An empty docket yields a placeholder row with ``listed`` false, so it still sets the case's baseline time.
    first_seen_df = materialize(
        _parse_docket(log_df)
        .filter("docket IS NOT NULL")
        .select(CASE_ID, FETCHED_AT, posexplode_outer("docket").alias("place", "entry"))
        .select(
            CASE_ID,
            FETCHED_AT,
            isnotnull("place").alias("listed"),
            *_entry_columns(col("entry"))
        )
        .groupBy(*entry_keys, "listed")
        .agg(F.min(FETCHED_AT).alias("first_seen"))
    )
    baseline_df = join_status_to_cases(
        first_seen_df.groupBy(CASE_ID).agg(F.min("first_seen").alias("watched_since")),
        cases_df,
    )
    return (
        lookup_join(first_seen_df.filter("listed"), baseline_df, [CASE_ID], "inner")
        .filter("first_seen > watched_since")
        .select(*entry_keys, CUSTOMER_ID, "first_seen")
    )
