"""Reports on the case registry and its change history in the status log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    to_date,
    when,
)

from tallyworks.cases.columns import CASE_ID, CUSTOMER_ID, FETCHED_AT, PAYLOAD
from tallyworks.cases.payloads import extract_case_fields
from tallyworks.functions.numbers import total
from tallyworks.operators.dedup import latest_per_key
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sequences import SequenceSpec, with_lags
from tallyworks.workspace import materialize

# (class name keyword, area of law) pairs, in order of precedence.
AREA_KEYWORDS = (
    ("penal", "CRIMINAL"),
    ("criminal", "CRIMINAL"),
    ("trabalh", "TRABALHISTA"),
    ("fiscal", "TRIBUTARIA"),
    ("tribut", "TRIBUTARIA"),
    ("família", "FAMILIA"),
    ("alimentos", "FAMILIA"),
    ("previdenci", "PREVIDENCIARIA"),
    ("cível", "CIVEL"),
)

WATCHED_FIELDS = ("grau", "classe_codigo", "orgao_julgador_codigo", "nivel_sigilo")


def classify_case_area(
    class_name: Column | str, keywords: Sequence[tuple[str, str]] = AREA_KEYWORDS
) -> Column:
    """Return the area for the first of ``keywords`` found in the class name, or ``OTHER`` if none match.

    Matching is case-insensitive but accent-sensitive.
    """
    name_lower = lower(class_name)
    return coalesce(
        *[
            when(name_lower.contains(keyword.lower()), area)
            for keyword, area in keywords
        ],
        lit("OTHER"),
    )


def attach_customer_names(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add the customer name as ``nome``, which is null for unmatched customer ids."""
    return lookup_join(df, customers_df.select(CUSTOMER_ID, "nome"), [CUSTOMER_ID])


def case_kpis(refreshed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate case counts and the latest update and fetch times per customer, plus an ``is_total`` grand total."""
    per_customer_df = refreshed_df.groupBy(CUSTOMER_ID).agg(
        count("*").alias("case_count"),
        count_if(isnull("ultima_atualizacao")).alias("never_updated"),
        F.max("ultima_atualizacao").alias("last_update"),
        F.max("status_fetched_at").alias("last_fetch"),
    )
    customer_kpis_df = attach_customer_names(per_customer_df, customers_df).select(
        lit(False).alias("is_total"),
        CUSTOMER_ID,
        "nome",
        *per_customer_df.drop(CUSTOMER_ID).columns,
    )
    grand_total_df = per_customer_df.agg(
        lit(True).alias("is_total"),
        *[total(name).alias(name) for name in ("case_count", "never_updated")],
        *[F.max(name).alias(name) for name in ("last_update", "last_fetch")],
    )
    return customer_kpis_df.unionByName(grand_total_df, allowMissingColumns=True)


def field_changes(
    log_df: DataFrame, fields: Sequence[str] = WATCHED_FIELDS
) -> DataFrame:
    """Return one row per fetch and field whose value changed since the case's previous parseable fetch."""
    snapshot = struct(
        FETCHED_AT, *[col(name).cast("string").alias(name) for name in fields]
    )
    # Payloads are only needed to break timestamp ties, so null out the rest to avoid shuffling them.
    ties_df = materialize(
        log_df.groupBy(CASE_ID, FETCHED_AT)
        .agg(count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    tie_breaker = when(isnotnull("rivals"), col(PAYLOAD)).alias(PAYLOAD)
    fetches_df = extract_case_fields(
        lookup_join(log_df, ties_df, [CASE_ID, FETCHED_AT])
    ).filter("readable")
    fetches_df = fetches_df.select(
        CASE_ID, FETCHED_AT, tie_breaker, snapshot.alias("new")
    )
    deduped_df = latest_per_key(fetches_df, [CASE_ID, FETCHED_AT], [PAYLOAD]).drop(
        PAYLOAD
    )
    sequence_spec = SequenceSpec(
        [CASE_ID], [FETCHED_AT], struct(to_date(FETCHED_AT), hour(FETCHED_AT))
    )
    old, new = col("old"), col("new")
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            old[FETCHED_AT].alias("previous_fetch"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in fields
    ]
    return (
        with_lags(deduped_df, sequence_spec, "new", ["old"])
        .filter(old.isNotNull())
        .select(CASE_ID, FETCHED_AT, inline(array(*comparisons)))
        .filter("old_value IS DISTINCT FROM new_value")
    )
