"""Deterministic deduplication by key.

Rows are selected by an explicit ordering, so results do not depend on partitioning or task retries.
Spark reduces each group to its top row on the map side before the shuffle, so even a row with a
billion duplicates reaches its reducer only once per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    row_number,
    struct,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Null keys are treated as equal."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``columns`` ascending with nulls last."""
    return dedup_keep_first(df, keys, [asc_nulls_last(name) for name in columns])


def nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct with ``columns`` as named fields, whose minimum is the row ``min_row_per_key`` would keep."""
    return struct(
        *[
            field
            for name in columns
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        ]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``columns`` descending with nulls last."""
    return dedup_keep_first(df, keys, [desc_nulls_last(name) for name in columns])


def filter_latest_period(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Keep all rows in each key's latest period. Rows with a null key or period are dropped.

    Ties are kept, so this joins against the per-key maxima; a ranking window would send all ties to one task.
    The maxima are materialized first so that Spark knows their size and can avoid shuffling ``df`` if they are small.
    """
    latest_df = materialize(df.groupBy(*keys).agg(F.max(period_col).alias(period_col)))
    return lookup_join(df, latest_df, [*keys, period_col], "left_semi")


def distinct_dimension_rows(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct versions of each non-null key. Conflicting rows for a key are all kept."""
    return df.filter(col(key).isNotNull()).select(key, *columns).distinct()
