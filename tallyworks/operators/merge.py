"""Set-based inserts, updates and upserts. Each function returns a DataFrame for the caller to write."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyworks.functions.dates import timestamp_ntz_literal
from tallyworks.operators.keys import assign_surrogate_keys, max_key_subquery


def with_audit_columns(
    df: DataFrame,
    now: datetime,
    *,
    created: str = "createdtm",
    changed_now: bool = False
) -> DataFrame:
    """Add audit timestamps to new rows. The ``created`` column is ``now``; ``changedtm`` is null unless ``changed_now``."""
    return df.withColumns(
        {
            created: timestamp_ntz_literal(now),
            "changedtm": timestamp_ntz_literal(now if changed_now else None),
        }
    )


def update_matched(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching target rows with the source's non-key columns, including nulls. Never inserts.

    The source must be unique on ``keys``.
    """
    update_cols = [name for name in source_df.columns if name not in keys]
    updates_df = source_df.select(*keys, struct(*update_cols).alias("_new"))
    new_values = col("_new")
    return (
        target_df.join(updates_df, list(keys), "left")
        .withColumns(
            {
                name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
                for name in update_cols
            }
        )
        .select(*target_df.columns)
    )


def upsert_scd1(
    target_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    now: datetime,
) -> DataFrame:
    """Upsert a source with one row per natural key into an SCD Type 1 dimension.

    Matched rows get all source attributes and a new ``changedtm``, even if nothing changed, and keep
    their surrogate key and ``createdtm``. New rows get a surrogate key above the current maximum.
    No rows are deleted.
    """
    updated_df = update_matched(
        target_df,
        source_df.withColumn("changedtm", timestamp_ntz_literal(now)),
        [natural_key],
    )
    unmatched_df = source_df.join(target_df, natural_key, "left_anti")
    inserts_df = assign_surrogate_keys(
        unmatched_df,
        surrogate_key,
        [natural_key],
        max_key_subquery(target_df, surrogate_key),
    )
    return updated_df.unionByName(with_audit_columns(inserts_df, now))
