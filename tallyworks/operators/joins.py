"""Skew-safe and null-safe joins between a large DataFrame and a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from tallyworks.workspace import checkpoint


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may have skewed keys, to a lookup table on shared column names.

    There is no broadcast hint: Spark broadcasts the lookup table if it is under the session's
    threshold, and otherwise shuffles both sides and splits skewed partitions. Skew join handling
    applies only when both sides are read directly from a shuffle, which is not the case if the
    lookup table was just grouped by the join keys. Joining on a computed copy of the keys forces
    a separate shuffle of the lookup table, so skew handling still applies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_df = lookup_df.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    ).drop(*keys)
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return df.join(aliased_df, join_conditions, how).drop(*key_aliases.values())


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two DataFrames whose join keys may be skewed on both sides.

    Spark cannot split skewed partitions on the right side of a left join, but can split both sides of an
    inner join, so this unions an inner join with the unmatched left rows. ``right_df`` is scanned once.
    """
    left_df = checkpoint(left_df)
    matched_df = checkpoint(left_df.join(right_df, list(keys)))
    unmatched_df = lookup_join(
        left_df, matched_df.select(*keys).distinct(), keys, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _null_safe_existence_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return left_df.join(
        right_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, treating nulls as equal."""
    return _null_safe_existence_join(left_df, right_df, keys, "left_anti")


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is in ``right_df``, treating nulls as equal."""
    return _null_safe_existence_join(left_df, right_df, keys, "left_semi")
