"""Surrogate key generation without a global sequence or a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyworks.workspace import materialize

NUM_KEY_BUCKETS = 4096


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % 2**33


def max_key_subquery(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum of a key column, with a lower bound of 0."""
    return df.agg(greatest(F.max(column), lit(0))).scalar()


def assign_surrogate_keys(
    df: DataFrame, output_col: str, natural_key: Sequence[str], above: Column | int = 0
) -> DataFrame:
    """Assign unique surrogate keys greater than ``above`` to rows with distinct natural keys. Gaps may occur.

    Rows are hashed into buckets that are numbered independently and then interleaved. The keys
    depend only on the set of natural keys, so they are stable across task retries and reruns.
    """
    bucket = pmod(xxhash64(*natural_key), lit(NUM_KEY_BUCKETS))
    row_num = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    return df.withColumn(
        output_col, (row_num - 1) * NUM_KEY_BUCKETS + bucket + 1
    ).withColumn(output_col, col(output_col) + above)


def assign_sequential_ids(
    df: DataFrame, output_col: str, order_by: Sequence[str], above: Column | int = 0
) -> DataFrame:
    """Assign consecutive ids ``above + 1, above + 2, ...`` following ``order_by``, which must be a total order.

    The rows are globally sorted and materialized with their index within each partition.
    Each partition is then offset by the row count of the preceding ones. The offsets table has one
    row per shuffle partition regardless of data size, so it is safe to broadcast.
    """
    index_cols = {
        "_partition": spark_partition_id(),
        "_place": row_index_in_partition(),
    }
    indexed_df = materialize(df.orderBy(*order_by).withColumns(index_cols))
    rows_before = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets_df = (
        indexed_df.groupBy("_partition")
        .count()
        .select("_partition", rows_before.alias("_offset"))
    )
    row_id = col("_offset") + col("_place") + 1 + above
    return indexed_df.join(broadcast(offsets_df), "_partition").select(
        *df.columns, row_id.alias(output_col)
    )


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique positive key to every row, including exact duplicates, without a shuffle.

    Use only as the last step before a write. Exactly one attempt of each write task is committed,
    so the stored keys are unique despite retries. That guarantee does not hold if a shuffle follows.
    """
    return df.withColumn(output_col, monotonically_increasing_id() + 1)
