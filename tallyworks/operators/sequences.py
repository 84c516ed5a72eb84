"""Lags and running totals over sequences that may be too large for a single task.

A standard window sends all rows of a key to one task. These operators split a key's rows into
consecutive chunks, process them in parallel, and combine the results using only a few rows per chunk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, when
from pyspark.sql.window import WindowSpec

from tallyworks.workspace import materialize

RANGE_ID_COLUMN = "_range"


@dataclass(frozen=True)
class SequenceSpec:
    """Partitioning, ordering and chunking of rows into sequences.

    Attributes:
        keys: Non-null columns that identify a sequence.
        order: Sort columns that define a total order within a sequence.
        chunk: A non-null expression that is non-decreasing along ``order``, such as the hour of a
            timestamp. Omit it only for sequences that are known to be short.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    chunk: Column | None = None

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return the ordered window partitioned by the sequence keys and any ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def chunk_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, SequenceSpec]:
    """Chunk sequences by range partitioning. Return the rows with ``RANGE_ID_COLUMN`` added, and their spec.

    A chunk is the part of a sequence in one range partition, so a short sequence is usually a single chunk and a long
    one has at most one per partition. The rows are materialized because range boundaries can change on recomputation.
    """
    chunked_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )
    return chunked_df, SequenceSpec(keys, order_by, col(RANGE_ID_COLUMN))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to run from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition, so it can share a sort with ordered window functions."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_lags(
    df: DataFrame, spec: SequenceSpec, column: str, output_cols: Sequence[str]
) -> DataFrame:
    """Add the values of ``column`` lagged by 1, 2, ... rows within each sequence, as ``output_cols``.

    With k lags, only the first k rows of a chunk need values from outside it, and those come from the
    last k rows of earlier chunks. Only these boundary rows go through the sequence-wide window.
    """
    lag_offsets = {name: offset for offset, name in enumerate(output_cols, 1)}
    sequence_window = spec.window()
    if spec.chunk is None:
        return df.withColumns(
            {
                name: lag(column, k).over(sequence_window)
                for name, k in lag_offsets.items()
            }
        )

    chunk_window = spec.window("_chunk")
    max_lag = len(output_cols)
    row_num = row_number().over(chunk_window)
    chunk_lags_df = df.withColumn("_chunk", spec.chunk).withColumns(
        {name: lag(column, k).over(chunk_window) for name, k in lag_offsets.items()}
        | {
            "_place": row_num,
            "_edge": (row_num <= max_lag)
            | lead("_chunk", max_lag).over(chunk_window).isNull(),
        }
    )
    boundary_lags = {
        name: when(col("_place") > k, col(name)).otherwise(
            lag(column, k).over(sequence_window)
        )
        for name, k in lag_offsets.items()
    }
    boundary_df = chunk_lags_df.filter("_edge").withColumns(boundary_lags)
    return (
        chunk_lags_df.filter("NOT _edge")
        .unionByName(boundary_df)
        .drop("_chunk", "_place", "_edge")
    )


def with_running_totals(
    df: DataFrame, spec: SequenceSpec, columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum ``<name>_so_far`` and a sequence total ``<name>_total`` for each non-null column."""
    if spec.chunk is None:
        sequence_window = spec.window()
        return df.withColumns(
            {
                f"{name}_so_far": F.sum(name).over(cumulative_frame(sequence_window))
                for name in columns
            }
            | {
                f"{name}_total": F.sum(name).over(full_partition_frame(sequence_window))
                for name in columns
            }
        )

    chunk_key = [*spec.keys, "_chunk"]
    chunked_df = df.withColumn("_chunk", spec.chunk)
    chunk_sums_df = chunked_df.groupBy(*chunk_key).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    chunk_offsets_df = (
        with_running_totals(chunk_sums_df, SequenceSpec(spec.keys, ["_chunk"]), columns)
        .withColumns(
            {f"{name}_so_far": col(f"{name}_so_far") - col(name) for name in columns}
        )
        .drop(*columns)
    )
    chunk_window = cumulative_frame(spec.window("_chunk"))
    return (
        chunked_df.join(chunk_offsets_df, chunk_key)
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(chunk_window)
                for name in columns
            }
        )
        .drop("_chunk")
    )
