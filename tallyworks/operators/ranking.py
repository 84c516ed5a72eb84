"""Sorting, top-N and subtotal helpers for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, row_number, when


def sort_nulls_last(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort globally in ascending order, with nulls last."""
    return df.orderBy(*[asc_nulls_last(name) for name in columns])


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows with a one-based ``position``. ``order_by`` must be a total order."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate over several named grouping sets in one pass.

    ``grains`` maps each grouping set's name to its columns. The ``grain`` output column holds that
    name, which distinguishes nulls in rolled-up columns from nulls in the data.
    """
    columns = list(
        dict.fromkeys(name for group_cols in grains.values() for name in group_cols)
    )
    grouping_ids = [
        sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in group_cols
        )
        for group_cols in grains.values()
    ]
    grain = coalesce(
        *[
            when(F.grouping_id() == grouping_id, name)
            for name, grouping_id in zip(grains, grouping_ids)
        ]
    )
    return df.groupingSets(
        [list(group_cols) for group_cols in grains.values()], *columns
    ).agg(grain.alias("grain"), *measures)
