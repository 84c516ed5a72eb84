"""Training history for a forecast run, and the features derived from it."""

import math
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from tallyworks.forecast.columns import LAG_COLUMNS, OUTFLOW
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.dates import seasonal_features
from tallyworks.functions.numbers import total
from tallyworks.inventory.columns import LOT_ID, PRODUCT_ID, ROOM_ID, SERIES_KEY, WEEK
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sequences import (
    RANGE_ID_COLUMN,
    SequenceSpec,
    chunk_by_range,
    with_lags,
    with_running_totals,
)
from tallyworks.workspace import materialize

# The latest 1 / HOLDOUT_DIVISOR of each series' usable rows is held out to measure model error.
HOLDOUT_DIVISOR = 5

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000


def filter_history_window(
    weekly_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Select outflows from the weekly fact table between the history start and the cutoff, inclusive."""
    in_window = col(WEEK).between(settings.history_start, settings.cutoff)
    return weekly_df.filter(in_window).select(*SERIES_KEY, WEEK, LOT_ID, OUTFLOW)


@dataclass(frozen=True)
class History:
    """The materialized output of ``filter_history_window``, with size statistics that determine how it is processed."""

    rows: DataFrame
    settings: ForecastSettings
    row_count: int
    longest_series: int
    last_week: date | None

    @classmethod
    def of(cls, weekly_df: DataFrame, settings: ForecastSettings) -> "History":
        """Materialize the history window of the weekly fact table and compute its statistics."""
        history_df = materialize(filter_history_window(weekly_df, settings))
        series_stats_df = history_df.groupBy(*SERIES_KEY).agg(
            count("*").alias("rows"), F.max(WEEK).alias(WEEK)
        )
        return cls(
            history_df,
            settings,
            *series_stats_df.agg(
                total("rows"), zeroifnull(F.max("rows")), F.max(WEEK)
            ).first(),
        )

    def gets_model(self) -> Column:
        """Return whether a row's series has enough ``usable_rows`` to train its own model; null counts as 0."""
        return zeroifnull("usable_rows") >= self.settings.min_model_rows

    @property
    def features(self) -> DataFrame:
        """The usable rows, with lags, calendar features, ``is_holdout`` and their series' ``usable_rows``."""
        oversized_df = self.oversized_features
        return (
            self.ordinary_features
            if oversized_df is None
            else self.ordinary_features.unionByName(oversized_df)
        )

    @cached_property
    def ordinary_features(self) -> DataFrame:
        """The ``features`` of series that fit in one task, with each series in a single partition."""
        ordinary_df = (
            self.rows
            if self._oversized is None
            else lookup_join(self.rows, self._oversized, SERIES_KEY, "left_anti")
        )
        # Filter null keys here: a downstream join would push this filter into only one branch, preventing shuffle reuse.
        partitioned_df = ordinary_df.filter(
            isnotnull(ROOM_ID) & isnotnull(PRODUCT_ID)
        ).repartition(self._tasks(), *SERIES_KEY)
        sequence_spec = SequenceSpec(SERIES_KEY, [WEEK, LOT_ID])
        return chronological_split(
            add_lag_features(partitioned_df, sequence_spec), sequence_spec
        )

    @cached_property
    def oversized_features(self) -> DataFrame | None:
        """The ``features`` of series too long for one task, computed in chunks; None if there are no such series."""
        if self._oversized is None:
            return None
        chunked_df, chunked_spec = chunk_by_range(
            lookup_join(self.rows, self._oversized, SERIES_KEY, "left_semi"),
            SERIES_KEY,
            [WEEK, LOT_ID],
        )
        usable_df = materialize(add_lag_features(chunked_df, chunked_spec))
        return materialize(
            chronological_split(usable_df, chunked_spec).drop(RANGE_ID_COLUMN)
        )

    @cached_property
    def _oversized(self) -> DataFrame | None:
        max_rows = self.settings.max_task_rows
        if self.longest_series <= max_rows:
            return None
        return materialize(
            self.rows.groupBy(*SERIES_KEY)
            .count()
            .filter(col("count") > max_rows)
            .select(*SERIES_KEY)
        )

    def _tasks(self) -> int:
        """Return the partition count for training; Spark would size partitions by bytes, which understates the work."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        target_parallelism = min(cores, math.ceil(self.row_count / _MIN_ROWS_PER_TASK))
        return max(
            1, target_parallelism, math.ceil(self.row_count / _MAX_ROWS_PER_TASK)
        )


def add_lag_features(df: DataFrame, sequence_spec: SequenceSpec) -> DataFrame:
    """Add calendar features and the outflows of the previous four rows, regardless of date gaps.

    Only usable rows are kept: those with a non-null outflow and all four lags.
    """
    lagged_df = with_lags(df, sequence_spec, OUTFLOW, LAG_COLUMNS)
    return lagged_df.dropna(subset=[OUTFLOW, *LAG_COLUMNS]).withColumns(
        seasonal_features(WEEK)
    )


def chronological_split(df: DataFrame, sequence_spec: SequenceSpec) -> DataFrame:
    """Flag the last fifth of each series, rounded up, as holdout so that test data does not leak into training."""
    counted_df = with_running_totals(
        df.withColumn("one", lit(1)), sequence_spec, ["one"]
    )
    series_size = col("one_total")
    remaining_rows = col("one_total") - col("one_so_far")
    return counted_df.select(
        *df.columns,
        (remaining_rows * HOLDOUT_DIVISOR < series_size).alias("is_holdout"),
        series_size.alias("usable_rows"),
    )
