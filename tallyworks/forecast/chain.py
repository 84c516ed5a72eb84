"""Chain-wide demand forecasts per product, from a single random forest shared by all products.

A product's *expected* demand for a future week is its outflow per room over the past year, times the number
of rooms currently reporting it, times that week's seasonal index from prior years. The forest predicts the
ratio of actual to expected demand, which puts high- and low-volume products on the same scale.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    element_at,
    explode,
    expr,
    greatest,
    lead,
    lit,
    percentile,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from tallyworks.forecast.columns import FORECAST_DATE, OUTFLOW, PREDICTED, FORECAST_STEP
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.numbers import total
from tallyworks.inventory.columns import PRODUCT_ID, ROOM_ID, WEEK
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sequences import full_partition_frame
from tallyworks.workspace import materialize

MIN_REPORTED_WEEKS = 14
RANDOM_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 6,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.5",
}

# Window sizes in weeks for seasonality (on each side of a week), the current room count, and recent trends.
_SEASONAL_HALF_WINDOW_WEEKS = 4
_ROOM_WINDOW_WEEKS = 6
_ROLLING_WINDOW_WEEKS = (2, 8, 26)
_WEEKS_PER_YEAR = 52

_SEASONAL_LOOKBACK_YEARS = 3
_FEATURES = [
    FORECAST_STEP,
    "expected",
    "season",
    *[
        f"{name}_{weeks}"
        for name in ("units", "rooms")
        for weeks in _ROLLING_WINDOW_WEEKS
    ],
]
_ROWS_PER_TASK = 50_000


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _product_week_window() -> WindowSpec:
    # Each product has one row per week here, so the partition size is bounded by the number of weeks.
    return Window.partitionBy(PRODUCT_ID).orderBy(WEEK)


def _rolling_mean(column: str, start: int, end: int = 0) -> Column:
    return avg(column).over(_product_week_window().rowsBetween(start, end))


def compute_weekly_totals(
    weekly_df: DataFrame, first_monday: date, last_monday: date, horizon: int
) -> DataFrame:
    """Aggregate each product's ``units`` and reporting ``rooms`` per Monday-to-Sunday week, from its first week on.

    Missing weeks are filled with 0, and ``horizon`` future weeks are appended with nulls. Products with
    fewer than ``MIN_REPORTED_WEEKS`` reported weeks are excluded.
    """
    reported_df = (
        weekly_df.filter(
            col(WEEK).between(first_monday, last_monday + timedelta(days=6))
        )
        .groupBy(PRODUCT_ID, trunc(WEEK, "week").alias(WEEK))
        .agg(total(OUTFLOW).alias("units"), count_distinct(ROOM_ID).alias("rooms"))
        .withColumns(
            {
                "next": lead(WEEK).over(_product_week_window()),
                "weeks": count("*").over(full_partition_frame(_product_week_window())),
            }
        )
        .filter(col("weeks") >= MIN_REPORTED_WEEKS)
    )
    fill_end = coalesce(
        date_sub("next", 7), lit(last_monday + timedelta(weeks=horizon))
    )
    monday = col("monday")
    filled_cols = [
        when(monday == col(WEEK), col(name)).when(monday <= last_monday, 0).alias(name)
        for name in ("units", "rooms")
    ]
    return reported_df.withColumn(
        "monday", explode(sequence(WEEK, fill_end, expr("INTERVAL 7 DAYS")))
    ).select(PRODUCT_ID, monday.alias(WEEK), *filled_cols)


def _with_seasonal_rate(totals_df: DataFrame) -> DataFrame:
    """Add the outflow per room around the same week of prior years; null in a product's first year."""

    def sum_prior_year_means(column: str) -> Column:
        offsets = [
            -_WEEKS_PER_YEAR * years for years in range(1, _SEASONAL_LOOKBACK_YEARS + 1)
        ]
        return sum(
            zeroifnull(
                _rolling_mean(
                    column,
                    offset - _SEASONAL_HALF_WINDOW_WEEKS,
                    offset + _SEASONAL_HALF_WINDOW_WEEKS,
                )
            )
            for offset in offsets
        )

    return totals_df.withColumn(
        "seasonal_rate",
        try_divide(sum_prior_year_means("units"), sum_prior_year_means("rooms")),
    )


def _build_examples(totals_df: DataFrame, last_monday: date, horizon: int) -> DataFrame:
    """Build features as of each origin week, with the outcome ``FORECAST_STEP`` weeks later as ``label``.

    Every week through ``last_monday`` is an origin for all steps. Examples whose target week is past the history have a null label.
    """

    def rolling_units_per_room(start: int) -> Column:
        return try_divide(_rolling_mean("units", start), _rolling_mean("rooms", start))

    steps = range(1, horizon + 1)
    origins_df = _with_seasonal_rate(totals_df).withColumns(
        {
            "baseline": avg("units").over(full_partition_frame(_product_week_window())),
            "usual_rate": rolling_units_per_room(Window.unboundedPreceding),
            "level": rolling_units_per_room(1 - _WEEKS_PER_YEAR)
            * _rolling_mean("rooms", 1 - _ROOM_WINDOW_WEEKS),
            "ahead": array(
                *[
                    lead(struct("units", "seasonal_rate"), step).over(
                        _product_week_window()
                    )
                    for step in steps
                ]
            ),
            **{
                f"{name}_{weeks}": _rolling_mean(name, 1 - weeks)
                for name in ("units", "rooms")
                for weeks in _ROLLING_WINDOW_WEEKS
            },
        }
    )
    target = element_at("ahead", col(FORECAST_STEP))
    expected = col("expected")
    normalized_cols = {
        **{
            f"units_{weeks}": col(f"units_{weeks}") / expected
            for weeks in _ROLLING_WINDOW_WEEKS
        },
        **{
            f"rooms_{weeks}": (col("rooms") + 1) / (col(f"rooms_{weeks}") + 1)
            for weeks in _ROLLING_WINDOW_WEEKS
        },
        # Integer weights and labels rounded to 1/64 sum exactly in any order, which makes training reproducible.
        "weight": F.round(sqrt(expected)).cast("bigint"),
        "label": F.round(target["units"] / expected * 64) / 64,
    }
    return (
        origins_df.filter(col(WEEK) <= last_monday)
        .withColumn(FORECAST_STEP, explode(lit(list(steps))))
        .withColumn(
            "season",
            coalesce(try_divide(target["seasonal_rate"], "usual_rate"), lit(1.0)),
        )
        .withColumn("expected", greatest(col("level") * col("season"), lit(1.0)))
        .withColumns(normalized_cols)
        .select(PRODUCT_ID, WEEK, "baseline", "weight", "label", *_FEATURES)
    )


def _with_predicted_factor(
    train_df: DataFrame, future_df: DataFrame, seed: int
) -> DataFrame:
    """Train a random forest on ``train_df`` and add its predicted ``factor`` to each future example.

    Each tree predicts the weighted median of its leaf rather than the mean: rare demand spikes would
    otherwise bias every forecast upward, and absolute error is the metric that matters for stock.
    """
    train_count = train_df.count()
    if not train_count:
        return future_df.withColumn("factor", lit(1.0))

    # The forest samples per partition, so the partitioning must depend on the data and not on the cluster.
    train_df = train_df.repartition(
        train_count // _ROWS_PER_TASK + 1, PRODUCT_ID, WEEK
    ).sortWithinPartitions(PRODUCT_ID, WEEK)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regressor = RandomForestRegressor(
        weightCol="weight", leafCol="leaves", seed=seed, **RANDOM_FOREST_PARAMS
    )
    forest = regressor.fit(assembler.transform(train_df))

    def assign_leaves(df: DataFrame) -> DataFrame:
        transformed_df = forest.transform(assembler.transform(df))
        return transformed_df.select(
            *df.columns,
            posexplode_outer(vector_to_array("leaves")).alias("tree", "leaf"),
        )

    leaf_medians_df = (
        assign_leaves(train_df)
        .groupBy("tree", "leaf")
        .agg(percentile("label", 0.5, col("weight")).alias("vote"))
    )
    return (
        lookup_join(assign_leaves(future_df), leaf_medians_df, ["tree", "leaf"])
        .groupBy(PRODUCT_ID, WEEK, FORECAST_STEP, "baseline", "expected")
        .agg(avg("vote").alias("factor"))
    )


def forecast_products(weekly_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Forecast each product's weekly total across all rooms, using only complete weeks of history."""
    first_monday = _week_start(settings.history_start + timedelta(days=6))
    last_monday = _week_start(settings.cutoff - timedelta(days=6))
    totals_df = compute_weekly_totals(
        weekly_df, first_monday, last_monday, settings.horizon
    )
    examples_df = materialize(_build_examples(totals_df, last_monday, settings.horizon))
    train_df = examples_df.filter("label IS NOT NULL")
    future_df = examples_df.filter(col(WEEK) == last_monday)
    return _with_predicted_factor(train_df, future_df, settings.model.seed).select(
        PRODUCT_ID,
        FORECAST_STEP,
        date_add(WEEK, col(FORECAST_STEP) * 7).alias(FORECAST_DATE),
        "baseline",
        greatest(col("factor") * col("expected"), lit(0.0)).alias(PREDICTED),
    )
