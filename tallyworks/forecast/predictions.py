"""Build dated forecasts from model predictions.

An *outlook* has one row per series: its demand statistics, a ``path`` array of predictions (clipped
at zero but not rounded), and its model's holdout error ``mae``.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    coalesce,
    col,
    date_add,
    element_at,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from tallyworks.forecast.advice import (
    recommendation_columns,
    compute_demand_statistics,
    filter_eligible_series,
)
from tallyworks.forecast.columns import (
    FORECAST_DATE,
    LAG_COLUMNS,
    LOWER_BOUND,
    PREDICTED,
    FORECAST_STEP,
    UPPER_BOUND,
)
from tallyworks.forecast.history import History
from tallyworks.forecast.models import predict_mean_paths, predict_model_paths
from tallyworks.functions.numbers import two_places
from tallyworks.inventory.columns import LOT_ID, SERIES_KEY, WEEK

# Forecast bounds are the prediction plus or minus this multiple of the holdout MAE.
BAND_MAE_MULTIPLIER = Decimal("1.5")

# Weights of the linear baseline, from the newest lag to the oldest.
LINEAR_WEIGHTS = (1 / 2, 1 / 4, 1 / 8, 1 / 8)


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0.0))


def _join_forecast_paths(history: History, paths: DataFrame) -> DataFrame:
    path = coalesce(
        transform("path", _clip_at_zero),
        array_repeat(lit(0.0), history.settings.horizon),
    )
    eligible = filter_eligible_series(
        compute_demand_statistics(history.rows), history.settings
    )
    return eligible.join(paths, SERIES_KEY, "left").withColumns(
        {"path": path, "mae": zeroifnull("mae")}
    )


def build_fallback_outlook(history: History) -> DataFrame:
    """Build the outlook for series too short to model: the mean of their usable rows, or 0, with no error band."""
    return _join_forecast_paths(
        history, predict_mean_paths(history.features, history.settings.horizon)
    ).filter(~history.gets_model())


def build_outlook(history: History) -> DataFrame:
    """Build the outlook for every eligible series, using its own model or the fallback."""
    return _join_forecast_paths(history, predict_model_paths(history))


def explode_forecast_steps(paths: DataFrame, last_week: date | None) -> DataFrame:
    """Explode each ``path`` into one ``prediction`` row per step, dating step n at n weeks after ``last_week``."""
    step = col("_place") + 1
    return (
        paths.select("*", posexplode("path").alias("_place", "prediction"))
        .withColumns(
            {
                FORECAST_STEP: step,
                FORECAST_DATE: date_add(lit(last_week).cast("date"), step * 7),
            }
        )
        .drop("path", "_place")
    )


def forecast_bounds(prediction: Column, mae: Column) -> dict[str, Column]:
    """Return a prediction's lower and upper bounds. The MAE is rounded first to match its published value."""
    margin = two_places(mae) * BAND_MAE_MULTIPLIER
    return {
        LOWER_BOUND: two_places(_clip_at_zero(prediction - margin)),
        UPPER_BOUND: two_places(prediction + margin),
    }


def build_forecasts(outlook: DataFrame, last_week: date | None) -> DataFrame:
    """Convert an outlook into dated, rounded forecasts with bounds. All series share the same dates."""
    prediction = col("prediction")
    return (
        explode_forecast_steps(outlook, last_week)
        .withColumns(
            {
                PREDICTED: two_places(prediction),
                **forecast_bounds(prediction, col("mae")),
            }
        )
        .select(
            *SERIES_KEY,
            FORECAST_STEP,
            FORECAST_DATE,
            PREDICTED,
            LOWER_BOUND,
            UPPER_BOUND
        )
    )


def has_decimal_overflow() -> Column:
    """Check whether any forecast, bound or recommendation derived from an outlook row overflows its decimal type."""
    max_upper_bound = forecast_bounds(array_max("path"), col("mae"))[UPPER_BOUND]
    return (
        max_upper_bound.isNull()
        | two_places(greatest(*map(F.abs, recommendation_columns().values()))).isNull()
    )


def build_linear_baseline(history: History) -> DataFrame:
    """Build a baseline for the trained models, using the same recursive forecast with fixed lag weights."""
    num_lags = len(LAG_COLUMNS)

    def append_prediction(values: Column, _step: Column) -> Column:
        weighted_lags = [
            element_at(values, -lag) * weight
            for lag, weight in enumerate(LINEAR_WEIGHTS, 1)
        ]
        return array_append(values, sum(weighted_lags[1:], weighted_lags[0]))

    horizon = history.settings.horizon
    lags_oldest_first = max_by(
        array(*reversed(LAG_COLUMNS)), struct(WEEK, LOT_ID)
    ).cast("array<double>")
    paths = (
        history.features.filter(history.gets_model())
        .groupBy(*SERIES_KEY)
        .agg(lags_oldest_first.alias("path"))
        .withColumn(
            "path",
            F.slice(
                aggregate(sequence(lit(1), lit(horizon)), "path", append_prediction),
                num_lags + 1,
                horizon,
            ),
        )
    )
    return explode_forecast_steps(paths, history.last_week).select(
        *SERIES_KEY,
        FORECAST_STEP,
        FORECAST_DATE,
        _clip_at_zero(col("prediction")).alias(PREDICTED)
    )
