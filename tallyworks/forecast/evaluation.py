"""Evaluate forecasts against actual outflows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyworks.forecast.columns import (
    FORECAST_DATE,
    LOWER_BOUND,
    OUTFLOW,
    PREDICTED,
    FORECAST_STEP,
    UPPER_BOUND,
)
from tallyworks.forecast.history import History
from tallyworks.forecast.predictions import build_forecasts, build_outlook
from tallyworks.inventory.columns import SERIES_KEY, WEEK
from tallyworks.workspace import materialize


def compare_forecasts_to_actuals(
    forecasts_df: DataFrame, weekly_df: DataFrame, after: date | None = None
) -> DataFrame:
    """Add each forecast's ``actual`` outflow across all lots, its error, and whether the actual is within bounds.

    All three are null for weeks with no outflow data yet. If all forecasts are later than a known
    date, pass it as ``after`` to skip reading older weeks.
    """
    recent_df = weekly_df if after is None else weekly_df.filter(col(WEEK) > after)
    actuals_df = recent_df.groupBy(*SERIES_KEY, col(WEEK).alias(FORECAST_DATE)).agg(
        F.sum(OUTFLOW).alias("actual")
    )
    actual = col("actual")
    return forecasts_df.join(
        actuals_df, [*SERIES_KEY, FORECAST_DATE], "left"
    ).withColumns(
        {
            "forecast_error": (col(PREDICTED) - actual).cast("decimal(22,2)"),
            "within_limits": actual.between(col(LOWER_BOUND), col(UPPER_BOUND)),
        }
    )


def backtest(history: History, weekly_df: DataFrame) -> DataFrame:
    """Compute model MAE, historical-mean baseline MAE and prediction interval coverage per forecast step."""
    modelled_df = materialize(build_outlook(history).filter(history.gets_model()))
    actual = col("actual")
    return (
        compare_forecasts_to_actuals(
            build_forecasts(modelled_df, history.last_week),
            weekly_df,
            after=history.last_week,
        )
        .filter(actual.isNotNull())
        .join(modelled_df.select(*SERIES_KEY, "media_historica"), SERIES_KEY)
        .groupBy(FORECAST_STEP)
        .agg(
            count("*").alias("series_count"),
            avg(actual).alias("mean_actual"),
            avg(F.abs(col("media_historica") - actual)).alias("baseline_mae"),
            avg(F.abs("forecast_error").cast("double")).alias("model_mae"),
            avg(col("within_limits").cast("double")).alias("band_coverage"),
        )
    )
