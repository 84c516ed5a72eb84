"""Joins that build the forecast fact table for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.forecast.columns import CALCULATION_DATE, FORECAST_DATE
from tallyworks.inventory.columns import PRODUCT_ID, ROOM_ID, SERIES_KEY, WEEK
from tallyworks.operators.joins import lookup_join


def match_recommendations(
    forecasts: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Join each forecast to every recommendation for its series calculated on or before the forecast date.

    A series has one recommendation per run, so the join fan-out is bounded by the number of runs.
    """
    series_recommendations = recommendations.select(
        *SERIES_KEY, CALCULATION_DATE, "recomendacao"
    )
    return forecasts.join(series_recommendations, SERIES_KEY).filter(
        col(CALCULATION_DATE) <= col(FORECAST_DATE)
    )


def attach_series_keys(
    df: DataFrame, rooms: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``sala_key`` and ``medicamento_key`` from the stored dimensions; unmatched ids get null keys."""
    df = lookup_join(df, rooms.select(ROOM_ID, "sala_key"), [ROOM_ID])
    return lookup_join(df, products.select(PRODUCT_ID, "medicamento_key"), [PRODUCT_ID])


def attach_time_key(df: DataFrame, dim_time: DataFrame, date_column: str) -> DataFrame:
    """Add the ``tempo_key`` for ``date_column``, dropping rows with no match in the time dimension."""
    return lookup_join(
        df,
        dim_time.select(col(WEEK).alias(date_column), "tempo_key"),
        [date_column],
        "inner",
    )
