"""Demand predictability tiers, recommended stock levels and replenishment plans for each series."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

from tallyworks.forecast.columns import CALCULATION_DATE, SAFETY_MARGIN, OUTFLOW, TIER
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.numbers import widen_to_decimal, two_places
from tallyworks.inventory.columns import PRODUCT_ID, ROOM_ID, SERIES_KEY, WEEK
from tallyworks.inventory.dimensions import attach_unit_price
from tallyworks.inventory.ledger import series_state
from tallyworks.workspace import materialize

ORDER_CYCLE_WEEKS = 4


class PredictabilityTier(NamedTuple):
    """A tier's exclusive upper bound on the coefficient of variation and its safety margin, both in percent."""

    below: int | None
    name: str
    margin: int
    advice: str


# Ordered from most to least predictable. The names and advice text are shown to planners.
PREDICTABILITY_TIERS = (
    PredictabilityTier(
        15, "ALTA", 10, "Previsivel - manter estoque normal com 10% de margem"
    ),
    PredictabilityTier(
        30, "MEDIA", 25, "Moderadamente previsivel - manter estoque com 25% de margem"
    ),
    PredictabilityTier(
        50, "BAIXA", 50, "Baixa previsibilidade - manter estoque com 50% de margem"
    ),
    PredictabilityTier(
        None,
        "MUY BAIXA",
        100,
        "Muito imprevisivel - manter estoque com 100% de margem (dobro)",
    ),
)


def classify_predictability(scaled_variance: Column, outflow: Column) -> Column:
    """Return a series' tier, margin and advice from its total ``outflow`` and ``scaled_variance`` (n^2 times the variance).

    The coefficient of variation is compared using integer arithmetic, so rounding cannot push a boundary value below it.
    """

    def matches_tier(tier: PredictabilityTier) -> Column:
        if tier.below is None:
            return lit(True)
        return (outflow <= 0) | (
            scaled_variance * 100**2 < outflow * outflow * tier.below**2
        )

    def to_struct(tier: PredictabilityTier) -> Column:
        return struct(
            lit(tier.name).alias(TIER),
            lit(tier.margin).alias(SAFETY_MARGIN),
            lit(tier.advice).alias("recomendacao"),
        )

    return coalesce(
        *[when(matches_tier(tier), to_struct(tier)) for tier in PREDICTABILITY_TIERS]
    )


def outflow_aggregates() -> list[Column]:
    """Return exact, additive aggregates: the row count and the non-null count, sum and sum of squares of outflows."""
    units = col(OUTFLOW).cast("bigint")
    units_squared = coalesce(
        widen_to_decimal(try_multiply(units, units)),
        widen_to_decimal(units) * widen_to_decimal(units),
    )
    return [
        count("*").alias("history_rows"),
        count(units).alias("known"),
        widen_to_decimal(zeroifnull(F.sum(units))).alias("outflow"),
        zeroifnull(F.sum(units_squared)).alias("squares"),
    ]


def compute_demand_statistics(history: DataFrame) -> DataFrame:
    """Compute each series' row count, last week, and outflow mean, population stddev, coefficient of variation and tier."""
    aggregates_df = history.groupBy(*SERIES_KEY).agg(
        F.max(WEEK).alias("last_week"), *outflow_aggregates()
    )
    non_null_count = col("known")
    outflow = col("outflow")
    scaled_variance = non_null_count * col("squares") - outflow * outflow
    return aggregates_df.withColumn(
        "tier", classify_predictability(scaled_variance, outflow)
    ).select(
        *SERIES_KEY,
        "history_rows",
        "last_week",
        zeroifnull(try_divide(outflow.cast("double"), non_null_count)).alias(
            "media_historica"
        ),
        zeroifnull(try_divide(sqrt(scaled_variance), non_null_count)).alias(
            "desvio_historico"
        ),
        when(outflow > 0, 100 * sqrt(scaled_variance) / outflow)
        .otherwise(0.0)
        .alias("coeficiente_variacao"),
        "tier.*",
    )


def filter_eligible_series(
    statistics: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Filter ``compute_demand_statistics`` output to the series with enough history to forecast."""
    return statistics.filter(col("history_rows") >= settings.min_history_rows)


def profile_history(statistics: DataFrame) -> DataFrame:
    """Summarize ``compute_demand_statistics`` output as one row with row, room and product counts and the last week."""
    return statistics.agg(
        F.sum("history_rows").alias("history_rows"),
        count_distinct(ROOM_ID).alias("rooms"),
        count_distinct(PRODUCT_ID).alias("products"),
        F.max("last_week").alias("last_week"),
    )


def build_forecast_summary(history: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Summarize a forecast run without fitting any models: the series count per tier, plus run-level totals."""
    statistics_df = materialize(compute_demand_statistics(history))
    eligible_df = filter_eligible_series(statistics_df, settings)
    return (
        eligible_df.groupBy(TIER)
        .agg(count("*").alias("series_count"))
        .withColumn(
            "profile", profile_history(statistics_df).select(struct("*")).scalar()
        )
        .select(TIER, "series_count", "profile.*")
        .withColumns(
            {
                "forecast_rows": eligible_df.agg(
                    count("*") * settings.horizon
                ).scalar(),
                "first_forecast": date_add("last_week", 7),
                "last_forecast": date_add("last_week", 7 * settings.horizon),
            }
        )
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def recommendation_columns() -> dict[str, Column]:
    """Return the unrounded recommendation metrics as column expressions over an outlook row."""
    cycle_demand = _array_sum(F.slice("path", 1, ORDER_CYCLE_WEEKS))
    return {
        **{
            name: col(name)
            for name in ("media_historica", "desvio_historico", "coeficiente_variacao")
        },
        "total_previsto_12s": _array_sum("path"),
        "media_prevista": _array_sum("path") / array_size("path"),
        "erro_medio": col("mae"),
        "estoque_recomendado_4s": cycle_demand * (100 + col(SAFETY_MARGIN)) / 100,
    }


def build_recommendations(outlook: DataFrame, cutoff: date) -> DataFrame:
    """Compute each series' recommended stock: forecast demand for the first order cycle plus its tier's safety margin.

    Values of 10^8 or more overflow their column and become null.
    """
    *metrics, recommended_stock = [
        two_places(value).alias(name)
        for name, value in recommendation_columns().items()
    ]
    return outlook.select(
        *SERIES_KEY,
        lit(cutoff).alias(CALCULATION_DATE),
        *metrics,
        TIER,
        SAFETY_MARGIN,
        recommended_stock,
        "recomendacao",
    )


def build_replenishment_plan(
    recommendations: DataFrame, weekly_stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the whole units each series needs to reach its recommended stock, and their cost at list price.

    If the recommended stock is null, the order quantity is null rather than 0.
    """
    balances_df = series_state(weekly_stock.filter(isnotnull("saldo_final")))
    on_hand = greatest("saldo_final", lit(0))
    shortfall = ceil(col("estoque_recomendado_4s") - on_hand)
    order_units = when(shortfall < 0, 0).otherwise(shortfall).cast("bigint")
    return attach_unit_price(
        recommendations.join(balances_df, SERIES_KEY, "left"), products
    ).select(
        *SERIES_KEY,
        TIER,
        "last_week",
        on_hand.alias("saldo_atual"),
        "preco_unitario",
        "estoque_recomendado_4s",
        order_units.alias("order_units"),
        (order_units * col("preco_unitario"))
        .cast("decimal(38,2)")
        .alias("order_value"),
    )
