"""Stock-out and expiry alerts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    format_string,
    lit,
    when,
)

from tallyworks.functions.numbers import widen_to_decimal, rounded_ratio
from tallyworks.inventory.columns import (
    EXPIRY_DATE,
    LOT_ID,
    PRODUCT_ID,
    ROOM_ID,
    SERIES_KEY,
    WEEK,
    month_start,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_n_rows

# Alert level labels shown on dashboards, most urgent first.
OUT_OF_STOCK = "RUPTURA"
CRITICAL = "CRÍTICO"
EXPIRING = "VENCIMENTO PRÓXIMO"
LOW = "ATENÇÃO"
HEALTHY = "OK"
ALERT_LEVELS = (OUT_OF_STOCK, CRITICAL, EXPIRING, LOW, HEALTHY)

EXPIRY_WARNING_DAYS = 30
RECENT_DEMAND_DAYS = 28


def days_to_expiry(expiry_date: Column | str, as_of: date) -> Column:
    """Return signed days from ``as_of`` to the expiry date, or null if the date is missing."""
    return datediff(expiry_date, lit(as_of))


def days_of_cover(
    balance: Column, outflow: Column, weeks: Column, precision: int = 10
) -> Column:
    """Return how many days a balance lasts at ``outflow`` units per ``weeks`` weeks, to one decimal place.

    The result is null if there was no outflow or the value overflows ``precision``.
    """
    return rounded_ratio(widen_to_decimal(balance) * weeks * 7, outflow, precision, 1)


def alert_level(balance: Column, lower_limit: Column, days_left: Column) -> Column:
    """Return the most urgent applicable alert level, skipping checks on a null limit or expiry.

    Lots that have already expired trigger no expiry alert here; see ``lots.flag_lot_expiry``.
    """
    return (
        when(balance == 0, OUT_OF_STOCK)
        .when(balance <= lower_limit, CRITICAL)
        .when(days_left.between(1, EXPIRY_WARNING_DAYS), EXPIRING)
        .when(balance <= lower_limit * 2, LOW)
        .otherwise(HEALTHY)
    )


def alert_reason(level: Column, lower_limit: Column, days_left: Column) -> Column:
    """Return the message that explains an alert level to inventory staff."""
    messages = {
        OUT_OF_STOCK: lit("Sem estoque disponível"),
        CRITICAL: format_string(
            "Saldo abaixo do limite mínimo (%s un.)", lower_limit.cast("string")
        ),
        EXPIRING: format_string("Lote vence em %d dias", days_left),
        LOW: lit("Saldo próximo ao limite mínimo"),
        HEALTHY: lit("Estoque saudável"),
    }
    return coalesce(
        *[when(level == name, message) for name, message in messages.items()]
    )


def compute_trailing_outflow(
    weekly: DataFrame, as_of: date, lookback_days: int = RECENT_DEMAND_DAYS
) -> DataFrame:
    """Sum and count each series' outflows dated on or after ``as_of`` minus ``lookback_days``.

    The sum and count are returned instead of a mean so that callers round only once.
    """
    recent = weekly.filter(col(WEEK) >= as_of - timedelta(days=lookback_days))
    return recent.groupBy(*SERIES_KEY).agg(
        F.sum("saidas").alias("recent_outflow"), count("saidas").alias("recent_rows")
    )


def assign_alert_levels(
    current_stock: DataFrame, lots: DataFrame, as_of: date
) -> DataFrame:
    """Add days to expiry, alert level and reason to current stock, dropping rows with a null balance."""
    balance = col("saldo_final")
    lower_limit = col("limite_inferior")
    days_left = days_to_expiry(EXPIRY_DATE, as_of)
    level = alert_level(balance, lower_limit, days_left)
    return (
        lookup_join(
            current_stock.filter(balance.isNotNull()),
            lots.select(LOT_ID, EXPIRY_DATE),
            [LOT_ID],
        )
        .withColumns(
            {
                "saldo_atual": balance,
                "dias_para_vencer": days_left,
                "nivel_alerta": level,
            }
        )
        .withColumn(
            "motivo_alerta", alert_reason(col("nivel_alerta"), lower_limit, days_left)
        )
    )


def build_stock_alerts(
    current_stock: DataFrame, weekly: DataFrame, lots: DataFrame, as_of: date
) -> DataFrame:
    """Apply ``assign_alert_levels`` and add days of cover based on each series' recent demand."""
    cover_days = days_of_cover(
        col("saldo_atual"), col("recent_outflow"), col("recent_rows")
    )
    with_demand = lookup_join(
        assign_alert_levels(current_stock, lots, as_of),
        compute_trailing_outflow(weekly, as_of),
        SERIES_KEY,
    )
    return with_demand.withColumn("dias_cobertura", cover_days)


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Count alerts and distinct series per level, most frequent level first."""
    level_counts = alerts.groupBy("nivel_alerta").agg(
        count("*").alias("qtd"), count_distinct(*SERIES_KEY).alias("series_count")
    )
    return top_n_rows(level_counts, [desc("qtd"), "nivel_alerta"], len(ALERT_LEVELS))


def alert_history(weekly: DataFrame, lots: DataFrame) -> DataFrame:
    """Assign each weekly row an alert level as of its own date, and count by room, month and level."""
    balance = col("saldo_final")
    level = alert_level(balance, col("limite_inferior"), datediff(EXPIRY_DATE, WEEK))
    return (
        lookup_join(
            weekly.filter(balance.isNotNull()),
            lots.select(LOT_ID, EXPIRY_DATE),
            [LOT_ID],
        )
        .groupBy(ROOM_ID, month_start(), level.alias("nivel_alerta"))
        .agg(
            count("*").alias("row_count"), count_distinct(PRODUCT_ID).alias("products")
        )
    )
