"""Weekly ledger operations: gap detection, balance roll-forward and generation of new rows.

Windows in this module contain one row per series and date, so their size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import iso_year_week, weeks_after
from tallyworks.functions.numbers import total
from tallyworks.inventory.columns import LOT_ID, SERIES_KEY, WEEK
from tallyworks.inventory.dimensions import attach_unit_price
from tallyworks.inventory.lots import pick_lot_fefo
from tallyworks.operators.sequences import cumulative_frame


def get_series_weeks(ledger: DataFrame) -> DataFrame:
    """Return the distinct dates of each series."""
    return ledger.select(*SERIES_KEY, WEEK).dropna().distinct()


def merge_series_states(states: DataFrame) -> DataFrame:
    """Merge ``series_state`` rows into one per series. Row order and duplicates do not affect the result."""
    # Nulls sort below all values, so the max of the negated balance selects the minimum non-null balance.
    latest_state = F.max(
        struct(
            "last_week",
            (-col("saldo_final").cast("bigint")).alias("negated"),
            "saldo_final",
        )
    )
    return states.groupBy(*SERIES_KEY).agg(
        F.min("first_week").alias("first_week"),
        latest_state["last_week"].alias("last_week"),
        latest_state["saldo_final"].alias("saldo_final"),
    )


def series_state(ledger: DataFrame) -> DataFrame:
    """Return each series' first week, last week and minimum closing balance in the last week."""
    valid_df = ledger.dropna(subset=[*SERIES_KEY, WEEK])
    week = col(WEEK)
    return merge_series_states(
        valid_df.select(
            *SERIES_KEY,
            week.alias("first_week"),
            week.alias("last_week"),
            "saldo_final",
        )
    )


def generate_missing_weeks(state_df: DataFrame, as_of: date) -> DataFrame:
    """Generate one row per series and week after ``last_week`` through ``as_of``, on the same weekday."""
    return state_df.withColumn(WEEK, explode(weeks_after(col("last_week"), lit(as_of))))


def unreported_weeks(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return each series' missing weeks: ``interior`` gaps between its dates and ``tail`` gaps through ``as_of``."""
    next_week = col("_following")
    gap_end = coalesce(date_sub(next_week, 1), lit(as_of))
    return (
        get_series_weeks(ledger)
        .withColumn(
            "_following", lead(WEEK).over(Window.partitionBy(*SERIES_KEY).orderBy(WEEK))
        )
        .select(
            *SERIES_KEY,
            explode(weeks_after(col(WEEK), gap_end)).alias(WEEK),
            when(next_week.isNull(), "tail").otherwise("interior").alias("kind"),
        )
    )


def roll_forward_balances(flows_df: DataFrame) -> DataFrame:
    """Roll each series' balance forward by week, capping outflow at the available stock.

    Expects one row per series and week with ``entradas`` and ``demand``; the first week's ``opening``
    is the initial balance. Adds the opening and closing balances, ``saidas``, ``unmet_demand`` and
    the stock-out flag.

    Flooring at zero is a recurrence, but it has a closed form (Lindley, 1952): the balance is the
    unfloored running balance plus the largest shortfall to date.
    """
    week_window = Window.partitionBy(*SERIES_KEY).orderBy(WEEK)
    inflow = col("entradas")
    demand = col("demand")
    unfloored_balance = col("_unfloored")
    initial_balance = zeroifnull(
        first("opening").over(cumulative_frame(week_window))
    ).cast("bigint")
    fulfilled_demand = least(demand, col("saldo_inicial") + inflow)
    return (
        flows_df.withColumns(
            {
                "opening": initial_balance,
                "_unfloored": initial_balance
                + F.sum(inflow - demand).over(cumulative_frame(week_window)),
            }
        )
        .withColumn(
            "saldo_final",
            unfloored_balance
            - least(
                F.min(unfloored_balance).over(cumulative_frame(week_window)), lit(0)
            ),
        )
        .withColumn(
            "saldo_inicial", coalesce(lag("saldo_final").over(week_window), "opening")
        )
        .withColumns(
            {
                "saidas": fulfilled_demand,
                "unmet_demand": demand - fulfilled_demand,
                "ruptura_estoque": col("saldo_final") == 0,
            }
        )
        .drop("opening", "_unfloored")
    )


def recompute_balances(weekly_df: DataFrame) -> DataFrame:
    """Recompute all weekly balances using only the flows and each series' first opening balance."""
    flows_df = weekly_df.groupBy(*SERIES_KEY, WEEK).agg(
        total("entradas").alias("entradas"),
        total("saidas").alias("demand"),
        F.max("saldo_inicial").alias("opening"),
    )
    return roll_forward_balances(flows_df).select(
        *SERIES_KEY,
        WEEK,
        "saldo_inicial",
        "entradas",
        "demand",
        "saidas",
        "unmet_demand",
        "saldo_final",
        "ruptura_estoque",
    )


def extend_ledger(
    state_df: DataFrame,
    flows_df: DataFrame,
    lots_df: DataFrame,
    products_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the new ledger rows that extend each series from its ``series_state`` through ``as_of``.

    Unreported flows default to zero. Series with no candidate lot produce no rows.
    """
    missing_weeks_df = generate_missing_weeks(state_df, as_of).select(
        *SERIES_KEY, WEEK, col("saldo_final").alias("opening")
    )
    reported_flows_df = (
        flows_df.filter(col(WEEK) <= as_of)
        .groupBy(*SERIES_KEY, WEEK)
        .agg(F.sum("entradas").alias("entradas"), F.sum("demanda").alias("demand"))
    )
    weekly_flows_df = missing_weeks_df.join(
        reported_flows_df, [*SERIES_KEY, WEEK], "left"
    ).fillna(0, ["entradas", "demand"])
    new_rows_df = attach_unit_price(
        roll_forward_balances(pick_lot_fefo(weekly_flows_df, lots_df)), products_df
    )
    return new_rows_df.withColumns(iso_year_week(WEEK)).select(
        *SERIES_KEY,
        WEEK,
        "ano",
        "semana_numero",
        "saldo_inicial",
        "entradas",
        "saidas",
        "saldo_final",
        "ruptura_estoque",
        LOT_ID,
        col("preco_unitario").alias("valor_venda_unitario"),
    )
