"""Lot expiry: FEFO lot selection, expiry flags and projected expiry losses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    first,
    greatest,
    isnull,
    last,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import widen_to_decimal
from tallyworks.inventory.alerts import days_to_expiry, compute_trailing_outflow
from tallyworks.inventory.columns import EXPIRY_DATE, LOT_ID, SERIES_KEY, WEEK
from tallyworks.inventory.facts import Dimensions, resolve_movements
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sequences import (
    RANGE_ID_COLUMN,
    chunk_by_range,
    cumulative_frame,
    full_partition_frame,
)
from tallyworks.workspace import materialize


def filter_candidate_lots(lots_df: DataFrame) -> DataFrame:
    """Return the raw lot rows eligible for picking: those with a non-null series key, lot id and expiry date."""
    return lots_df.select(*SERIES_KEY, LOT_ID, EXPIRY_DATE).dropna()


def pick_lot_fefo(weeks_df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Assign a lot to each distinct series and week using first expired, first out (FEFO).

    Selects the lot with the earliest expiry on or after the week (lowest id on a tie). If all lots
    have expired, falls back to the most recently expired one (highest id on a tie) and sets
    ``expired`` to true. Series without candidate lots are dropped.

    Weeks and expiry dates are unioned into one timeline per series and scanned in descending order.
    This avoids joining every week to every lot, and a timeline has at most two rows per calendar day.
    """
    expiries_df = (
        filter_candidate_lots(lots_df)
        .groupBy(*SERIES_KEY, EXPIRY_DATE)
        .agg(
            struct(EXPIRY_DATE, F.min(LOT_ID).alias(LOT_ID)).alias("_lowest"),
            struct(EXPIRY_DATE, F.max(LOT_ID).alias(LOT_ID)).alias("_highest"),
        )
        .withColumnRenamed(EXPIRY_DATE, WEEK)
    )
    timeline_df = weeks_df.unionByName(
        expiries_df, allowMissingColumns=True
    ).withColumn("_is_week", isnull("_lowest"))
    descending_window = Window.partitionBy(*SERIES_KEY).orderBy(desc(WEEK), "_is_week")
    filled_df = timeline_df.withColumns(
        {
            "_next": last("_lowest", ignorenulls=True).over(
                cumulative_frame(descending_window)
            ),
            "_last": first("_highest", ignorenulls=True).over(
                full_partition_frame(descending_window)
            ),
        }
    )
    selected_lot = coalesce("_next", "_last")
    return filled_df.filter("_is_week AND _last IS NOT NULL").select(
        *weeks_df.columns,
        selected_lot[LOT_ID].alias(LOT_ID),
        selected_lot[EXPIRY_DATE].alias(EXPIRY_DATE),
        isnull("_next").alias("expired")
    )


def flag_lot_expiry(lots_df: DataFrame, as_of: date) -> DataFrame:
    """Bucket each lot by days to expiry. A lot that expires on ``as_of`` counts as expired."""
    days_left = days_to_expiry(EXPIRY_DATE, as_of)
    expiry_flag = (
        when(days_left.isNull(), "unknown")
        .when(days_left <= 0, "expired")
        .when(days_left <= 30, "within_30")
        .when(days_left <= 90, "within_90")
        .otherwise("later")
    )
    return lots_df.select(
        LOT_ID,
        EXPIRY_DATE,
        "quantidade_inicial",
        days_left.alias("dias_para_vencer"),
        expiry_flag.alias("expiry_flag"),
    )


def compute_unexpired_stock(
    lots_df: DataFrame, ledger_df: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Compute the units ``remaining`` per series and unexpired lot, net of all its outflows in the weekly fact."""
    unexpired_df = materialize(
        dimensions.lots.filter(col(EXPIRY_DATE) > as_of).select(
            LOT_ID, EXPIRY_DATE, "quantidade_inicial"
        )
    )
    # Most ledger rows belong to expired lots, so filter them out before deduplication.
    movements_df = resolve_movements(
        lookup_join(ledger_df, unexpired_df, [LOT_ID], "left_semi"),
        dimensions._replace(lots=unexpired_df),
        ["saidas"],
    )
    outflow_df = movements_df.groupBy(*SERIES_KEY, LOT_ID).agg(
        F.sum("saidas").alias("drawn")
    )
    series_lots_df = lookup_join(
        lots_df.select(*SERIES_KEY, LOT_ID).dropna(), unexpired_df, [LOT_ID], "inner"
    ).distinct()
    remaining = greatest(zeroifnull("quantidade_inicial") - zeroifnull("drawn"), lit(0))
    return series_lots_df.join(outflow_df, [*SERIES_KEY, LOT_ID], "left").select(
        *SERIES_KEY, LOT_ID, EXPIRY_DATE, remaining.alias("remaining")
    )


def expiry_loss(stock_df: DataFrame, weekly_df: DataFrame, as_of: date) -> DataFrame:
    """Project the units sold and lost per lot, assuming FEFO consumption at the recent demand rate.

    ``stock_df`` is the output of ``compute_unexpired_stock``. A series' cumulative loss at any date is
    the running maximum of expired supply minus demand. That maximum is computed over blocks of lots
    with the same expiry date, and each block's open demand is then allocated to its lots, so no
    single task has to hold all lots of a series.
    """
    stock_df, _ = chunk_by_range(stock_df, SERIES_KEY, [EXPIRY_DATE, LOT_ID])
    stock_df = stock_df.withColumn("_block", struct(EXPIRY_DATE, RANGE_ID_COLUMN))
    blocks_df = stock_df.groupBy(*SERIES_KEY, "_block").agg(
        F.sum("remaining").alias("supply")
    )

    expiry_window = Window.partitionBy(*SERIES_KEY).orderBy("_block")
    unit_days = widen_to_decimal(col("recent_outflow")) * days_to_expiry(
        col("_block")[EXPIRY_DATE], as_of
    )
    demand = when(
        col("recent_outflow") > 0,
        call_function("div", unit_days, col("recent_rows") * 7),
    )
    supply_demand_df = lookup_join(
        blocks_df, compute_trailing_outflow(weekly_df, as_of), SERIES_KEY
    ).withColumns(
        {
            "demand": zeroifnull(demand),
            "supplied": F.sum("supply").over(cumulative_frame(expiry_window)),
        }
    )
    preceding_window = expiry_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_loss = greatest(
        F.max(col("supplied") - col("demand")).over(preceding_window), lit(0)
    )
    prior_sales = col("supplied") - col("supply") - prior_loss
    open_demand_df = supply_demand_df.select(
        *SERIES_KEY, "_block", (col("demand") - prior_sales).alias("open_demand")
    )

    remaining = col("remaining")
    preceding_units = (
        F.sum(remaining).over(
            cumulative_frame(Window.partitionBy(*SERIES_KEY, "_block").orderBy(LOT_ID))
        )
        - remaining
    )
    projected_sold = least(
        greatest(col("open_demand") - preceding_units, lit(0)), remaining
    )
    return (
        stock_df.join(open_demand_df, [*SERIES_KEY, "_block"])
        .select(
            *SERIES_KEY,
            LOT_ID,
            EXPIRY_DATE,
            remaining,
            projected_sold.alias("projected_sold")
        )
        .withColumn("projected_loss", remaining - col("projected_sold"))
    )
