"""Data quality checks for the raw stock tables and the fact tables built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_estimate,
    isnull,
    lit,
    when,
)

from tallyworks.functions.sketches import distinct_sketch, approx_quantiles
from tallyworks.inventory.columns import (
    FACT_GRAIN,
    LOT_ID,
    PRODUCT_ID,
    ROOM_ID,
    SERIES_KEY,
    WEEK,
)
from tallyworks.inventory.dimensions import check_lot_consistency
from tallyworks.operators.constraints import MaxLength, NotNull, Unique
from tallyworks.operators.dedup import distinct_dimension_rows
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sequences import chunk_by_range, with_lags
from tallyworks.sources.raw import LEDGER, LOTS, PRODUCTS, ROOMS

# Constraints a relational warehouse would enforce on these tables: keys and maximum string lengths.
WAREHOUSE_RULES = {
    ROOMS: [
        NotNull(ROOM_ID),
        MaxLength("nome", 150),
        MaxLength("regiao", 100),
        MaxLength("cidade", 150),
        MaxLength("uf", 2),
        Unique([ROOM_ID]),
    ],
    PRODUCTS: [
        NotNull(PRODUCT_ID),
        MaxLength("nome", 255),
        MaxLength("categoria", 100),
        MaxLength("fabricante", 150),
        MaxLength("principio_ativo", 255),
        Unique([PRODUCT_ID]),
    ],
    LOTS: [NotNull(LOT_ID), Unique([LOT_ID])],
    LEDGER: [*map(NotNull, FACT_GRAIN), NotNull("saldo_final"), Unique(FACT_GRAIN)],
}


def find_unresolved_rows(
    ledger_df: DataFrame,
    rooms_df: DataFrame,
    products_df: DataFrame,
    lots_df: DataFrame,
) -> DataFrame:
    """Return the ledger rows excluded from the fact tables, with all their columns and the first matching ``reason``."""
    joined_df = lookup_join(
        ledger_df,
        distinct_dimension_rows(rooms_df, ROOM_ID, []).withColumn("_room", lit(True)),
        [ROOM_ID],
    )
    joined_df = lookup_join(
        joined_df,
        distinct_dimension_rows(products_df, PRODUCT_ID, []).withColumn(
            "_product", lit(True)
        ),
        [PRODUCT_ID],
    )
    joined_df = lookup_join(
        joined_df, check_lot_consistency(lots_df).select(LOT_ID, "agreed"), [LOT_ID]
    )
    reason = (
        when(greatest(*map(isnull, FACT_GRAIN)), "null_key")
        .when(isnull("_room"), "unknown_room")
        .when(isnull("_product"), "unknown_product")
        .when(isnull("agreed"), "unknown_lot")
        .when(~col("agreed"), "conflicting_lot")
    )
    return joined_df.select(*ledger_df.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def audit_balances(weekly_df: DataFrame) -> DataFrame:
    """Return the fact rows whose balances do not reconcile with the flows, the previous row or the stock-out flag."""
    opening_balance = col("saldo_inicial").cast("bigint")
    closing_balance = col("saldo_final")
    checks_df = weekly_df.select(
        *FACT_GRAIN,
        "saldo_inicial",
        closing_balance,
        (closing_balance - (opening_balance + col("entradas") - col("saidas"))).alias(
            "sum_error"
        ),
        coalesce(col("ruptura_estoque") != (closing_balance == 0), lit(False)).alias(
            "flag_wrong"
        ),
    )
    return (
        with_lags(
            *chunk_by_range(checks_df, SERIES_KEY, [WEEK, LOT_ID]),
            "saldo_final",
            ["carried"],
        )
        .select(
            *FACT_GRAIN,
            "sum_error",
            (opening_balance - col("carried")).alias("carry_error"),
            "flag_wrong",
        )
        .filter("sum_error != 0 OR carry_error != 0 OR flag_wrong")
    )


def _approx_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(distinct_sketch(column))


def profile_products(ledger_df: DataFrame) -> DataFrame:
    """Profile the raw ledger per product in a single pass, using fixed-size sketches."""
    outflow_quantiles = approx_quantiles(col("saidas").cast("double"), [0.5, 0.95])
    return (
        ledger_df.filter(col(PRODUCT_ID).isNotNull())
        .groupBy(PRODUCT_ID)
        .agg(
            count("*").alias("row_count"),
            F.max(WEEK).alias("last_week"),
            _approx_distinct_count(ROOM_ID).alias("rooms_estimate"),
            _approx_distinct_count(LOT_ID).alias("lots_estimate"),
            outflow_quantiles[0].alias("outflow_p50"),
            outflow_quantiles[1].alias("outflow_p95"),
        )
    )
