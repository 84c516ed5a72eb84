"""Dashboard metrics computed from the weekly stock fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lag,
    lead,
    lit,
    log1p,
    max_by,
    month,
    signum,
    trunc,
    try_divide,
    when,
)

from tallyworks.functions.numbers import total
from tallyworks.inventory.alerts import days_of_cover
from tallyworks.inventory.columns import (
    PRODUCT_ID,
    ROOM_ID,
    SERIES_KEY,
    WEEK,
    month_start,
)
from tallyworks.inventory.dimensions import attach_unit_price
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import aggregate_grouping_sets
from tallyworks.operators.sequences import (
    SequenceSpec,
    cumulative_frame,
    with_running_totals,
)

# A product gets the first class whose threshold (%) exceeds the cumulative revenue share of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

TREND_GRAINS = {
    "region_category": ["month_start", "regiao", "categoria"],
    "region": ["month_start", "regiao"],
    "category": ["month_start", "categoria"],
    "all": ["month_start"],
}


def _sum_currency(amount: Column | str) -> Column:
    return total(amount).cast("decimal(38,2)")


def _sum_revenue() -> Column:
    return _sum_currency(col("saidas") * col("valor_venda_unitario")).alias("revenue")


def abc_curve(weekly_df: DataFrame) -> DataFrame:
    """Rank products by revenue and classify them by the cumulative share of higher-ranked products.

    If total revenue is not positive, shares are null and every product is class C.
    """
    revenue = col("revenue")
    total_revenue = col("revenue_total")
    revenue_bucket = -(signum(revenue) * floor(log1p(F.abs(revenue)) * 16)).cast("int")
    sales_df = weekly_df.groupBy(PRODUCT_ID).agg(
        _sum_revenue(), lit(1).alias("products")
    )
    ranked_df = with_running_totals(
        sales_df,
        SequenceSpec([], [revenue.desc(), PRODUCT_ID], revenue_bucket),
        ["products", "revenue"],
    )

    def share_of_total(amount: Column) -> Column:
        return when(
            total_revenue > 0, amount.cast("double") / total_revenue.cast("double")
        )

    preceding_revenue = col("revenue_so_far") - revenue
    class_exprs = [
        when(
            (total_revenue > 0) & (preceding_revenue * 100 < total_revenue * threshold),
            name,
        )
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked_df.select(
        PRODUCT_ID,
        revenue,
        col("products_so_far").alias("position"),
        share_of_total(revenue).alias("share"),
        share_of_total(col("revenue_so_far")).alias("cumulative_share"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def inventory_turnover(weekly_df: DataFrame, period: str = "quarter") -> DataFrame:
    """Compute turnover (outflow divided by mean stock) per series and ``month``, ``quarter`` or ``year``."""
    mean_balance = (col("saldo_inicial").cast("bigint") + col("saldo_final")) / 2
    return (
        weekly_df.groupBy(*SERIES_KEY, trunc(WEEK, period).alias(f"{period}_start"))
        .agg(
            total("saidas").alias("total_outflow"),
            avg(mean_balance).alias("mean_stock"),
        )
        .withColumn("turnover", try_divide("total_outflow", "mean_stock"))
    )


def stock_coverage(weekly_df: DataFrame, period: str = "month") -> DataFrame:
    """Compute days of cover per series and period from that period's closing stock and demand."""
    weeks_df = weekly_df.groupBy(*SERIES_KEY, WEEK).agg(
        F.min("saldo_final").alias("closing"), F.sum("saidas").alias("outflow")
    )
    closing_balance = max_by("closing", when(col("closing").isNotNull(), col(WEEK)))
    return weeks_df.groupBy(
        *SERIES_KEY, trunc(WEEK, period).alias(f"{period}_start")
    ).agg(
        closing_balance.alias("closing_balance"),
        avg("outflow").alias("mean_weekly_outflow"),
        days_of_cover(
            closing_balance, F.sum("outflow"), count("outflow"), precision=18
        ).alias("dias_cobertura"),
    )


def stockout_rate(weekly_df: DataFrame) -> DataFrame:
    """Compute the share of fact rows flagged as stock-outs, per product and month."""
    room_counts_df = weekly_df.groupBy(PRODUCT_ID, month_start(), ROOM_ID).agg(
        count("*").alias("rows"), count_if("ruptura_estoque").alias("flagged")
    )
    return room_counts_df.groupBy(PRODUCT_ID, "month_start").agg(
        F.sum("rows").alias("row_count"),
        F.sum("flagged").alias("stockout_rows"),
        (F.sum("flagged") / F.sum("rows")).alias("stockout_rate"),
        count_if(col("flagged") > 0).alias("rooms_affected"),
    )


def stockout_episodes(weekly_df: DataFrame) -> DataFrame:
    """Find runs of consecutive stock-out weeks per series. An in-stock or missing week ends a run."""
    week_window = Window.partitionBy(*SERIES_KEY).orderBy(WEEK)
    weeks_df = weekly_df.groupBy(*SERIES_KEY, WEEK).agg(
        (count_if("ruptura_estoque") > 0).alias("out")
    )
    is_continuation = lag("out").over(week_window) & (
        datediff(WEEK, lag(WEEK).over(week_window)) <= 7
    )
    stockout_weeks_df = weeks_df.withColumns(
        {
            "opens": when(is_continuation, None).otherwise(col(WEEK)),
            "is_last": lead(WEEK).over(week_window).isNull(),
        }
    ).filter("out")
    return (
        stockout_weeks_df.withColumn(
            "first_week", F.max("opens").over(cumulative_frame(week_window))
        )
        .groupBy(*SERIES_KEY, "first_week")
        .agg(
            F.max(WEEK).alias("last_week"),
            count("*").alias("weeks"),
            bool_or("is_last").alias("ongoing"),
        )
    )


def seasonality_index(weekly_df: DataFrame) -> DataFrame:
    """Compute each product's mean outflow per month of the year, relative to its overall mean."""
    monthly_df = (
        weekly_df.filter(col("saidas").isNotNull())
        .groupBy(PRODUCT_ID, month(WEEK).alias("mes"))
        .agg(count("*").alias("row_count"), F.sum("saidas").alias("outflow"))
    )
    product_window = Window.partitionBy(PRODUCT_ID)
    monthly_mean = col("outflow") / col("row_count")
    overall_mean = F.sum("outflow").over(product_window) / F.sum("row_count").over(
        product_window
    )
    return monthly_df.select(
        PRODUCT_ID,
        "mes",
        "row_count",
        monthly_mean.alias("mean_outflow"),
        try_divide(monthly_mean, overall_mean).alias("seasonal_index"),
    )


def movement_trends(
    weekly_df: DataFrame, rooms_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate monthly movements and revenue by region and product category, with subtotals labeled by ``grain``."""
    with_region_df = lookup_join(
        weekly_df, rooms_df.select(ROOM_ID, "regiao"), [ROOM_ID]
    )
    base_agg_df = (
        lookup_join(
            with_region_df, products_df.select(PRODUCT_ID, "categoria"), [PRODUCT_ID]
        )
        .groupBy(month_start(), "regiao", "categoria")
        .agg(
            count("*").alias("row_count"),
            total("entradas").alias("inflow"),
            total("saidas").alias("outflow"),
            _sum_revenue(),
            count_if("ruptura_estoque").alias("stockout_rows"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("row_count", "inflow", "outflow", "stockout_rows")
    ]
    return aggregate_grouping_sets(
        base_agg_df, TREND_GRAINS, *sum_exprs, _sum_currency("revenue").alias("revenue")
    ).select(
        "month_start",
        "grain",
        "regiao",
        "categoria",
        "row_count",
        "inflow",
        "outflow",
        "revenue",
        "stockout_rows",
    )


def alerts_by_abc_class(
    alerts_df: DataFrame, abc_df: DataFrame, rooms_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate alert count, series count and stock value at list price by region, ABC class and alert level."""
    with_region_df = lookup_join(
        alerts_df, rooms_df.select(ROOM_ID, "regiao"), [ROOM_ID]
    )
    with_class_df = lookup_join(
        with_region_df, abc_df.select(PRODUCT_ID, "abc_class"), [PRODUCT_ID]
    )
    return (
        attach_unit_price(with_class_df, products_df)
        .groupBy("regiao", "abc_class", "nivel_alerta")
        .agg(
            count("*").alias("alert_rows"),
            count_distinct(*SERIES_KEY).alias("series_count"),
            _sum_currency(col("saldo_atual") * col("preco_unitario")).alias(
                "stock_value"
            ),
        )
    )
