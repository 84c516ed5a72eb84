"""Monthly stock limits derived from each series' historical demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, trunc

from tallyworks.forecast.advice import (
    ORDER_CYCLE_WEEKS,
    outflow_aggregates,
    classify_predictability,
)
from tallyworks.forecast.columns import LOWER_BOUND, SAFETY_MARGIN, UPPER_BOUND
from tallyworks.functions.numbers import percent_of_ratio
from tallyworks.inventory.columns import SERIES_KEY, WEEK

MONTH = "mes_referencia"


def monthly_limits(weekly_df: DataFrame, min_history_rows: int = 4) -> DataFrame:
    """Compute limits per series and month: safety stock (lower) and safety stock plus one order cycle's demand (upper).

    Only rows before the month are used, so the limits are point-in-time correct. Limits that overflow their
    column type are null. Rows are pre-aggregated by month, so each window partition has at most one row per month.
    """
    monthly_df = weekly_df.groupBy(*SERIES_KEY, trunc(WEEK, "month").alias(MONTH)).agg(
        *outflow_aggregates()
    )
    prior_months_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = monthly_df.withColumns(
        {
            name: F.sum(name).over(prior_months_window)
            for name in monthly_df.drop(*SERIES_KEY, MONTH).columns
        }
    )

    outflow_count = col("known")
    outflow_sum = col("outflow")
    tier = classify_predictability(
        outflow_count * col("squares") - outflow_sum * outflow_sum, outflow_sum
    )
    cycle_demand_ratio = greatest(outflow_sum, lit(0)) * ORDER_CYCLE_WEEKS, greatest(
        outflow_count, lit(1)
    )
    percent_by_bound = {
        LOWER_BOUND: col(SAFETY_MARGIN),
        UPPER_BOUND: col(SAFETY_MARGIN) + 100,
    }
    limit_cols = [
        percent_of_ratio(percent, *cycle_demand_ratio).alias(name)
        for name, percent in percent_by_bound.items()
    ]
    classified_df = cumulative_df.filter(
        col("history_rows") >= min_history_rows
    ).withColumn(SAFETY_MARGIN, tier[SAFETY_MARGIN])
    return classified_df.select(*SERIES_KEY, MONTH, SAFETY_MARGIN, *limit_cols)
