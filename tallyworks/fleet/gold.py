"""Gold layer: service and reporting metrics computed from silver.

Captures can be heavily skewed towards one vehicle id, such as a transmitter's factory default.
They are therefore sorted only within each vehicle and hour, and hours are combined using one row each.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from tallyworks.fleet.columns import (
    ARRIVAL_ORDER,
    CAPTURE_DATE,
    CAPTURED_AT,
    LINE_CODE,
    LINE_SIGN,
    VEHICLE_ID,
)
from tallyworks.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    time_bucket,
    utc_day,
    utc_hour,
)
from tallyworks.functions.numbers import total
from tallyworks.functions.sketches import distinct_sketch, approx_quantiles
from tallyworks.operators.dedup import dedup_keep_first
from tallyworks.operators.ranking import aggregate_grouping_sets, top_n_rows
from tallyworks.operators.sequences import (
    SequenceSpec,
    cumulative_frame,
    full_partition_frame,
    with_lags,
)
from tallyworks.workspace import materialize

HOUR = "data_hora"

# Three missed polls at the five-minute polling interval.
SESSION_GAP_SECONDS = 900

ESTIMATE_GRAINS = {
    "line_day": [LINE_CODE, CAPTURE_DATE],
    "line": [LINE_CODE],
    "day": [CAPTURE_DATE],
    "all": [],
}


def _filter_identified_vehicles(silver: DataFrame) -> DataFrame:
    return silver.filter(isnotnull(VEHICLE_ID)).select(
        VEHICLE_ID, CAPTURED_AT, LINE_CODE
    )


def count_active_vehicles_per_line_hour(silver: DataFrame) -> DataFrame:
    """Return the exact distinct vehicle count per line, sign and UTC hour."""
    return (
        silver.dropna(subset=[LINE_CODE, LINE_SIGN])
        .groupBy(LINE_CODE, LINE_SIGN, utc_hour(CAPTURED_AT).alias(HOUR))
        .agg(count_distinct(VEHICLE_ID).alias("qtd_veiculos_ativos"))
    )


def first_active_hours(activity: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of the hourly vehicle counts, ordered by hour and line."""
    return top_n_rows(activity, [HOUR, LINE_CODE, LINE_SIGN], count).select(
        "position", *activity.columns
    )


def capture_gaps(silver: DataFrame) -> DataFrame:
    """Compute the seconds between each capture and the same vehicle's previous one, across lines and days."""
    sequence_spec = SequenceSpec([VEHICLE_ID], [CAPTURED_AT], utc_hour(CAPTURED_AT))
    captures_df = with_lags(
        _filter_identified_vehicles(silver),
        sequence_spec,
        CAPTURED_AT,
        ["previous_capture"],
    )
    return captures_df.withColumn(
        "gap_seconds", seconds_between("previous_capture", CAPTURED_AT)
    )


def _merge_gap_summaries(
    summaries: DataFrame, period: Column, *extra_partition_keys: Column
) -> DataFrame:
    """Roll gap summaries up to a coarser period, adding the gaps between the finer periods.

    A *gap summary* holds the sum and count of gaps per vehicle, period and line; a gap belongs to the
    line of its later capture. The row for the line with the period's first capture stores that time in
    ``opened`` and the period's last capture time in ``closed``. On all other rows, ``opened`` is null.
    """
    period_window = Window.partitionBy(
        VEHICLE_ID, "period", *extra_partition_keys
    ).orderBy("closed")
    boundary_gaps_df = summaries.withColumn("period", period).withColumns(
        {
            "bridge": micros_between(lag("closed").over(period_window), "opened"),
            "closed": F.max("closed").over(full_partition_frame(period_window)),
        }
    )
    return boundary_gaps_df.groupBy(VEHICLE_ID, "period", LINE_CODE).agg(
        (F.sum("gap_micros") + total("bridge")).alias("gap_micros"),
        (F.sum("gaps") + F.count("bridge")).alias("gaps"),
        F.min(when(isnull("bridge"), col("opened"))).alias("opened"),
        F.max("closed").alias("closed"),
    )


def _period_start_partition_key() -> Column:
    """Return a window partition key that groups the rows that start a period and separates out the rest."""
    return when(isnull("opened"), col("closed"))


def gap_summaries(silver: DataFrame) -> DataFrame:
    """Compute the daily gap summaries for each vehicle.

    Each day is independent, so a late-arriving capture only requires reprocessing one day of silver.
    """
    captured_at = col(CAPTURED_AT)
    captures_df = _filter_identified_vehicles(silver).withColumns(
        {
            "gap_micros": lit(0),
            "gaps": lit(0),
            "opened": captured_at,
            "closed": captured_at,
        }
    )
    hourly_df = _merge_gap_summaries(captures_df, utc_hour("closed"))
    return _merge_gap_summaries(
        hourly_df, utc_day("closed"), _period_start_partition_key()
    ).withColumnRenamed("period", CAPTURE_DATE)


def compute_update_intervals(summaries: DataFrame) -> DataFrame:
    """Compute the mean seconds between captures per vehicle and line, from the ``gap_summaries`` of all days.

    ``qtd_capturas_total`` is defined as the gap count plus one, so it exceeds the actual capture
    count by one on every line except the vehicle's first.
    """
    gap_count = col("gaps")
    return (
        _merge_gap_summaries(summaries, lit("ever"), _period_start_partition_key())
        .filter(isnotnull(LINE_CODE))
        .select(
            VEHICLE_ID,
            LINE_CODE,
            (try_divide("gap_micros", gap_count) / MICROS_PER_SECOND).alias(
                "intervalo_medio_segundos"
            ),
            gap_count.alias("qtd_intervalos_calculados"),
            (gap_count + 1).alias("qtd_capturas_total"),
        )
    )


def get_shortest_intervals(intervals: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` vehicle and line pairs with the shortest mean interval."""
    order_by = [asc_nulls_last("intervalo_medio_segundos"), VEHICLE_ID, LINE_CODE]
    return top_n_rows(intervals, order_by, count).select("position", *intervals.columns)


def vehicle_sessions(
    silver: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each vehicle's captures into sessions; a gap longer than ``max_gap_seconds`` starts a new session.

    Such a gap cannot fit inside a time bucket of that length, so captures are pre-aggregated per bucket.
    """
    line_buckets_df = materialize(
        _filter_identified_vehicles(silver)
        .groupBy(
            VEHICLE_ID,
            time_bucket(CAPTURED_AT, max_gap_seconds).alias("slot"),
            LINE_CODE,
        )
        .agg(
            F.min(CAPTURED_AT).alias("start"),
            F.max(CAPTURED_AT).alias("end"),
            F.count("*").alias("captures"),
        )
    )
    vehicle_window = Window.partitionBy(VEHICLE_ID).orderBy("slot")
    gap_seconds = col("silence")
    session_start = when(
        gap_seconds.isNull() | (gap_seconds > max_gap_seconds),
        struct("start", gap_seconds),
    )
    bucket_sessions_df = (
        line_buckets_df.groupBy(VEHICLE_ID, "slot")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn(
            "silence", seconds_between(lag("end").over(vehicle_window), "start")
        )
        .select(
            VEHICLE_ID,
            "slot",
            last(session_start, ignorenulls=True)
            .over(cumulative_frame(vehicle_window))
            .alias("session"),
        )
    )
    return (
        line_buckets_df.join(bucket_sessions_df, [VEHICLE_ID, "slot"])
        .groupBy(VEHICLE_ID, col("session.start").alias("session_start"))
        .agg(
            F.max("end").alias("session_end"),
            F.sum("captures").alias("captures"),
            count_distinct(LINE_CODE).alias("line_count"),
            F.max("session.silence").alias("silence_before_seconds"),
        )
    )


def last_positions(positions: DataFrame) -> DataFrame:
    """Return the latest capture for each vehicle, breaking ties by earliest arrival."""
    return dedup_keep_first(
        positions.filter(isnotnull(VEHICLE_ID)),
        [VEHICLE_ID],
        [desc(CAPTURED_AT), *ARRIVAL_ORDER],
    )


def build_vehicle_sketches(silver: DataFrame) -> DataFrame:
    """Compute the capture count and a mergeable HLL sketch of vehicle ids per line and capture date."""
    return (
        silver.dropna(subset=[VEHICLE_ID, LINE_CODE])
        .groupBy(LINE_CODE, CAPTURE_DATE)
        .agg(
            F.count("*").alias("captures"),
            distinct_sketch(VEHICLE_ID).alias("vehicles"),
        )
    )


def estimate_active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per line and day, per line, per day and overall, from ``build_vehicle_sketches`` output."""
    return aggregate_grouping_sets(
        sketches,
        ESTIMATE_GRAINS,
        F.sum("captures").alias("captures"),
        hll_sketch_estimate(hll_union_agg("vehicles")).alias("vehicles_estimate"),
    ).select("grain", LINE_CODE, CAPTURE_DATE, "captures", "vehicles_estimate")


def estimate_gap_quantiles(gaps: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 gap per line from ``capture_gaps`` output."""
    percentiles = (50, 90, 99)
    estimates = approx_quantiles(
        "gap_seconds", [percentile / 100 for percentile in percentiles]
    )
    return (
        gaps.dropna(subset=[LINE_CODE, "gap_seconds"])
        .groupBy(LINE_CODE)
        .agg(
            F.count("*").alias("gap_count"),
            *[
                estimates[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
