"""Fleet queries that run directly against a directory of raw tables.

Queries that write tables use a new workspace and return the stored results.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit

from tallyworks.fleet import bronze, gold, monitoring, travel
from tallyworks.fleet.columns import (
    CAPTURE_DATE,
    CAPTURED_AT,
    INGEST_DATE,
    INGESTED_AT,
    LINE_CODE,
    POLL_ID,
    LINE_SIGN,
    VEHICLE_ID,
)
from tallyworks.fleet.silver import POSITION_COLUMNS, build_silver, flatten_positions
from tallyworks.functions.dates import utc_day
from tallyworks.plans.fleet import FleetLake
from tallyworks.plans.fleet_cycle import run_cycle
from tallyworks.sources.raw import POLLS, RawTables
from tallyworks.workspace import new_workspace_path

CYCLE_TIMES = (datetime(2026, 7, 5, tzinfo=UTC), datetime(2026, 7, 6, tzinfo=UTC))


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)[POLLS]


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.parse_poll_snapshots(_read_polls(spark, data_dir))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(_load_snapshots(spark, data_dir))


def _create_lake(spark: SparkSession) -> FleetLake:
    return FleetLake(spark, new_workspace_path(spark, "fleet"))


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> FleetLake:
    lake = _create_lake(spark)
    lake.rebuild_silver(_load_snapshots(spark, data_dir))
    return lake


def fleet_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid polls into bronze and return an index of the stored documents."""
    lake = _create_lake(spark)
    lake.ingest(_read_polls(spark, data_dir))
    return bronze.build_document_index(lake.snapshots(allow_empty=True))


def fleet_rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the polls that fail validation and return them with their rejection reasons."""
    lake = _create_lake(spark)
    lake.quarantine_rejects(_read_polls(spark, data_dir))
    return lake.quarantine.read().select(
        POLL_ID, "fonte", INGEST_DATE, "reason", length("corpo").alias("body_length")
    )


def fleet_flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per vehicle in each poll, before cleaning."""
    return flatten_positions(_load_snapshots(spark, data_dir)).select(*POSITION_COLUMNS)


def fleet_day_overwrite(
    spark: SparkSession,
    data_dir: str,
    first_load_time: datetime = datetime(2026, 7, 5, 12, tzinfo=UTC),
    days: Sequence[date] = (date(2026, 7, 5),),
) -> DataFrame:
    """Load silver as of ``first_load_time``, reprocess ``days`` from all polls, and summarize each partition."""
    lake = _create_lake(spark)
    snapshots_df = _load_snapshots(spark, data_dir)
    lake.rebuild_silver(snapshots_df.filter(col(INGESTED_AT) < first_load_time))
    lake.reprocess_days(days, snapshots_df)
    return (
        lake.silver.read_if_any()
        .groupBy(CAPTURE_DATE)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(VEHICLE_ID).alias("vehicles"),
            F.min(CAPTURED_AT).alias("first_capture"),
            F.max(CAPTURED_AT).alias("last_capture"),
            F.max(INGESTED_AT).alias("last_ingestion"),
        )
    )


def fleet_gold_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of distinct active vehicles per line and hour from stored silver."""
    lake = _create_lake_with_silver(spark, data_dir)
    lake.refresh_activity()
    return lake.active_vehicles()


def fleet_gold_update_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of mean seconds between captures per vehicle and line from stored silver."""
    lake = _create_lake_with_silver(spark, data_dir)
    lake.refresh_intervals()
    return lake.intervals.read()


def fleet_gold_after_reprocess(
    spark: SparkSession, data_dir: str, day: date = date(2026, 7, 5)
) -> DataFrame:
    """Build both gold tables without the polls ingested on ``day``, backfill that capture date, and return their union."""
    lake = _create_lake(spark)
    snapshots_df = _load_snapshots(spark, data_dir)
    lake.rebuild_silver(snapshots_df.filter(utc_day(INGESTED_AT) != day))
    lake.refresh_gold(lake.silver.days())
    lake.reprocess_days([day], snapshots_df)
    lake.refresh_gold([day])
    activity_df = lake.active_vehicles().withColumn(
        "table_name", lit(lake.activity.name)
    )
    intervals_df = lake.intervals.read().withColumn(
        "table_name", lit(lake.intervals.name)
    )
    combined_df = activity_df.unionByName(intervals_df, allowMissingColumns=True)
    key_columns = ["table_name", LINE_CODE, LINE_SIGN, gold.HOUR, VEHICLE_ID]
    return combined_df.select(*key_columns, *combined_df.drop(*key_columns).columns)


def fleet_refresh_cycle(
    spark: SparkSession, data_dir: str, cycle_times: Sequence[datetime] = CYCLE_TIMES
) -> DataFrame:
    """Run a refresh cycle at each of ``cycle_times`` plus a final one, and return the control totals after each."""
    lake = _create_lake(spark)
    pending_df = _read_polls(spark, data_dir)
    totals = []
    for cycle, cutoff in enumerate([*cycle_times, None], 1):
        is_due = lit(True) if cutoff is None else col(INGESTED_AT) < cutoff
        run_cycle(lake, pending_df.filter(is_due))
        pending_df = pending_df.filter(~is_due)
        totals.append(lake.control_totals().select(lit(cycle).alias("cycle"), "*"))
    return reduce(DataFrame.unionByName, totals)


def fleet_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, duplicate and retained vehicle records per ingestion date."""
    return monitoring.cleaning_report(_load_snapshots(spark, data_dir))


def fleet_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted polls, new captures and ingestion delay per feed and hour."""
    return monitoring.feed_freshness(_read_polls(spark, data_dir))


def fleet_capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture with the time since the same vehicle's previous capture."""
    return gold.capture_gaps(_load_silver(spark, data_dir))


def fleet_first_active_hours(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the earliest line and hour pairs with captures, showing how far back late-arriving data goes."""
    return gold.first_active_hours(
        gold.count_active_vehicles_per_line_hour(_load_silver(spark, data_dir)), count
    )


def fleet_fastest_reporting_vehicles(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the vehicle and line pairs that report most frequently."""
    intervals_df = gold.compute_update_intervals(
        gold.gap_summaries(_load_silver(spark, data_dir))
    )
    return gold.get_shortest_intervals(intervals_df, count)


def fleet_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's reporting sessions, with the inactivity gap before each."""
    return gold.vehicle_sessions(_load_silver(spark, data_dir))


def fleet_line_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance driven and mean speed per line and hour, excluding signal losses and speed outliers."""
    return travel.line_speeds(_load_silver(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a vehicle sketch per line and day, and use the sketches to estimate distinct vehicles at every grain."""
    lake = _create_lake(spark)
    lake.sketch_vehicles(_load_silver(spark, data_dir))
    return gold.estimate_active_vehicles(lake.sketches.read_if_any())


def approx_capture_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time between captures per line."""
    return gold.estimate_gap_quantiles(gold.capture_gaps(_load_silver(spark, data_dir)))
