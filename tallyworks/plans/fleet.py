"""Fleet bronze, silver and gold tables and the jobs that load them."""

import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from tallyworks.fleet import bronze, gold, schemas
from tallyworks.fleet.columns import (
    CAPTURE_DATE,
    CAPTURED_AT,
    INGEST_DATE,
    INGESTED_AT,
    LINE_CODE,
    POLL_ID,
    VEHICLE_ID,
)
from tallyworks.fleet.gold import HOUR
from tallyworks.fleet.silver import (
    build_silver,
    build_silver_with_audit,
    filter_new_captures,
)
from tallyworks.functions.dates import (
    SECONDS_PER_HOUR,
    is_in_dates,
    time_bucket,
    utc_day,
)
from tallyworks.functions.numbers import total
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import sort_nulls_last
from tallyworks.operators.tally import WriteMetrics
from tallyworks.session import apply_runtime_defaults, run_concurrently
from tallyworks.sources.inbox import Inbox
from tallyworks.sources.tables import (
    DailyTable,
    StateTable,
    Table,
    conform_to_schema,
    empty_dataframe,
)
from tallyworks.workspace import materialize

log = logging.getLogger(__name__)

GOLD_TABLES = ("activity", "intervals")


class IngestReport(NamedTuple):
    """Counts of landed and rejected polls. Polls already in bronze are excluded from both."""

    landed: int
    rejected: int


class CleaningReport(NamedTuple):
    """Counts from a silver rebuild; ``raw_rows`` is the sum of the invalid, duplicate and final rows."""

    corrupt_documents: int
    raw_rows: int
    invalid_rows: int
    duplicate_rows: int
    final_rows: int


class FleetLake:
    """Fleet tables under a common base path. Every job is safe to rerun after a failure.

    Args:
        multiline: Whether bronze is loaded by an external poller that writes one document per file.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, multiline: bool = False
    ) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.folder = base_path
        self.multiline = multiline
        self.bronze = f"{base_path}/bronze"
        self.inbox = Inbox(spark, self.bronze, f"{base_path}/index/files")
        self.landed_polls = DailyTable(
            spark, f"{base_path}/index/polls", schemas.LANDED_POLLS_SCHEMA, INGEST_DATE
        )
        self.quarantine = Table(
            spark, f"{base_path}/rejected/polls", schemas.QUARANTINE_SCHEMA
        )
        self.silver = DailyTable(
            spark,
            f"{base_path}/silver",
            schemas.SILVER_SCHEMA,
            CAPTURE_DATE,
            CAPTURED_AT,
        )
        self.gap_summaries = DailyTable(
            spark,
            f"{base_path}/gold/gap_summaries",
            schemas.GAP_SUMMARIES_SCHEMA,
            CAPTURE_DATE,
        )
        self.sketches = DailyTable(
            spark,
            f"{base_path}/gold/vehicle_sketches",
            schemas.VEHICLE_SKETCHES_SCHEMA,
            CAPTURE_DATE,
        )
        self.activity = DailyTable(
            spark,
            f"{base_path}/gold/veiculos_ativos_por_linha_hora",
            schemas.ACTIVITY_SCHEMA,
            CAPTURE_DATE,
            None,
            (HOUR, LINE_CODE),
        )
        self.intervals = Table(
            spark,
            f"{base_path}/gold/intervalo_atualizacao_por_veiculo",
            schemas.INTERVALS_SCHEMA,
        )
        self.last_positions = StateTable(
            Table(
                spark, f"{base_path}/gold/last_positions", schemas.LAST_POSITIONS_SCHEMA
            ),
            gold.last_positions,
        )

    def ingest(self, polls_df: DataFrame) -> IngestReport:
        """Land valid polls in bronze and quarantine the rest, skipping polls that are already stored.

        The ingestion dates are also indexed up front, in case a previous run failed between landing and indexing.
        """
        ingest_dates = self._arrival_days(polls_df)
        metrics = WriteMetrics(landed=count("*"))
        self.index_bronze(ingest_dates)
        valid_df = metrics.watch(
            bronze.filter_valid_polls(
                polls_df.join(
                    self.landed_polls.read(ingest_dates), POLL_ID, "left_anti"
                )
            )
        )
        write_bronze = partial(
            bronze.land_snapshots, valid_df, self.bronze, vetted=True
        )
        _, rejected_count = run_concurrently(
            self.spark, write_bronze, partial(self.quarantine_rejects, polls_df)
        )
        self.index_bronze(ingest_dates)
        report = IngestReport(rejected=rejected_count, **metrics.counts())
        log.info("bronze: %s", report)
        return report

    def index_bronze(self, ingest_dates: Iterable[date] | None = None) -> None:
        """Index new files for ``ingest_dates`` (default: all) to make them visible to the streams.

        ``ingest`` does this automatically; call it directly for files from an external poller. Poll IDs are
        written before their file names, so a failure in between can at worst duplicate IDs.
        """

        def append_poll_ids(file_names: list[str]) -> None:
            self.landed_polls.append(
                bronze.read_poll_ids(self.spark, self.inbox.locate(file_names))
            )

        suffixes = (
            ""
            if ingest_dates is None
            else tuple(f"={day.isoformat()}" for day in ingest_dates)
        )
        partition_dirs = [
            name
            for name in bronze.list_partition_dirs(self.spark, self.bronze)
            if name.endswith(suffixes)
        ]
        self.inbox.register(
            partition_dirs, before=None if self.multiline else append_poll_ids
        )

    def quarantine_rejects(self, polls_df: DataFrame) -> int:
        """Quarantine invalid polls with their rejection reasons and return their count."""
        return sum(
            self.quarantine.insert_if_absent(bronze.rejected_polls(polls_df), [POLL_ID])
        )

    def snapshots(self, allow_empty: bool = False) -> DataFrame:
        """Read and parse all bronze documents. Raises if there are none, unless ``allow_empty`` is set."""
        return bronze.read_snapshots(
            self.spark, self.bronze, self.multiline, allow_empty
        )

    def rebuild_silver(self, snapshots_df: DataFrame | None = None) -> CleaningReport:
        """Overwrite the silver partition of every capture date in ``snapshots_df`` (default: all of bronze)."""
        is_valid = isnotnull(CAPTURE_DATE)
        report_count = col("reports")
        is_corrupt = col("corrupt")
        metrics = WriteMetrics(
            corrupt_documents=F.sum(when(is_corrupt, report_count)),
            raw_rows=F.sum(when(~is_corrupt, report_count)),
            invalid_rows=F.sum(when(~is_corrupt & ~is_valid, report_count)),
            duplicate_rows=F.sum(when(is_valid, report_count - 1)),
            final_rows=count_if(is_valid),
        )
        audited_df = build_silver_with_audit(
            self.snapshots() if snapshots_df is None else snapshots_df
        )
        self.silver.overwrite_days(
            _with_run_id(audited_df, None),
            last_step=lambda df: metrics.watch(df).filter(is_valid),
        )
        report = CleaningReport(**metrics.counts())
        log.info("silver: %s", report)
        return report

    def reprocess_days(
        self, capture_dates: Sequence[date], snapshots_df: DataFrame | None = None
    ) -> None:
        """Rebuild only ``capture_dates``. All snapshots are read because captures can arrive arbitrarily late."""
        captures_df = build_silver(
            self.snapshots() if snapshots_df is None else snapshots_df
        )
        self.silver.replace_days(
            _with_run_id(
                captures_df.filter(is_in_dates(col(CAPTURE_DATE), capture_dates)), None
            ),
            capture_dates,
        )

    def merge_increment(
        self, snapshots_df: DataFrame, run_id: int | None = None
    ) -> list[date]:
        """Append new captures to silver, tagged with ``run_id``, and return the batch's capture dates.

        Only the hours in the batch are read from silver, and no existing file is rewritten. Replaying the same
        snapshots appends nothing but returns the same dates, so a rerun still brings gold up to date.
        """
        incoming_df = conform_to_schema(
            _with_run_id(build_silver(snapshots_df), run_id), schemas.SILVER_SCHEMA
        ).persist()
        try:
            date_by_hour = dict(
                incoming_df.select(
                    time_bucket(CAPTURED_AT, SECONDS_PER_HOUR), CAPTURE_DATE
                )
                .distinct()
                .collect()
            )
            if date_by_hour:
                self.silver.append(
                    filter_new_captures(
                        self.silver.read(date_by_hour.values(), date_by_hour),
                        incoming_df,
                    )
                )
        finally:
            incoming_df.unpersist()
        return sorted(set(date_by_hour.values()))

    def refresh_gold(self, changed_dates: Sequence[date] | None = None) -> None:
        """Refresh both gold tables from silver, incrementally if ``changed_dates`` is given."""
        run_concurrently(
            self.spark,
            partial(self.refresh_activity, changed_dates),
            partial(self.refresh_intervals, changed_dates),
        )

    def extend_gold(
        self, appended_dates: Sequence[date], tables: Collection[str] = GOLD_TABLES
    ) -> None:
        """Refresh ``tables`` more cheaply than ``refresh_gold``, for silver partitions that only received appends."""
        refresh_fns = {
            "activity": self.refresh_activity,
            "intervals": partial(self.refresh_intervals, only_grown=True),
        }
        run_concurrently(
            self.spark,
            *[partial(refresh_fns[table], appended_dates) for table in tables],
        )

    def refresh_activity(self, changed_dates: Sequence[date] | None = None) -> None:
        """Recompute hourly vehicle counts for all dates, or only for ``changed_dates`` and missing partitions."""
        if refresh_dates := self._days_to_redo(self.activity, changed_dates):
            counts_df = gold.count_active_vehicles_per_line_hour(
                self.silver.read(refresh_dates)
            )
            self.activity.replace_days(
                counts_df.withColumn(CAPTURE_DATE, utc_day(HOUR)), refresh_dates
            )

    def refresh_intervals(
        self, changed_dates: Sequence[date] | None = None, only_grown: bool = False
    ) -> None:
        """Overwrite the mean capture intervals, recomputing gap summaries only for changed or missing dates.

        Set ``only_grown`` if those dates only received appends; vehicles absent from them keep their existing rows.
        """
        if refresh_dates := self._days_to_redo(self.gap_summaries, changed_dates):
            self.gap_summaries.replace_days(
                gold.gap_summaries(self.silver.read(refresh_dates)), refresh_dates
            )
        summaries_df = self.gap_summaries.read_if_any()
        unchanged_df = empty_dataframe(self.spark, schemas.INTERVALS_SCHEMA)
        if only_grown and self.intervals.exists():
            affected_vehicles_df = (
                self.gap_summaries.read(refresh_dates).select(VEHICLE_ID).distinct()
            )
            summaries_df = lookup_join(
                summaries_df, affected_vehicles_df, [VEHICLE_ID], "left_semi"
            )
            unchanged_df = lookup_join(
                self.intervals.read(), affected_vehicles_df, [VEHICLE_ID], "left_anti"
            )
        intervals_df = gold.compute_update_intervals(summaries_df).unionByName(
            unchanged_df
        )
        self.intervals.replace(
            sort_nulls_last(
                intervals_df, ["intervalo_medio_segundos", VEHICLE_ID, LINE_CODE]
            )
        )

    def active_vehicles(self) -> DataFrame:
        """Read the hourly vehicle counts for all dates."""
        return self.activity.read_if_any().drop(CAPTURE_DATE)

    def sketch_vehicles(self, silver_df: DataFrame) -> None:
        """Overwrite the vehicle sketches for the capture dates in ``silver_df``."""
        self.sketches.overwrite_days(gold.build_vehicle_sketches(silver_df))

    def control_totals(self) -> DataFrame:
        """Return one row of current control totals; a missing table counts as 0."""
        silver_df = self.silver.read_if_any()
        partition_paths = self.inbox.locate(
            bronze.list_partition_dirs(self.spark, self.bronze)
        )
        totals_dfs = [
            bronze.read_raw_documents(self.spark, partition_paths, self.multiline).agg(
                count("*").alias("bronze_documents")
            ),
            silver_df.agg(
                count("*").alias("silver_rows"),
                count_distinct(CAPTURE_DATE).alias("silver_days"),
            ),
            self.active_vehicles().agg(
                count("*").alias("activity_rows"),
                F.sum("qtd_veiculos_ativos").alias("vehicle_hours"),
            ),
            self.intervals.read().agg(
                count("*").alias("interval_rows"),
                F.sum("qtd_intervalos_calculados").alias("gap_count"),
            ),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), totals_dfs
        )
        # Materialize now: Spark would otherwise treat a later scan of the same paths as identical to this one.
        return materialize(
            combined_df.agg(*[total(name).alias(name) for name in combined_df.columns])
        )

    def _arrival_days(self, polls_df: DataFrame) -> list[date]:
        if self.multiline:
            raise ValueError(
                "this lake's bronze holds one document per file and cannot take JSON Lines"
            )
        return [
            day for (day,) in polls_df.select(utc_day(INGESTED_AT)).distinct().collect()
        ]

    def _days_to_redo(
        self, table: DailyTable, changed_dates: Sequence[date] | None
    ) -> set[date]:
        """Return ``changed_dates`` plus dates missing from ``table``, or all dates if None (requires silver data)."""
        if changed_dates is not None:
            return set(self.silver.days()).difference(table.days()).union(changed_dates)
        if not self.silver.days():
            raise FileNotFoundError(f"no day is stored under {self.silver.path}")
        return {*self.silver.days(), *table.days()}


def _with_run_id(captures_df: DataFrame, run_id: int | None) -> DataFrame:
    return captures_df.withColumn("added_in_run", lit(run_id))
