"""Parquet table abstractions: tables with atomic commits, upsertable state tables and date-partitioned tables."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from tallyworks.functions.dates import SECONDS_PER_HOUR, time_bucket
from tallyworks.operators.keys import max_key_subquery, with_row_key
from tallyworks.operators.tally import WriteMetrics
from tallyworks.sources.files import (
    isolated_append_writer,
    create_marker,
    exists,
    list_matching_names,
)

_COMMIT_MARKER = "_PUBLISHED"
_FULL, _ADDED = "full", "added"
_HOUR_COLUMN = "epoch_hour"


@cache
def _column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in _column_types(schema).items()
        ]
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _column_types(schema).items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


class InsertReport(NamedTuple):
    """Row counts from an idempotent insert."""

    inserted: int
    skipped: int


class Table:
    """A single-writer Parquet table with atomic commits.

    Each write goes to a new versioned folder and becomes visible only once its commit marker exists.
    Readers see the latest committed snapshot plus any later appends. As a result, a failed job leaves
    the table unchanged, a job can read the table it overwrites, and nothing is renamed or deleted.

    Args:
        initial: The table's base contents until it is first replaced. This lets a job continue from
            an existing read-only dataset without copying it.
        compression: Compression codec for new files. Defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._initial = initial
        self._compression = compression

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. A missing table reads as empty."""
        active_folders = self._live()
        if self._initial is None or any(
            folder.endswith(_FULL) for folder in active_folders
        ):
            return self._scan(*active_folders)
        initial_df = conform_to_schema(self._initial, self.schema)
        return (
            initial_df.unionByName(self._scan(*active_folders))
            if active_folders
            else initial_df
        )

    def read_additions(self) -> DataFrame:
        """Return only the rows appended since the table was last replaced."""
        return self._scan(*self.additions())

    def additions(self) -> list[str]:
        """Return the folders appended since the table was last replaced."""
        return [folder for folder in self._live() if folder.endswith(_ADDED)]

    def replace(
        self,
        df: DataFrame,
        *,
        skip_if_empty: bool = False,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the row count.

        Args:
            skip_if_empty: Keep the existing contents if ``df`` is empty.
            audit: Validates the written rows before the commit, and raises to abort it.
        """
        folder, count = self._write(df, _FULL)
        if audit:
            audit(self._scan(folder))
        if count or not skip_if_empty:
            self._publish(folder)
        return count

    def append(self, df: DataFrame) -> int:
        """Append ``df`` without rewriting existing data and return the number of rows appended."""
        folder, count = self._write(df, _ADDED)
        if count:
            self._publish(folder)
        return count

    def insert_if_absent(
        self, df: DataFrame, keys: Sequence[str], id_column: str | None = None
    ) -> InsertReport:
        """Append rows whose key is not in the table yet. Existing rows are never updated, so reruns are idempotent.

        Keys in ``df`` must be unique and non-null. If ``id_column`` is given, it is populated with
        unique surrogate keys greater than all existing ones.
        """
        existing_df = self.read()
        flagged_df = df.join(
            existing_df.select(*keys, lit(True).alias("_stored")), list(keys), "left"
        )
        metrics = WriteMetrics(skipped=F.count("_stored"))
        new_df = metrics.watch(flagged_df).filter("_stored IS NULL")
        if id_column:
            new_df = with_row_key(new_df, id_column).withColumn(
                id_column, col(id_column) + max_key_subquery(existing_df, id_column)
            )
        return InsertReport(self.append(new_df), **metrics.counts())

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer use, for a retention job to delete."""
        active_folders = self._live()
        older_folders = [
            folder
            for folder in self._attempted()
            if folder < max(active_folders, default="")
        ]
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(older_folders) - set(active_folders))
        ]

    def _attempted(self) -> list[str]:
        return sorted(list_matching_names(self.spark, self.path, "[0-9]*-*"))

    def _live(self) -> list[str]:
        active_folders = []
        for folder in reversed(self._attempted()):
            if exists(self.spark, f"{self.path}/{folder}/{_COMMIT_MARKER}"):
                active_folders.append(folder)
                if folder.endswith(_FULL):
                    break
        return active_folders

    def _scan(self, *folders: str) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _write(self, df: DataFrame, write_type: str) -> tuple[str, int]:
        version = (
            max((int(folder.split("-")[0]) for folder in self._attempted()), default=0)
            + 1
        )
        folder = f"{version:09d}-{write_type}"
        metrics = WriteMetrics(written=F.count("*"))
        metrics.watch(conform_to_schema(df, self.schema)).write.parquet(
            f"{self.path}/{folder}", compression=self._compression
        )
        return folder, metrics.counts()["written"] or self._scan(folder).count()

    def _publish(self, folder: str) -> None:
        create_marker(self.spark, f"{self.path}/{folder}/{_COMMIT_MARKER}")


@dataclass(frozen=True)
class StateTable:
    """A merge-on-read table with one row per key, whose upsert cost depends only on the incoming rows.

    Upserts are appended, and ``combine`` merges the versions of each key at read time. It must be
    order-independent and idempotent, like min or max, so that reordered or replayed upserts give
    the same result. The table is rewritten only by compaction, every ``compact_after`` upserts.
    """

    versions: Table
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 100

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return conform_to_schema(
            self.combine(self.versions.read()), self.versions.schema
        )

    def upsert(self, df: DataFrame) -> None:
        """Append new row versions and compact the table if the threshold is reached."""
        self.versions.append(self.combine(conform_to_schema(df, self.versions.schema)))
        if len(self.versions.additions()) >= self.compact_after:
            self.versions.replace(self.read())


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by ``<day_column>=YYYY-MM-DD`` and updated per partition.

    Attributes:
        instant_column: Timestamp column used to cluster rows by hour, with hours written in parallel. The hour
            is also stored as an integer, because Parquet keeps no statistics for Spark's default timestamps.
        order: Columns to sort by within each daily partition.
    """

    spark: SparkSession
    path: str
    schema: str
    day_column: str
    instant_column: str | None = None
    order: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rsplit("/", 1)[-1]

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        folders = list_matching_names(self.spark, self.path, f"{self.day_column}=*")
        return sorted(date.fromisoformat(folder.split("=")[1]) for folder in folders)

    def read(
        self, days: Iterable[date] | None = None, hours: Collection[int] | None = None
    ) -> DataFrame:
        """Read the existing partitions among ``days``. By default, read all partitions and fail if there are none.

        Only files in the requested partitions are listed. With ``hours``, counted from the Unix epoch,
        the scan skips the files and row groups of all other hours.
        """
        stored_days = self.days()
        if days is None and not stored_days:
            raise FileNotFoundError(f"no day is stored under {self.path}")
        if not (
            selected_days := (
                stored_days
                if days is None
                else sorted(set(days).intersection(stored_days))
            )
        ):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self._file_schema()).option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, selected_days))
        return conform_to_schema(
            (
                df
                if hours is None
                else df.filter(isnull(_HOUR_COLUMN) | col(_HOUR_COLUMN).isin(*hours))
            ),
            self.schema,
        )

    def read_if_any(self) -> DataFrame:
        """Read all partitions, returning an empty DataFrame if there are none."""
        return self.read(self.days())

    def overwrite_days(
        self, df: DataFrame, last_step: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``last_step`` runs in the write stage, which is where ``WriteMetrics`` should be attached.
        """
        repartitioned_df = self._spread(df)
        writer = conform_to_schema(
            last_step(repartitioned_df) if last_step else repartitioned_df,
            self._file_schema(),
        ).write
        writer.partitionBy(self.day_column).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path, "overwrite")

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Like ``overwrite_days``, but also truncate any partition in ``days`` that has no rows in ``df``."""
        previous_files = {day: self._files(day) for day in days}
        self.overwrite_days(df)
        for day, files in previous_files.items():
            if files and files == self._files(day):
                empty_dataframe(self.spark, self.schema).drop(
                    self.day_column
                ).write.parquet(self._folder(day), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their daily partitions."""
        isolated_append_writer(
            conform_to_schema(self._spread(df), self._file_schema())
        ).partitionBy(self.day_column).parquet(self.path)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def _files(self, day: date) -> set[str]:
        return set(list_matching_names(self.spark, self._folder(day), "part-*"))

    def _file_schema(self) -> str:
        return (
            f"{self.schema}, {_HOUR_COLUMN} bigint"
            if self.instant_column
            else self.schema
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        if self.order:
            return df.orderBy(self.day_column, *self.order)
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        if self.instant_column:
            return df.withColumn(
                _HOUR_COLUMN, time_bucket(self.instant_column, SECONDS_PER_HOUR)
            ).hint("rebalance", _HOUR_COLUMN)
        return df.hint("rebalance", self.day_column)
