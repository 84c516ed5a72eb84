"""Streaming jobs over a fleet lake's indexed bronze files. Each job has its own checkpoint."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.fleet import schemas
from tallyworks.fleet.bronze import read_documents, find_unprocessed_files
from tallyworks.fleet.silver import POSITION_COLUMNS, clean_positions
from tallyworks.plans.fleet import GOLD_TABLES, FleetLake
from tallyworks.sources.files import create_folder
from tallyworks.streaming.files import (
    ENTRIES_PER_BATCH,
    InboxSource,
    foreach_batch_writer,
    stream_upsert,
    read_processed_files,
)


def _snapshot_source(lake: FleetLake, entries_per_batch: int) -> InboxSource:
    return InboxSource(
        lake.inbox,
        lambda paths: read_documents(lake.spark, paths, lake.multiline),
        entries_per_batch,
    )


def _checkpoint_path(lake: FleetLake, stream_name: str) -> str:
    return f"{lake.folder}/checkpoints/{stream_name}"


def stream_positions(
    lake: FleetLake, output_path: str, entries_per_batch: int = ENTRIES_PER_BATCH
) -> DataStreamWriter:
    """Append every complete position to the Parquet table at ``output_path`` exactly once, without deduplicating.

    The table is partitioned by batch ID, so a replayed batch overwrites its own partition.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        positions_df = clean_positions(batch_df).select(
            *POSITION_COLUMNS, lit(batch_id).alias("batch")
        )
        positions_df.write.partitionBy("batch").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(output_path, "overwrite")

    create_folder(lake.spark, output_path)
    return foreach_batch_writer(
        _snapshot_source(lake, entries_per_batch),
        _checkpoint_path(lake, "positions"),
        write_batch,
    )


def read_positions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the positions that ``stream_positions`` wrote to ``output_path``."""
    return spark.read.schema(schemas.POSITIONS_SCHEMA).parquet(
        output_path, recursiveFileLookup=True
    )


def stream_merge_silver(
    lake: FleetLake, run: int | None = None, entries_per_batch: int = ENTRIES_PER_BATCH
) -> DataStreamWriter:
    """Merge each batch's new captures into their daily silver partitions, tagged with ``run``."""
    source = _snapshot_source(lake, entries_per_batch)
    return foreach_batch_writer(
        source,
        _checkpoint_path(lake, "silver"),
        lambda batch_df, _: lake.merge_increment(batch_df, run),
    )


def stream_refresh_gold(
    lake: FleetLake,
    tables: Collection[str] = GOLD_TABLES,
    entries_per_batch: int = ENTRIES_PER_BATCH,
) -> DataStreamWriter:
    """Merge each batch into silver, then refresh the gold ``tables`` for the affected captures.

    A stream that refreshes only ``activity`` or only ``intervals`` is checkpointed under that name.
    """

    def merge_and_refresh(batch_df: DataFrame, _batch_id: int) -> None:
        if affected_days := lake.merge_increment(batch_df):
            lake.extend_gold(affected_days, tables)

    [stream_name] = ["gold"] if set(tables) == set(GOLD_TABLES) else tables
    return foreach_batch_writer(
        _snapshot_source(lake, entries_per_batch),
        _checkpoint_path(lake, stream_name),
        merge_and_refresh,
    )


def stream_last_positions(
    lake: FleetLake, entries_per_batch: int = ENTRIES_PER_BATCH
) -> DataStreamWriter:
    """Upsert each vehicle's last known position. Vehicles that stop reporting are never removed."""
    source = _snapshot_source(lake, entries_per_batch)
    checkpoint = _checkpoint_path(lake, "last_positions")
    return stream_upsert(lake.last_positions, source, checkpoint, clean_positions)


def list_pending_files(lake: FleetLake, stream_name: str = "gold") -> DataFrame:
    """Return the indexed bronze files that a stream has not processed yet.

    Args:
        stream_name: ``positions``, ``silver``, ``gold``, ``activity``, ``intervals`` or ``last_positions``.
    """
    return find_unprocessed_files(
        lake.inbox.names(),
        read_processed_files(lake.spark, _checkpoint_path(lake, stream_name)),
    )
