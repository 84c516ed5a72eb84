"""File-based streaming sources, with ``foreachBatch`` and upsert sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.session import apply_runtime_defaults
from tallyworks.sources.files import create_folder, write_lines
from tallyworks.sources.inbox import Inbox, read_path_list
from tallyworks.sources.raw import SCHEMAS
from tallyworks.sources.tables import StateTable

ENTRIES_PER_BATCH = 100


@dataclass(frozen=True)
class InboxSource:
    """A streaming source that delivers each inbox file once and loads it with ``read``.

    Each micro-batch takes at most ``entries_per_batch`` index entries, which bounds the paths collected to the driver.
    """

    inbox: Inbox
    read: Callable[[list[str]], DataFrame]
    entries_per_batch: int = ENTRIES_PER_BATCH


def raw_table_source(
    inbox: Inbox, table_name: str, entries_per_batch: int = ENTRIES_PER_BATCH
) -> InboxSource:
    """Return a source that reads a raw table's Parquet files as they are registered in an inbox."""
    return InboxSource(
        inbox,
        lambda paths: inbox.spark.read.schema(SCHEMAS[table_name]).parquet(*paths),
        entries_per_batch,
    )


def foreach_batch_writer(
    source: InboxSource, checkpoint: str, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID, then record the batch's files in ``checkpoint``.

    The batch is replayed if the job stops in between, so ``handler`` must be idempotent.
    """
    inbox = source.inbox
    spark = apply_runtime_defaults(source.inbox.spark)

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        relative_paths = sorted(row.path for row in paths_df.collect())
        handler(source.read(inbox.locate(relative_paths)), batch_id)
        write_lines(spark, f"{checkpoint}/handled/{batch_id}.txt", relative_paths)

    create_folder(spark, inbox.index)
    reader = spark.readStream.schema("path string").option(
        "maxFilesPerTrigger", source.entries_per_batch
    )
    index_stream = reader.text(inbox.index, recursiveFileLookup=True)
    return index_stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{checkpoint}/progress"
    )


def stream_upsert(
    table: StateTable,
    source: InboxSource,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Convert each micro-batch to the table's schema with ``transform`` and upsert the result."""
    return foreach_batch_writer(
        source, checkpoint, lambda batch_df, _: table.upsert(transform(batch_df))
    )


def run_available_now(writer: DataStreamWriter) -> bool:
    """Process all input available since the last run and return whether there was any. Raises if a batch fails."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return any(progress.numInputRows for progress in query.recentProgress)


def read_processed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the inbox-relative ``path`` of every file a stream has processed. Empty if it has never run."""
    return read_path_list(spark, f"{checkpoint}/handled")
