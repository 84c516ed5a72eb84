"""Storage for a tokenised corpus: a directory of random-access token files and a manifest that orders them.

Each task attempt writes to unique file names. A file belongs to the store only if it is listed in the manifest,
which Spark commits, so orphan files from failed or retried tasks are never read.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    octet_length,
    sequence,
    spark_partition_id,
)

from tallyworks.llm import dac
from tallyworks.llm.batches import build_binary_array, iter_batch_slices
from tallyworks.llm.documents import select_keyed_texts
from tallyworks.llm.encoding import BatchEncoder
from tallyworks.llm.staging import configure_python_execution, stage
from tallyworks.sources.files import qualify_path

MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"
LOOKUP_BUCKET_SIZE = 2**20


def _resolve_token_path(folder: str, name: str = "") -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))
    return file_system, f"{path}/tokens/{name}"


@contextmanager
def open_token_file(folder: str, name: str) -> Iterator[dac.TokenFileReader]:
    """Open a token file for random access. Works from any process with access to ``folder``."""
    file_system, path = _resolve_token_path(folder, name)
    with file_system.open_input_file(path) as file:
        yield dac.TokenFileReader(file)


def _with_start_offsets(files_df: DataFrame) -> DataFrame:
    """Add each file's global token offset. The only unpartitioned window runs over one row per task."""
    tasks_df = files_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    tasks_df = tasks_df.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("before"),
    )
    offset_in_task = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("place")
    ) - col("n_tokens")
    start = (col("before") + offset_in_task).alias("start")
    return files_df.join(tasks_df, "task").select(
        "file", start, "n_tokens", "n_documents"
    )


@dataclass(frozen=True)
class TokenStore:
    """A token store rooted at ``folder``, which must be accessible to both Spark and Arrow on every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | Path,
        end_id: int = 0,
        chunk_widths: Sequence[int] = dac.CHUNK_WIDTHS,
        file_text_bytes: int = 2**23,
        task_text_bytes: int = 2**27,
    ) -> "TokenStore":
        """Encode each text with a ``tokenizers`` file, append ``end_id``, and write in ascending ``doc_id`` order.

        Rows are not deduplicated. A null or empty text is stored as just ``end_id``. Ties on ``doc_id`` are broken
        by a hash of the text, and null ids sort last. A document never spans files, so a very long one produces a
        larger file. Empty input produces an empty store. Fails if the store already exists.
        """
        dac.validate_chunk_widths(chunk_widths)
        configure_python_execution(self.spark)
        folder = qualify_path(self.spark, self.folder)
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = BatchEncoder(tokenizer_json)
            attempt_id = uuid.uuid4().hex
            file_system, path = _resolve_token_path(folder)
            file_system.create_dir(path)
            parts = (
                batch[part]
                for batch in batches
                for part in iter_batch_slices(batch["text"], file_text_bytes)
            )
            for file_index, part in enumerate(parts):
                ids, offsets = encoder.encode(part["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                name = f"{attempt_id}-{file_index:05}.dac"
                with file_system.open_output_stream(path + name) as file:
                    file.writelines(
                        dac.encode(
                            part["doc_id"],
                            offsets + np.arange(len(offsets)),
                            ids,
                            chunk_widths,
                        )
                    )
                entry = {
                    "file": name,
                    "place": file_index,
                    "n_tokens": len(ids),
                    "n_documents": len(part),
                }
                yield pa.RecordBatch.from_pylist([entry])
            # Python workers are reused across jobs, and Arrow's pool would otherwise retain the encoder cache's memory.
            del encoder
            pa.default_memory_pool().release_unused()

        texts_df = select_keyed_texts(docs)
        sort_cols = [asc_nulls_last("doc_id"), "text_hash"]
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = max(1, round(total_bytes / task_text_bytes / num_cores))
        sorted_df = texts_df.repartitionByRange(
            tasks_per_core * num_cores, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        files_df = sorted_df.mapInArrow(
            write_files,
            "file string, place bigint, n_tokens bigint, n_documents bigint",
        )
        _with_start_offsets(
            stage(files_df.withColumn("task", spark_partition_id()))
        ).write.parquet(f"{self.folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per file with its name, global token offset, token count and document count."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        configure_python_execution(self.spark)
        folder = qualify_path(self.spark, self.folder)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_token_file(folder, entry["file"]) as file:
                    doc_ids, offsets = file.documents()
                    ids = build_binary_array(file.tokens(0, file.n_tokens), offsets)
                starts = entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )

        files_df = self.manifest()
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, files_df.count() // 8
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return files_df.repartition(num_partitions).mapInArrow(read_files, schema)

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct global ``position``. Out-of-range positions are dropped."""
        configure_python_execution(self.spark)
        folder = qualify_path(self.spark, self.folder)

        def lookup_tokens(lookups: pa.Table) -> pa.Table:
            with open_token_file(folder, lookups["file"][0].as_py()) as file:
                ids = [file[offset] for offset in lookups["place"].to_pylist()]
            return pa.table({"position": lookups["position"], "token_id": ids})

        position = col("position")
        first_pos = col("start")
        last_pos = first_pos + col("n_tokens") - 1
        buckets = sequence(
            floor(first_pos / LOOKUP_BUCKET_SIZE), floor(last_pos / LOOKUP_BUCKET_SIZE)
        )
        files_df = self.manifest().withColumn("stretch", explode(buckets))
        join_condition = (
            floor(position / LOOKUP_BUCKET_SIZE) == col("stretch")
        ) & position.between(first_pos, last_pos)
        lookups_df = (
            positions_df.select(position.cast("bigint"))
            .distinct()
            .join(files_df, join_condition)
        )
        lookups_df = lookups_df.select(
            "file", "position", (position - first_pos).alias("place")
        )
        return lookups_df.groupBy("file").applyInArrow(
            lookup_tokens, "position bigint, token_id bigint"
        )
