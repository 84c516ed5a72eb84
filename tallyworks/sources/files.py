"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import random
import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI that does not depend on the session's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield the names in a folder that match a glob pattern, unordered. A missing folder yields nothing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        if fnmatchcase(name := status.getPath().getName(), pattern):
            yield name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file atomically. Does nothing if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        return
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray("".join(f"{line}\n" for line in lines), "utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def isolated_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own files.

    By default all jobs share a staging directory, so a job would also commit files left behind
    by a killed job, producing duplicate rows.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
    )
