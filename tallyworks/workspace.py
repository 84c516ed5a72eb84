"""Scratch storage for intermediate results, in a folder shared across the cluster."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder that is removed when the process
    ends. A cluster must name one, because its executors cannot see this machine's disk.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the tables of one ad hoc run."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame of distinct rows to the shared folder and read it back, so that it survives executor loss.

    The Parquet copy gives downstream plans size statistics, column pruning and row group skipping.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the partitioning and expose no new statistics to the optimizer.

    Use this for data that may be mostly duplicates: as Parquet, any number of rows could compress
    to a size below the broadcast threshold.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
