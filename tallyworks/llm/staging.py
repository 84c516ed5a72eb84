"""Session configuration and staging tables for jobs with corpus-sized shuffles."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import apply_runtime_defaults, register_pickle_by_value
from tallyworks.workspace import materialize, new_workspace_path

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

StageFn = Callable[..., DataFrame]


def configure_python_execution(spark: SparkSession) -> None:
    """Configure a session to send text to Python workers, in 8 MB Arrow batches unless a size is already set."""
    register_pickle_by_value()
    if apply_runtime_defaults(spark).conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")


@contextmanager
def _staging_conf(
    spark: SparkSession, tuning: Mapping[str, str] | None
) -> Iterator[None]:
    conf = apply_runtime_defaults(spark).conf
    defaults = {SHUFFLE_CLEANUP_KEY: "true", **(tuning or {})}
    keys_to_set = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in keys_to_set:
            conf.set(key, defaults[key])
        yield
    finally:
        for key in keys_to_set:
            conf.unset(key)


def stage(rows: DataFrame, tuning: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared workspace and let Spark clean up the upstream shuffle files.

    Downstream steps read from the staged table, even after executor loss, so those files would only waste disk space.
    ``tuning`` holds Spark settings for this job only; it does not override values already set on the session.
    """
    with _staging_conf(rows.sparkSession, tuning):
        return materialize(rows)


class Scratch:
    """A dedicated directory for temporary tables. When used as a context manager, it is cleared on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_workspace_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def stage(
        self, rows: DataFrame, tuning: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stage a DataFrame like the module-level ``stage``. The result is readable only until the next ``clear``."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _staging_conf(self._spark, tuning):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def clear(self) -> None:
        """Delete all tables staged in this directory."""
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
