"""Spark session defaults and a helper for running independent steps concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import tallyworks

RUNTIME_DEFAULTS = {
    # JSON allows duplicate keys; keep the last value instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Also the minimum file split size. Compressed JSON bodies are expensive per byte, so keep it low.
    "spark.sql.files.openCostInBytes": "256k",
    # Narrow rows compress so well that the 1 MB default would coalesce seconds of sorting into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let AQE coalesce the partitions of a small cached batch, like any other shuffle output.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One micro-batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to a session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_size_conf(read: str, shuffled: str) -> dict[str, str]:
    """Return the settings that control read and shuffle partition sizes, in compressed bytes.

    A task that buffers its rows needs many times that size in memory.
    """
    return {
        "spark.sql.files.maxPartitionBytes": read,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffled,
    }


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    original_conf = {
        key: previous
        for key, value in settings.items()
        if (previous := spark.conf.get(key, None)) != value
    }
    try:
        for key in original_conf:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, previous in original_conf.items():
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)


def register_pickle_by_value() -> None:
    """Pickle this library's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tallyworks)


def build_session(
    app_name: str = "tallyworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    return apply_runtime_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small job does not leave the cluster idle.

    Returns their results in order. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
