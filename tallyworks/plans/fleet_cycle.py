"""Recurring fleet job: land new polls, merge them into silver and refresh gold."""

import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyworks.plans.fleet import FleetLake, IngestReport
from tallyworks.streaming.files import run_available_now
from tallyworks.streaming.fleet import stream_refresh_gold

log = logging.getLogger(__name__)

INGEST_RETRIES = 2
RETRY_DELAY_SECONDS = 30


def _ingest_with_retries(
    lake: FleetLake, polls_df: DataFrame, retries: int, pause_seconds: float
) -> IngestReport:
    for attempt in range(1, retries + 1):
        try:
            return lake.ingest(polls_df)
        except (OSError, Py4JJavaError, PySparkException):
            log.warning(
                "landing attempt %d failed; trying again in %s s",
                attempt,
                pause_seconds,
                exc_info=True,
            )
            time.sleep(pause_seconds)
    return lake.ingest(polls_df)


def run_cycle(
    lake: FleetLake,
    polls_df: DataFrame,
    retries: int = INGEST_RETRIES,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> IngestReport:
    """Run the bronze, silver and gold stages in order, stopping at the first failure.

    Ingestion skips polls that are already stored, and bronze files are marked as processed only after gold
    is written. The cycle is therefore idempotent and can be rerun after a failure at any point.
    """
    report = _ingest_with_retries(lake, polls_df, retries, pause_seconds)
    if not run_available_now(stream_refresh_gold(lake)) and lake.silver.days():
        # Refresh gold even when there is no new data, to backfill any missing tables or partitions.
        lake.refresh_gold([])
    return report
