"""Data quality and freshness metrics for the position feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from tallyworks.fleet.bronze import validate_polls
from tallyworks.fleet.columns import (
    ARRIVAL_ORDER,
    CAPTURE_KEY,
    CAPTURED_AT,
    INGEST_DATE,
    INGESTED_AT,
)
from tallyworks.fleet.silver import flatten_positions, is_complete
from tallyworks.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    utc_hour,
)

POLL_INTERVAL_SECONDS = 300


def _is_first_row_of_poll() -> Column:
    """Return a condition that is true for exactly one flattened row per poll."""
    return (zeroifnull("line_pos") == 0) & (zeroifnull("vehicle_pos") == 0)


def cleaning_report(snapshots: DataFrame) -> DataFrame:
    """Count the incomplete, duplicate and retained vehicle records per ingestion date.

    A capture is retained on the first date it is reported; every later report counts as a duplicate.
    """
    counts = {
        "polls": count_if(_is_first_row_of_poll()),
        "unreadable_polls": count_if("corrupt"),
        "raw_rows": F.count("vehicle_pos"),
        "invalid_rows": count_if(isnotnull("vehicle_pos") & isnull(CAPTURED_AT)),
    }
    daily_captures_df = (
        flatten_positions(snapshots, keep_empty=True)
        .withColumns({key: when(is_complete(), col(key)) for key in CAPTURE_KEY})
        .groupBy(*CAPTURE_KEY, utc_day(INGESTED_AT).alias(INGEST_DATE))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    first_ingest_date = F.min(INGEST_DATE).over(Window.partitionBy(*CAPTURE_KEY))
    return (
        daily_captures_df.withColumn(
            "kept", isnotnull(CAPTURED_AT) & (col(INGEST_DATE) == first_ingest_date)
        )
        .groupBy(INGEST_DATE)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            (F.sum("raw_rows") - F.sum("invalid_rows") - count_if("kept")).alias(
                "duplicate_rows"
            ),
            count_if("kept").alias("final_rows"),
        )
    )


def feed_freshness(
    polls: DataFrame, late_after_seconds: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Compute total and accepted polls, new captures and ingestion delay per feed and hour."""
    hourly_captures_df = (
        flatten_positions(validate_polls(polls), keep_empty=True)
        .withColumns({key: when(is_complete(), col(key)) for key in CAPTURE_KEY})
        .groupBy(*CAPTURE_KEY, "fonte", utc_hour(INGESTED_AT).alias("ingest_hour"))
        .agg(
            count_if(_is_first_row_of_poll()).alias("polls"),
            count_if(_is_first_row_of_poll() & isnull("reason")).alias(
                "accepted_polls"
            ),
            F.min(struct(*ARRIVAL_ORDER)).alias("arrival"),
        )
    )
    is_first_arrival = col("arrival") == F.min("arrival").over(
        Window.partitionBy(*CAPTURE_KEY)
    )
    return (
        hourly_captures_df.withColumn(
            "delay",
            when(
                is_first_arrival,
                micros_between(CAPTURED_AT, col("arrival")[INGESTED_AT]),
            ),
        )
        .groupBy("fonte", "ingest_hour")
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("accepted_polls").alias("accepted_polls"),
            F.count("delay").alias("new_captures"),
            count_if(col("delay") > late_after_seconds * MICROS_PER_SECOND).alias(
                "late_captures"
            ),
            (avg("delay") / MICROS_PER_SECOND).alias("mean_delay_seconds"),
            (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )
