"""Look up every registered case in the courts' search API.

A ``Search`` takes a DataFrame of cases and returns one row per case, with ``id``, ``http_status`` and
the response body ``corpo``; the last two are null if no response was received.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, to_json, when, xxhash64

from tallyworks.cases.columns import (
    CASE_ID,
    COURT_ALIAS,
    FETCHED_AT,
    CASE_NUMBER,
    PAYLOAD,
)
from tallyworks.functions.dates import timestamp_ntz_literal
from tallyworks.functions.evaluation import prevent_pushdown
from tallyworks.functions.json import (
    field,
    is_object,
    array_length,
    parse_strict,
    scalar_text,
)
from tallyworks.operators.dedup import latest_per_key
from tallyworks.session import register_pickle_by_value
from tallyworks.sources.files import list_matching_names
from tallyworks.sources.tables import empty_dataframe
from tallyworks.workspace import new_workspace_path

Search = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, str], tuple[int | None, str | None]]

MAX_CONCURRENT_REQUESTS = 32

_THREADS_PER_TASK = 4
_RESPONSES_PER_BATCH = 256
_RESPONSE_SCHEMA = "id bigint, http_status int, corpo string"


def lookup_recorded(cases: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join each case to the latest recorded response with the same court and case number."""
    latest_responses = latest_per_key(
        answers, [CASE_NUMBER, COURT_ALIAS], ["resposta_id"]
    )
    # Force a sort-merge join: response bodies are far larger than their compressed files suggest, so they must not be broadcast.
    return cases.join(
        latest_responses.hint("merge"), [CASE_NUMBER, COURT_ALIAS], "left"
    ).select("id", "http_status", "corpo")


def lookup_remote(
    cases: DataFrame,
    transport: Transport,
    open_requests: int = MAX_CONCURRENT_REQUESTS,
    cases_per_task: int = 500,
) -> DataFrame:
    """Call ``transport(court, number)`` on the executors once per case and write the responses to Parquet.

    Cases are hashed into buckets (the ``wave`` column) that run sequentially, each as a few small tasks. This caps
    concurrent requests at ``open_requests`` regardless of cluster size, and a retried task repeats only about
    ``cases_per_task`` requests. Cases are partitioned by case number, so a large court does not cause skew.
    """
    num_threads = min(open_requests, _THREADS_PER_TASK)
    num_tasks = open_requests // num_threads
    register_pickle_by_value()

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    statuses, bodies = zip(
                        *pool.map(
                            transport,
                            chunk[COURT_ALIAS].to_pylist(),
                            chunk[CASE_NUMBER].to_pylist(),
                        )
                    )
                    response_arrays = [
                        chunk["id"],
                        pa.array(statuses, pa.int32()),
                        pa.array(bodies, pa.string()),
                    ]
                    yield pa.record_batch(
                        response_arrays, names=["id", "http_status", "corpo"]
                    )

    spark = cases.sparkSession
    staging_dir = new_workspace_path(cases.sparkSession, "lookups")
    bucket_id = pmod(
        xxhash64(CASE_NUMBER), lit(cases.count() // (num_tasks * cases_per_task) + 1)
    ).alias("wave")
    cases.select("id", COURT_ALIAS, CASE_NUMBER, bucket_id).repartition(
        "wave"
    ).write.partitionBy("wave").parquet(f"{staging_dir}/cases")
    empty_dataframe(spark, _RESPONSE_SCHEMA).write.parquet(f"{staging_dir}/answers")
    for partition_dir in list_matching_names(spark, f"{staging_dir}/cases", "wave=*"):
        bucket_cases = spark.read.parquet(
            f"{staging_dir}/cases/{partition_dir}"
        ).repartition(num_tasks, CASE_NUMBER)
        bucket_cases.mapInArrow(fetch_responses, _RESPONSE_SCHEMA).write.parquet(
            f"{staging_dir}/answers", "append"
        )
    return spark.read.schema(_RESPONSE_SCHEMA).parquet(f"{staging_dir}/answers")


def classify_responses(answers: DataFrame, now: datetime) -> DataFrame:
    """Classify each response's ``outcome`` as ``hit``, ``miss`` or ``error``, extracting the first document for hits."""
    is_error = isnull("http_status") | (col("http_status") >= 400) | ~is_object("_body")
    is_hit = col("outcome") == "hit"
    return (
        answers.withColumn("_body", prevent_pushdown(parse_strict("corpo")))
        .withColumn("_source", field("_body", "$.hits.hits[0]._source", "variant"))
        .withColumn(
            "outcome",
            when(is_error, "error").when(is_object("_source"), "hit").otherwise("miss"),
        )
        .select(
            col("id").alias(CASE_ID),
            "outcome",
            when(is_hit, timestamp_ntz_literal(now)).alias(FETCHED_AT),
            when(is_hit, to_json("_source")).alias(PAYLOAD),
            when(is_hit, scalar_text(field("_source", "$.grau", "variant"))).alias(
                "grau"
            ),
            when(is_hit, array_length("_source", "$.movimentos")).alias(
                "docket_entries"
            ),
            "http_status",
        )
    )
