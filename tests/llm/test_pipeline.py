from collections import Counter

import pytest
from pyspark.sql.functions import crc32

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.llm.staging import stage
from tallyworks.llm.token_store import TokenStore
from tests.core.test_lost_executors import losing_the_executor_during_every_job
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import values


@pytest.fixture(scope="module")
def stage_results(spark, tiny_data):
    results = [queries.read_table(spark, tiny_data, "documents")]
    for _, apply in corpus_pipeline.STAGES:
        results.append(stage(apply(spark, results[-1], tiny_data)))
    return results


def test_each_stage_applies_its_transformation(stage_results, tiny_data):
    assert all(
        result.schema == stage_results[0].schema for result in stage_results[:-1]
    )
    raw, filtered, deduplicated, decontaminated, mixed = (
        values(result, "doc_id", "text") for result in stage_results[:-1]
    )
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) >= set(mixed)
    )
    quality_labels = dict(read_table_rows(tiny_data, "labels", "doc_id", "quality"))
    assert not [
        doc_id
        for doc_id, _ in set(raw) - set(filtered)
        if quality_labels.get(doc_id) == 1
    ]
    assert len({text for _, text in deduplicated}) == len(deduplicated)
    benchmark_texts = [
        text for (text,) in read_table_rows(tiny_data, "benchmark", "text")
    ]
    assert decontaminated == [
        row
        for row in deduplicated
        if not any(benchmark_text in row[1] for benchmark_text in benchmark_texts)
    ]
    assert set(Counter(mixed).values()) == {1, 2}
    assert values(stage_results[-1], "doc_id") == [doc_id for doc_id, _ in mixed]


def test_pipeline_writes_same_tokens_after_executor_loss(
    spark, tiny_data, stage_results, tmp_path
):
    with losing_the_executor_during_every_job(spark):
        corpus_pipeline.main(
            ["--raw", tiny_data, "--output", f"{tmp_path}/token files"]
        )
    written = TokenStore(spark, f"{tmp_path}/token files").documents()
    assert values(written.withColumn("ids", crc32("ids"))) == values(stage_results[-1])


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_data, name, apply):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = apply(spark, docs, tiny_data)
    if name == "token_ids":
        assert values(result, "doc_id") == values(docs, "doc_id")
    else:
        assert result.columns == docs.columns
        assert set() < set(values(result)) <= set(values(docs))
    assert apply(spark, documents(spark, []), tiny_data).count() == 0
