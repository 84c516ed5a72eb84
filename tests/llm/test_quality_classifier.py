import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.llm import queries
from tallyworks.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from tallyworks.llm.quality_classifier import FeatureSpace, QualityClassifier
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import get_executed_plan, make_df, values


def make_labels_df(spark, *pairs):
    return make_df(
        spark,
        "doc_id bigint, label int",
        *[{"doc_id": doc_id, "label": label} for doc_id, label in pairs]
    )


def test_sum_of_squares_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    feature_indices = rng.permutation(20)[:9]
    feature_values = rng.normal(size=9)

    def compute_pairwise_margin(entries: list[tuple]) -> float:
        interactions = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        return 0.3 + sum(model.weights[i] * x for i, x in entries) + interactions

    entries = list(zip(feature_indices, feature_values))
    margins = model.margins(
        SparseRows(feature_indices, feature_values, np.array([0, 1, 9]))
    )
    assert margins == pytest.approx(
        [compute_pairwise_margin(entries[:1]), compute_pairwise_margin(entries[1:])]
    )


def test_feature_interactions_learn_xor():
    left, right = np.random.default_rng(0).integers(0, 2, (2, 400))
    rows = SparseRows(
        np.column_stack([left, 2 + right]).ravel(), np.ones(800), np.arange(0, 801, 2)
    )
    model = FactorizationMachine.fit(rows, left ^ right, 4, TrainingSettings())
    assert ((model.probabilities(rows) > 0.5) == left ^ right).all()


def test_held_out_recall_meets_per_class_minimum(spark, sample_data):
    quality_labels = dict(read_table_rows(sample_data, "labels", "doc_id", "quality"))
    rows = values(queries.factorization_machine_quality(spark, sample_data))
    assert len(rows) == 1000
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert all(prediction == (score >= 0.3) for _, _, score, prediction in rows)
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, held_out, _, prediction in rows
                    if held_out and quality_labels.get(doc_id) == label
                ]
            )
            >= min_recall
        )


def test_scores_ignore_held_out_labels_ids_languages_sources_and_partitioning(
    spark, tiny_data
):
    docs, labels = (
        queries.read_table(spark, tiny_data, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.abs(col("quality") - queries.is_held_out().cast("int"))
    )
    masked_docs = docs.withColumns(
        {"lang": lit("xx"), "source": lit(None)}
    ).repartition(5)
    scores = queries.fit_quality_classifier(docs, labels).scores(docs)
    renumbered_docs = masked_docs.withColumn("doc_id", col("doc_id") + 1)
    refit_scores = queries.fit_quality_classifier(masked_docs, flipped_labels).scores(
        renumbered_docs
    )
    assert values(refit_scores) == [
        (doc_id + 1, score) for doc_id, score in values(scores)
    ]
    assert "Exchange" not in get_executed_plan(scores)


def test_learns_metadata_features_from_bounded_sample(spark):
    docs = documents(
        spark, [(n, generate_text(0, 30), [None, "good"][n % 2]) for n in range(60)]
    )
    model = QualityClassifier.fit(
        docs,
        make_labels_df(spark, *[(n, n % 2) for n in range(60)]),
        FeatureSpace(["source"]),
        20,
    )
    filtered_docs = model.keep(docs, 0.5)
    assert values(filtered_docs, "doc_id") == list(range(1, 60, 2))
    assert filtered_docs.columns == docs.columns


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = make_labels_df(
        spark,
        (9001, 0),
        (9002, None),
        (9006, 1),
        (9006, 1),
        (9007, 0),
        (9007, 1),
        (None, 1),
        (77, 0),
    )
    scores = values(QualityClassifier.fit(docs, labels).scores(docs))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002] < 0.5 < dict(scores)[9006]


def test_scores_default_to_one_half_without_training_data(spark):
    model = QualityClassifier.fit(documents(spark, []), make_labels_df(spark))
    assert values(model.scores(documents(spark, [(1, "some text")]))) == [(1, 0.5)]
    assert values(model.scores(documents(spark, []))) == []
