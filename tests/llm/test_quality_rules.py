import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest

from tallyworks.llm import queries
from tallyworks.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import get_executed_plan, values

BASE_RULE_COLUMNS = ("doc_id", *STATISTIC_COLUMNS, "base_failed")


def reference_base_rules(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def extract_ngrams(text: str) -> list:
    return (
        split_words(text)
        + list(pairwise([*split_words(text), None]))
        + [(word[-2:],) for word in split_words(text)]
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx\r\n<#>",
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}",
    ]
    texts += [f"{generate_text(1, 15)} {generate_text(2, 69)} {generate_text(1, 15)}"]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 70))) for _ in range(40)]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    report = evaluate_quality(documents(spark, rows), documents(spark, []))
    assert values(report, *BASE_RULE_COLUMNS) == sort_rows(
        [reference_base_rules(*row) for row in rows]
    )
    assert set(values(report, "base_failed", "kept", "log_ratio")) == {
        (True, False, 0.0),
        (False, True, 0.0),
    }


def test_log_ratio_is_mean_over_unigrams_bigrams_and_suffixes(spark):
    rng = random.Random(1)
    good_texts = [
        " ".join(rng.choices(["the", "cat", "sat", "on", "mats."], k=40))
        for _ in range(20)
    ]
    texts = good_texts + [
        " ".join(rng.choices(["BUY!!", "NOW!!", "|", "the", "$$$"], k=40))
        for _ in range(10)
    ]
    raw_counts, trusted_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, good_texts[:10])
    )
    weights = {
        ngram: math.log(
            (trusted_counts[ngram] * raw_counts.total() / trusted_counts.total() + 3)
            / (raw_counts[ngram] + 3)
        )
        for ngram in raw_counts
    }
    docs = documents(spark, list(enumerate(texts)))
    rules = QualityRules(buckets=2**40, prior=3)
    report = evaluate_quality(docs, docs.where("doc_id < 10"), rules)
    assert values(
        evaluate_quality(docs, docs.where("doc_id < 10").select("doc_id"), rules)
    ) == values(report)
    ratios = [ratio for _, ratio in values(report, "doc_id", "log_ratio")]
    assert ratios == pytest.approx(
        [mean(weights[ngram] for ngram in extract_ngrams(text)) for text in texts],
        abs=1e-6,
    )
    assert values(drop_low_quality(docs, docs.where("doc_id < 10"), rules)) == values(
        docs.where("doc_id < 20")
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        values(
            evaluate_quality(
                documents(spark, []), documents(spark, [(1, "trusted words")])
            )
        )
        == []
    )


def test_query_matches_reference_base_rules_without_python_udfs(spark, sample_data):
    report = queries.likelihood_ratio_quality(spark, sample_data)
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    assert values(report, *BASE_RULE_COLUMNS) == sorted(
        reference_base_rules(*row) for row in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))


def test_filter_generalizes_to_documents_outside_trusted_set(spark, sample_data):
    quality_labels = dict(read_table_rows(sample_data, "labels", "doc_id", "quality"))
    docs = queries.read_table(spark, sample_data, "documents")
    trusted_ids = [
        doc_id for doc_id, label in quality_labels.items() if label and doc_id % 2
    ]
    report = evaluate_quality(docs, docs.where(docs.doc_id.isin(trusted_ids)))
    predictions = values(report.where("not base_failed"), "doc_id", "kept")
    assert (
        mean(
            is_kept
            for doc_id, is_kept in predictions
            if quality_labels.get(doc_id) == 1 and doc_id not in trusted_ids
        )
        >= 0.98
    )
    assert (
        mean(
            is_kept
            for doc_id, is_kept in predictions
            if quality_labels.get(doc_id) == 0
        )
        <= 0.1
    )
