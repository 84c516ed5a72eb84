import re
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.minhash import (
    OnePermutationHasher,
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import values

REPORT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_deduplicate(
    rows: list[tuple], shingle_size: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        close_in_size = 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right), 1
        )
        return close_in_size and (100 + percent) * len(left & right) >= percent * (
            len(left) + len(right)
        )

    components = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_near_duplicate(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    hasher = OnePermutationHasher(MinHashSettings())
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(100):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(hashes[: 3 * size // 4])
        right = np.sort(hashes[size // 4 :])
        assert set(hasher.signature(left)) <= set(left)
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.std(estimates) < 0.06


def test_groups_match_brute_force_at_and_near_threshold(spark):
    chain_words = generate_text(1, 400).split()
    shared_prefix = generate_text(2, 100)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 70, 7)]
    texts += [
        generate_text(3, 22),
        generate_text(3, 19),
        generate_text(4, 21),
        generate_text(4, 18),
        "Two WORDS",
        "two\twords",
        "two",
        "É",
        "é",
    ]
    texts += [f"{shared_prefix} {generate_text(100 + n, 4 + n)}" for n in range(25)]
    texts += [replace_words(generate_text(5, 150), n, tag=f"v{n}") for n in range(150)]
    rows = [(n * 37 % 1009, text) for n, text in enumerate(texts)]
    report = find_near_duplicate_groups(documents(spark, rows), MinHashSettings(3, 85))
    assert values(report, *REPORT_COLUMNS) == brute_force_deduplicate(rows, 3, 85)


def test_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (None, generate_text(9009, 30)),
        (1, replace_words(generate_text(9010, 40_000), 39_999)),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    report = find_near_duplicate_groups(docs)
    assert report.count() == len(EDGE_CASE_ROWS) + 2
    assert values(report.filter("not kept"), "doc_id", "component_id") == [
        (2**62, 1),
        (None, -5),
    ]
    assert values(report.filter("n_shingles = 0"), "component_id") == [
        9001,
        9002,
        9003,
        None,
    ]
    expected_rows = sort_rows(list({*EDGE_CASE_ROWS[:-1], extra_rows[1]}))
    assert values(drop_near_duplicates(docs)) == values(documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_data):
    expected = brute_force_deduplicate(
        read_table_rows(sample_data, "documents", "doc_id", "text"), 3, 85
    )
    assert values(queries.minhash_near_dedup(spark, sample_data)) == expected
