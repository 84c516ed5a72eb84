from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import mixing, queries
from tallyworks.llm.mixing import (
    SourceMix,
    MixSettings,
    compute_capped_targets,
    apportion_sainte_lague,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import values

SMALL_MIX_SETTINGS = MixSettings(volume=1.5, block_words=8, shard_blocks=50)
WEIGHTS = {"hot": 1, "rare": 5, None: 2}
ROWS = [
    (
        n,
        generate_text(n, n % 37),
        ["hot", "hot", "hot", "rare", None, "unwanted"][n % 6],
    )
    for n in range(180)
]
ROWS += [(*row, "hot") for row in EDGE_CASE_ROWS[:-1]] + [
    (500, generate_text(500, 1500), "hot")
]


def reference_capped_allocation(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining = Fraction(3, 2) * sum(sizes) - sum(2 * sizes[n] for n in capped)
        total_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            2 * size if n in capped else remaining * weights[n] / total_weight
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 2 * sizes[n]}
        ):
            return [float(target) for target in targets]
        capped |= over_cap


def totals(rows) -> Counter:
    sums = Counter()
    for *key, amount in rows:
        sums[tuple(key)] += amount
    return +sums


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6).filter(any), st.integers(0, 80)
)
def test_apportionment_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert apportion_sainte_lague(votes, seats) == expected


def test_apportionment_scales_to_large_seat_counts():
    assert apportion_sainte_lague([5, 2, 1], 8 * 10**12) == [
        5 * 10**12,
        2 * 10**12,
        10**12,
    ]
    assert apportion_sainte_lague([53, 24, 23], 7) == [3, 2, 2]


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    assert compute_capped_targets(
        sizes, weights, 1.5, 2
    ) == reference_capped_allocation(sizes, weights)


def test_pieces_fill_shard_quotas_and_match_report_totals(spark):
    mix = SourceMix(documents(spark, ROWS), WEIGHTS, SMALL_MIX_SETTINGS)
    quotas = values(mix.quotas(), "shard", "source", "blocks")
    pieces = mix.pieces().collect()
    assert set(
        list(totals((shard, blocks) for shard, _, blocks in quotas).values())[:-1]
    ) == {50}
    words_by_shard_source = totals(
        (piece.shard, piece.source, piece.n_words) for piece in pieces
    )
    assert {
        key: -(-n_words // 8) for key, n_words in words_by_shard_source.items()
    } == totals(quotas)

    report = mix.report().collect()
    assert len(report) == len(ROWS) and all(
        0 <= row.taken <= 2 * row.size for row in report
    )
    words_by_doc = totals((row.doc_id, row.text_hash, row.taken) for row in report)
    assert (
        totals((piece.doc_id, piece.text_hash, piece.n_words) for piece in pieces)
        == words_by_doc
    )
    words_by_source = totals((row.source, row.taken) for row in report)
    assert all(abs(words_by_source[(row.source,)] - row.target) <= 8 for row in report)
    assert words_by_source[("unwanted",)] == 0


def test_report_and_documents_follow_shard_quotas(spark, monkeypatch):
    docs = documents(spark, [(n, generate_text(n, 8), "hot") for n in range(200)])
    mix = SourceMix(docs, WEIGHTS, SMALL_MIX_SETTINGS)
    first_shard_quotas = mix.quotas().filter("shard = 0")
    monkeypatch.setattr(mix, "quotas", lambda: first_shard_quotas)
    assert sum(row.taken for row in mix.report().collect()) == 50 * 8
    assert mix.documents().count() == 50


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, monkeypatch):
    baseline = values(
        SourceMix(documents(spark, ROWS), WEIGHTS, SMALL_MIX_SETTINGS).report()
    )
    monkeypatch.setattr(mixing, "LANE_ROWS", 1)
    assert (
        values(
            SourceMix(
                documents(spark, ROWS[::-1]).repartition(7), WEIGHTS, SMALL_MIX_SETTINGS
            ).report()
        )
        == baseline
    )
    assert (
        values(
            SourceMix(
                documents(spark, ROWS), WEIGHTS, MixSettings(1.5, 2, 8, 50, seed=1)
            ).report()
        )
        != baseline
    )


@pytest.mark.parametrize(
    "volume, copies",
    [(0.3, 3), (1.0, 10), (1.5, 15), (1.54, 15), (1.56, 16), (9.0, 20)],
)
def test_duplicate_rows_are_sampled_as_separate_documents(spark, volume, copies):
    docs = documents(spark, [(1, generate_text(1, 100), None)] * 10 + [(2, None, None)])
    mixed = SourceMix(
        docs, {None: 1}, MixSettings(volume=volume, block_words=1)
    ).documents()
    assert values(mixed) == values(docs.filter("doc_id = 1").limit(1)) * copies


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = queries.plan_mix(documents(spark, rows))
    assert values(mix.report(), "size", "target", "taken") == [(0, 0.0, 0)] * len(rows)
    assert mix.documents().count() == mix.pieces().count() == 0


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="sources"):
        SourceMix(documents(spark, ROWS), WEIGHTS, MixSettings(max_sources=3))


def test_query_meets_per_source_targets(spark, sample_data):
    rows = read_table_rows(sample_data, "documents", "doc_id", "source", "text")
    sizes = dict(
        sorted(
            totals((source, len(split_words(text))) for _, source, text in rows).items()
        )
    )
    targets = reference_capped_allocation(
        list(sizes.values()), [weight for weight, _ in zip(cycle([5, 2, 1]), sizes)]
    )
    report = queries.apportioned_source_mix(spark, sample_data)
    assert values(report, "doc_id", "size") == sorted(
        (doc_id, len(split_words(text))) for doc_id, _, text in rows
    )
    source_totals = values(
        report.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert [row[:3] for row in source_totals] == [
        (*source, sizes[source], target) for source, target in zip(sizes, targets)
    ]
    assert all(
        abs(sampled_words - target) <= 32
        for _, _, target, sampled_words in source_totals
    )
