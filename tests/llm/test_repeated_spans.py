import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyworks.llm import queries
from tallyworks.llm.documents import select_keyed_texts
from tallyworks.llm.fragments import find_candidate_fragments
from tallyworks.llm.repeated_spans import SpanSettings, remove_repeated_spans
from tallyworks.llm.staging import configure_python_execution
from tallyworks.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import values


def reference_span_removal(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                removal_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def run_span_removal(
    spark, rows: list[tuple], span_settings: SpanSettings
) -> list[tuple]:
    result = remove_repeated_spans(documents(spark, rows), span_settings).collect()
    return sort_rows(
        [
            (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
            for row in result
        ]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"\0" * 9, b"abc" * 40]),
        max_size=20,
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    assert build_lcp_array(data, suffix_array).tolist() == [
        len(commonprefix(suffixes[n : n + 2])) for n in range(len(text))
    ]


@pytest.mark.parametrize(
    "window, shard_bytes", [(8, 400), (13, 2**20), (24, 300), (50, 2000)]
)
def test_finds_dense_repeats_regardless_of_shard_size(spark, window, shard_bytes):
    rng = random.Random(window)
    parts = ["a", "b", "é", "ab" * 6, generate_text(1, 3), generate_text(2, 7)]
    rows = [
        (n, "".join(rng.choices(parts, [9, 9, 3, 1, 1, 1], k=rng.randint(0, 90))))
        for n in range(150)
    ]
    assert run_span_removal(
        spark, rows, SpanSettings(window, shard_bytes)
    ) == reference_span_removal(rows, window)


def test_handles_edge_case_rows_boundaries_and_overlapping_repeats(spark):
    passage = generate_text(1, 200)
    texts = [passage[:199], passage[:199], f"<{passage[300:500]}>", passage[300:500]]
    texts += [passage[600:750], passage[750:900], passage[600:900]]
    texts += [
        "x" * 200,
        "y" * 201,
        "z" * 20_000,
        f"{generate_text(2, 50)}|{generate_text(2, 50)}",
    ]
    texts += [
        (generate_text(period, 40)[:period] * 200)[: 200 + period]
        for period in range(3, 190, 4)
    ]
    texts += [
        (generate_text(-period, 40).upper()[:period] * 200)[: 199 + period]
        for period in range(5, 190, 16)
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    assert run_span_removal(spark, rows, SpanSettings()) == reference_span_removal(
        rows, 200
    )


def test_skewed_passage_is_split_across_shards_and_spans_are_merged(spark):
    rows = [
        (
            n,
            f"{generate_text(n // 2, 12)} {generate_text(-1, 22)} {generate_text(n + 1000, 12)}",
        )
        for n in range(600)
    ]
    configure_python_execution(spark)
    fragments, split_windows = find_candidate_fragments(
        select_keyed_texts(documents(spark, rows)), 200, 5000
    )
    assert split_windows > 0
    assert (
        max(
            values(
                fragments.groupBy("group").agg(F.sum(length("fragment")).alias("size")),
                "size",
            )
        )
        < 12_000
    )
    assert run_span_removal(
        spark, rows, SpanSettings(shard_bytes=20_000)
    ) == reference_span_removal(rows, 200)


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(spark, [], SpanSettings()) == []


def test_query_matches_brute_force_window_counting(spark, sample_data):
    expected = reference_span_removal(
        read_table_rows(sample_data, "documents", "doc_id", "text"), 200
    )
    assert values(queries.suffix_array_dedup(spark, sample_data)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
