import math
import re
from bisect import bisect_left
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tallyworks.llm.gram_bands import NGRAM_CHARS, SKETCH_BITS, NgramLSH
from tests.llm.corpus import replace_words, generate_text
from tests.support import capture_physical_plans, values

TEXT_SCHEMA = "node bigint, text string"


def reference_minhash_sketch(text: str, n_hashes: int) -> list[int]:
    encoded = f" {text} ".encode("UTF-16BE")
    ngram_bytes = 2 * NGRAM_CHARS
    offsets = range(0, max(len(encoded) - ngram_bytes + 1, 1), 2)
    hash_ring = sorted(
        xxhash.xxh64_intdigest(encoded[offset : offset + ngram_bytes], 42) ^ 2**63 | 1
        for offset in offsets
    )
    minhashes = [
        next(
            (value for value in hash_ring if value >= 2**64 * i // n_hashes),
            hash_ring[0],
        )
        for i in range(n_hashes)
    ]
    return [value // 2 % 2**SKETCH_BITS for value in minhashes]


@pytest.mark.parametrize("percent", [75, 80, 90])
def test_sketch_filter_matches_elementwise_minhash_comparison(spark, percent):
    lsh = NgramLSH(percent, 0.99, 3)
    line = generate_text(1, 40)
    texts = [
        replace_words(line, *range(n), tag=generate_text(n, 1)) for n in range(40)
    ] + ["é", "é", line[:150], generate_text(2, 40)]
    mismatch_prob = (1 - lsh.overlap) * (1 - 2**-SKETCH_BITS)
    max_mismatches = lsh.minima * mismatch_prob + 5 * math.sqrt(
        lsh.minima * mismatch_prob * (1 - mismatch_prob)
    )
    reference_sketches = [reference_minhash_sketch(text, lsh.minima) for text in texts]
    lengths = [len(text) for text in texts]
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if sum(x != y for x, y in zip(reference_sketches[a], reference_sketches[b]))
        <= max_mismatches
        and 100 * min(lengths[a], lengths[b]) >= percent * max(lengths[a], lengths[b])
    }
    sketches_df = lsh.signatures(
        spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA).coalesce(1)
    ).drop("bands")
    pairs_df = (
        sketches_df.toDF("a", "one")
        .crossJoin(sketches_df.toDF("b", "other"))
        .filter("a < b")
    )
    assert 0 < len(expected_pairs) < math.comb(len(texts), 2)
    assert (
        set(
            values(
                pairs_df.filter(lsh.may_be_alike(col("one"), col("other"))), "a", "b"
            )
        )
        == expected_pairs
    )


def test_candidate_join_does_not_unpack_sketches_per_pair(spark):
    lsh, matched_nodes = NgramLSH(95, 0.99, 3), []
    texts_df = spark.createDataFrame(
        [
            (1, generate_text(1, 60)),
            (2, replace_words(generate_text(1, 60), 7)),
            (3, generate_text(2, 60)),
        ],
        TEXT_SCHEMA,
    )
    plans = capture_physical_plans(
        spark,
        lambda: matched_nodes.extend(
            values(lsh.members(lsh.signatures(texts_df)), "node")
        ),
    )
    join_conditions = re.findall("Join condition: (.*bit_count.*)", "\n".join(plans))
    assert set(matched_nodes) == {1, 2}
    assert join_conditions and not any(
        re.search(r"sketch|struct|\[", condition) for condition in join_conditions
    )


@pytest.mark.parametrize("percent", [70, 80, 100])
def test_bands_use_first_hash_after_each_bin_boundary_even_with_few_ngrams(
    spark, percent
):
    lsh = NgramLSH(percent, 0.99, 3)
    line = "é\U00010428" + generate_text(1, 400)
    texts = [line[:length] for length in (*range(1, 40), 200, 2000)]
    bin_indices = range(lsh.minima)

    def compute_minhashes(text: str) -> list[int]:
        encoded = f" {text} ".encode("UTF-16BE")
        ngram_bytes = 2 * NGRAM_CHARS
        offsets = range(0, max(len(encoded) - ngram_bytes + 1, 1), 2)
        hash_ring = sorted(
            xxhash.xxh64_intdigest(encoded[offset : offset + ngram_bytes], 42) ^ 2**63
            | 1
            for offset in offsets
        )
        return [
            hash_ring[bisect_left(hash_ring, 2**64 * i // lsh.minima) % len(hash_ring)]
            - 2**63
            for i in bin_indices
        ]

    reference_df = spark.createDataFrame(
        list(enumerate(map(compute_minhashes, texts))),
        "node bigint, least array<bigint>",
    )
    expected_bands = [
        F.hash(
            lit(band), *[reference_df.least[i] for i in bin_indices[band :: lsh.count]]
        )
        for band in range(lsh.count)
    ]
    signatures_df = lsh.signatures(
        spark.createDataFrame(list(enumerate([*texts, "", None])), TEXT_SCHEMA)
    )
    assert values(signatures_df, "node", "bands") == values(
        reference_df.select("node", array(*expected_bands))
    )


def test_ngram_hashing_uses_codegen_and_adds_no_shuffle(spark):
    texts_df = spark.createDataFrame(
        [(1, generate_text(1, 60)), (2, generate_text(2, 60))], TEXT_SCHEMA
    ).dropDuplicates(["node"])
    plan = (
        NgramLSH(80, 0.99, 3)
        .signatures(texts_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    hash_operators = [
        operator for operator in plan.splitlines() if "xxhash64" in operator
    ]
    assert hash_operators and not any(
        "lambdafunction" in operator for operator in hash_operators
    )
    assert plan.count("Exchange") == 1
