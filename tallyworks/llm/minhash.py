"""Near-duplicate document detection using one-permutation MinHash with optimal densification (Shrivastava, 2017).

Every shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum; an empty bin copies
the first non-empty bin in its own probe sequence. Bands of bins are hashed to LSH buckets, ``linking`` turns buckets
into star-shaped candidate edges, and every edge is verified against the two full shingle sets. Documents with the same
set are collapsed into one node up front, so exact duplicates add no cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    min_by,
    struct,
    to_json,
)

from tallyworks.llm.batches import Words, combine, mark_run_starts
from tallyworks.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    doc_sort_key,
    pack_keyed_rows,
    select_keyed_texts,
)
from tallyworks.llm.linking import cluster_bucket_members, with_components
from tallyworks.llm.sieve import bloom_prefilter
from tallyworks.llm.staging import configure_python_execution, stage
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.keys import with_row_key

PARITY_WORDS = 8


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash settings. Documents match when their ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    Bands are made as long as possible while keeping the false negative rate at most ``max_miss`` for a pair exactly at
    the threshold. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    bins: int = 256
    max_miss: float = 1e-4
    seed: int = 0

    @property
    def band_bins(self) -> int:
        """The number of bins in a band."""
        miss_probs = {
            size: (1 - (self.percent / 100) ** size) ** (self.bins // size)
            for size in range(1, self.bins + 1)
        }
        return max(
            (size for size, prob in miss_probs.items() if prob <= self.max_miss),
            default=1,
        )


def compute_shingle_sets(
    texts: pa.Array, settings: MinHashSettings
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words gets one padded shingle."""
    words = Words.of(pc.ascii_lower(texts))
    padding = settings.shingle_words - 1
    padded = np.insert(
        words.hashes(settings.seed), np.repeat(words.offsets[1:], padding), 0
    )
    shingles = padded
    for step in range(1, padding + 1):
        shingles = combine(shingles[:-1], padded[step:])
    starts = words.offsets[:-1] + padding * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - padding, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[mark_run_starts(hashes)] for hashes in sorted_shingles]


class OnePermutationHasher:
    """Computes signatures of sorted hash sets. Two signatures' bins match with the sets' similarity as probability."""

    def __init__(self, settings: MinHashSettings) -> None:
        self._bins = np.arange(settings.bins)
        self._band_bins = settings.band_bins
        self._edges = np.array(
            [(index << 64) // settings.bins for index in range(settings.bins)],
            np.uint64,
        )
        random_keys = np.random.default_rng(settings.seed).random(
            (settings.bins, settings.bins)
        )
        np.fill_diagonal(random_keys, -1)
        # Bin b probes probes[b, 0], which is itself, then probes[b, 1] and so on; it reaches bin d at attempts[d, b].
        self._probes = random_keys.argsort(axis=1)
        self._attempts = np.ascontiguousarray(
            self._probes.argsort(axis=1).T, np.min_scalar_type(settings.bins - 1)
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the densified minimum of every bin, or zeros for an empty set."""
        if not len(hashes):
            return np.zeros(len(self._bins), np.uint64)
        bin_starts = np.searchsorted(hashes, self._edges)
        non_empty = bin_starts < np.append(bin_starts[1:], len(hashes))
        return hashes[
            bin_starts[self._probes[self._bins, self._attempts[non_empty].min(axis=0)]]
        ]

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, containing the hash of each band of its signature."""
        n_bands = len(self._bins) // self._band_bins
        signatures = np.array([self.signature(hashes) for hashes in shingle_sets])
        buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(shingle_sets), 1))
        for step in range(self._band_bins):
            buckets = combine(
                buckets, signatures[:, step * n_bands : (step + 1) * n_bands]
            )
        return buckets.view(np.int64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.int64())
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(settings)
        for batch in batches:
            shingle_sets = compute_shingle_sets(batch["text"], settings)
            columns = {
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "set_hash": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "buckets": _matrix_to_list_array(hasher.buckets(shingle_sets)),
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in DOC_KEY_COLUMNS}, **columns}
            )

    return texts.mapInArrow(
        hash_batches,
        f"{DOC_KEY_SCHEMA}, n_shingles bigint, set_hash binary, buckets array<bigint>",
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Cluster distinct shingle sets, pruning most false positives with two lossless filters before the full comparison.

    One is the ratio of the set sizes. The other is a parity bitmap in which each shingle flips one bit: two sets differ
    in at least as many shingles as their bitmaps differ in bits.
    """
    percent = settings.percent

    @arrow_udf("array<bigint>")
    def compute_parity_bitmap(batch: pa.Array) -> pa.Array:
        n_bits = 64 * PARITY_WORDS
        bit_positions = (
            (hashes >> np.uint64(32)).astype(np.int64) % n_bits
            for hashes in compute_shingle_sets(batch, settings)
        )
        parity_bits = np.array(
            [
                np.bincount(positions, minlength=n_bits) % 2 == 1
                for positions in bit_positions
            ]
        )
        return _matrix_to_list_array(np.packbits(parity_bits, axis=1).view(np.int64))

    @arrow_udf("boolean")
    def is_link(left: pa.Array, right: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        distinct_sets = compute_shingle_sets(encoded.dictionary, settings)
        matches = []
        for left_idx, right_idx in encoded.indices.to_numpy().reshape(2, -1).T:
            n_common = len(
                np.intersect1d(
                    distinct_sets[left_idx],
                    distinct_sets[right_idx],
                    assume_unique=True,
                )
            )
            matches.append(
                100 * n_common
                >= percent
                * (
                    len(distinct_sets[left_idx])
                    + len(distinct_sets[right_idx])
                    - n_common
                )
            )
        return pa.array(matches, pa.bool_())

    def may_link(left: Column, right: Column) -> Column:
        hamming_distance = sum(
            bit_count(left.parity[word].bitwiseXOR(right.parity[word]))
            for word in range(PARITY_WORDS)
        )
        sizes_compatible = 100 * least(left.size, right.size) >= percent * greatest(
            left.size, right.size
        )
        return sizes_compatible & (
            (100 + percent) * hamming_distance
            <= (100 - percent) * (left.size + right.size)
        )

    def enrich_nodes(nodes: DataFrame) -> DataFrame:
        node_keys = shingle_sets.select("node", "n_shingles", *DOC_KEY_COLUMNS).join(
            nodes, "node"
        )
        node_texts = join_on_doc_key(
            bloom_prefilter(texts, node_keys, "text_hash"), node_keys, "inner"
        ).dropDuplicates(["node"])
        sketch = struct(
            col("n_shingles").alias("size"),
            compute_parity_bitmap("text").alias("parity"),
        )
        return node_texts.select(
            "node", sketch.alias("sketch"), col("text").alias("content")
        )

    return cluster_bucket_members(
        shingle_sets.select("node", explode("buckets").alias("bucket")),
        enrich_nodes,
        may_link,
        is_link,
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Matching is case-insensitive for ASCII letters only. Null texts and texts without words match nothing and are kept.
    Duplicate rows get the same result. A document without an id is kept only if no document in its cluster has one.
    """
    configure_python_execution(docs.sparkSession)
    texts = select_keyed_texts(docs)
    signatures = stage(_compute_signatures(texts, settings))
    shingle_sets = signatures.filter(col("n_shingles") > 0).groupBy(
        "set_hash", "n_shingles"
    )
    shingle_sets = shingle_sets.agg(
        F.min(doc_sort_key()).alias("first"), first("buckets").alias("buckets")
    )
    shingle_sets = stage(
        with_row_key(
            shingle_sets.select("set_hash", "n_shingles", "buckets", "first.*"), "node"
        )
    )

    clustered = with_components(
        shingle_sets.select("set_hash", "node", *DOC_KEY_COLUMNS),
        _cluster_shingle_sets(shingle_sets, texts, settings),
    )
    canonical_docs = clustered.groupBy("component").agg(
        F.min(doc_sort_key()).alias("keeper")
    )
    rows = lookup_join(
        signatures,
        lookup_join(clustered, canonical_docs, ["component"]).select(
            "set_hash", "keeper"
        ),
        ["set_hash"],
    )
    canonical_key = coalesce("keeper", doc_sort_key())
    return rows.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == doc_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per cluster of near duplicates, even if the retained document has duplicate rows."""
    kept_counts = stage(
        find_near_duplicate_groups(docs, settings)
        .filter("kept")
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
    )
    rows = pack_keyed_rows(docs)
    deduplicated = join_on_doc_key(
        rows, kept_counts.filter(col("count") == 1), "left_semi"
    )
    if not (duplicate_keys := kept_counts.filter(col("count") > 1)).isEmpty():
        representatives = (
            join_on_doc_key(rows, duplicate_keys, "left_semi")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")
