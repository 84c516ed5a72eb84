"""Partition a corpus into suffix-array shards so that identical windows are co-located.

A window's anchor (minimizer) is the smallest hash of its fixed-length substrings, so identical windows have the same
anchor. A fragment is the text spanned by consecutive windows that share an anchor. Fragments are partitioned by anchor,
which avoids an all-pairs comparison of shards. A fragment whose anchor occurs only once contains no repeated window
and is filtered out before the text is shuffled. A skewed anchor with too much text for one shard is salted across several.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    inline,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tallyworks.llm.batches import (
    combine,
    mark_run_starts,
    get_string_buffers,
    iter_batch_slices,
)
from tallyworks.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA, join_on_doc_key
from tallyworks.llm.staging import stage
from tallyworks.llm.suffix_arrays import sliding_uint64
from tallyworks.operators.joins import lookup_join

MIN_WINDOW = 8
MAX_FRAGMENT_WINDOWS = 2048
CACHE_BYTES = 2**16


def _compute_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of every full window in ``data`` and the hash of each window's first substring."""
    hashes = combine(sliding_uint64(data, "<")[: len(data) - 7], np.uint64(1))
    substring_length = 8
    while 2 * substring_length <= window_size // 3:
        hashes = combine(hashes[:-substring_length], hashes[substring_length:])
        substring_length = 2 * substring_length
    min_hashes, span = hashes, 1
    while step := min(span, window_size - substring_length + 1 - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes, hashes[: len(min_hashes)]


def _compute_fragment_metadata(
    batch: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Return one row of metadata per fragment, without its bytes. Texts must be at least one window long.

    A window can also repeat within its own fragment. The text in between is then periodic, so the anchor substring
    slides out of some window while another occurrence remains in the next. The ``echoes`` column flags such fragments.
    """
    data, offsets = get_string_buffers(batch["text"])
    anchors, leading_hashes = _compute_anchors(data, window_size)
    window_start_limits = offsets[1:] - window_size + 1
    is_boundary = np.append(mark_run_starts(anchors), True)
    is_boundary[::MAX_FRAGMENT_WINDOWS] |= _mark_long_runs(is_boundary)
    is_boundary[offsets[:-1]] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        **{name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
        "anchor": anchors[starts].view(np.int64),
        "start": (starts - offsets[doc_indices]).astype(np.int32),
        "length": (np.diff(boundaries) + window_size - 1).astype(np.int32),
        "echoes": np.logical_or.reduceat(
            (leading_hashes == anchors) & ~is_boundary[1:], starts
        ),
    }
    return pa.record_batch(columns).filter(starts < window_start_limits[doc_indices])


def _mark_long_runs(is_boundary: np.ndarray) -> np.ndarray:
    """Flag each block of ``MAX_FRAGMENT_WINDOWS`` positions that contains no fragment boundary."""
    return ~np.logical_or.reduceat(
        is_boundary, np.arange(0, len(is_boundary), MAX_FRAGMENT_WINDOWS)
    )


def find_candidate_fragments(
    texts: DataFrame, window_size: int, group_bytes: int
) -> tuple[DataFrame, int]:
    """Return the fragments that may contain a repeated window, with the document key, ``start`` and ``fragment`` bytes.

    Each ``group`` holds up to roughly ``group_bytes`` and must go to a single shard. Unless its fragments are flagged
    as ``split``, their windows occur in no other group. Also returns the number of windows in split fragments.
    """

    def compute_partition_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [
                    _compute_fragment_metadata(batch[batch_slice], window_size)
                    for batch_slice in iter_batch_slices(batch["text"], CACHE_BYTES)
                ]
            )

    texts = texts.filter(octet_length("text") >= window_size)
    fragment_metadata = stage(
        texts.mapInArrow(
            compute_partition_metadata,
            f"{DOC_KEY_SCHEMA}, anchor bigint, start int, length int, echoes boolean",
        )
    )
    n_occurrences = F.sum(1 + col("echoes").cast("int"))
    n_salt_buckets = ceil(F.sum("length") / group_bytes)
    repeated_anchors = (
        fragment_metadata.groupBy("anchor")
        .agg(n_occurrences.alias("uses"), n_salt_buckets.alias("parts"))
        .filter(col("uses") > 1)
    )
    group_key = xxhash64(
        "anchor", pmod(xxhash64(*DOC_KEY_COLUMNS, "start"), col("parts"))
    )
    span = struct(
        "start", "length", group_key.alias("group"), (col("parts") > 1).alias("split")
    )
    candidates = lookup_join(
        fragment_metadata, repeated_anchors.hint("shuffle_hash"), ["anchor"], "inner"
    )
    spans_by_doc = stage(
        candidates.groupBy(*DOC_KEY_COLUMNS).agg(collect_set(span).alias("cuts"))
    )
    n_split_windows = (
        spans_by_doc.select(inline("cuts"))
        .filter("split")
        .agg(F.sum(col("length") - window_size + 1))
        .first()[0]
    )

    texts_with_spans = join_on_doc_key(texts, spans_by_doc, "inner").select(
        *DOC_KEY_COLUMNS, col("text").cast("binary").alias("bytes"), "cuts"
    )
    fragment = substring("bytes", col("start") + 1, col("length")).alias("fragment")
    fragments = texts_with_spans.select(
        *DOC_KEY_COLUMNS, "bytes", inline("cuts")
    ).select(*DOC_KEY_COLUMNS, "start", "group", "split", fragment)
    return fragments, n_split_windows or 0
