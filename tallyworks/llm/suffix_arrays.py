"""Vectorised NumPy construction of suffix and longest common prefix (LCP) arrays for one shard of bytes."""

import numpy as np

from tallyworks.llm.batches import mark_run_starts

KASAI_BLOCK_SIZE = 128


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, in ``<`` or ``>`` byte order.

    The data is zero-padded at the end, and the result has ``len(data) + 1`` elements.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by their leading seven bytes. Each pass then sorts only the groups that still contain
    ties, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted prefix length.
    """
    size, depth = len(data), 7
    # The initial key's low byte is the capped suffix length, so a suffix sorts before those that extend it with zeros.
    lengths = np.minimum(np.arange(size, 0, -1), depth).astype(np.uint64)
    keys = sliding_uint64(data, ">")[:size] & ~np.uint64(0xFF) | lengths
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_indices]
        is_group_start = mark_run_starts(keys[sort_indices])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            is_group_start * (slots + 1)
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] * (size + 1) + ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in ``suffix_array`` (Kasai et al., 2001).

    In text order, the LCP decreases by at most one per position, so each comparison resumes from that lower bound.
    Blocks of the text are processed in lockstep, comparing eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data, "<")
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    pos = np.arange(0, size, KASAI_BLOCK_SIZE)
    block_end = np.minimum(pos + KASAI_BLOCK_SIZE, size)
    match_len = np.zeros(len(pos), np.int64)
    while len(pos):
        pred_pos = predecessors[pos]
        diff_bits = words[pos + match_len] ^ words[pred_pos + match_len]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        extension = np.minimum(
            equal_bytes, size - np.maximum(pos, pred_pos) - match_len
        )
        lcp[pos] = match_len = match_len + extension
        match_ended = extension < 8
        pos = pos + match_ended
        match_len = np.maximum(match_len - match_ended, 0)
        if not (is_active := pos < block_end).all():
            pos = pos[is_active]
            block_end = block_end[is_active]
            match_len = match_len[is_active]
    return lcp[suffix_array]


def compute_window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position. Two positions share an id iff the same ``length`` bytes start at both."""
    suffix_array = build_suffix_array(data)
    class_ids = np.empty(len(data), np.int64)
    class_ids[suffix_array] = (
        np.cumsum(build_lcp_array(data, suffix_array) < length) - 1
    )
    return class_ids
