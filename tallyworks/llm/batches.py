"""Array helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two 64-bit values into an order-dependent 64-bit hash."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``target_bytes`` long excluding its last text."""
    starts = np.flatnonzero(
        mark_run_starts(get_string_buffers(texts)[1][:-1] // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts. Per-word values are computed once per distinct word."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        return cls(
            encoded.dictionary,
            ids[is_word],
            lengths_to_offsets(is_word)[
                lengths_to_offsets(tokens.value_lengths().to_numpy())
            ],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, in order of occurrence."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary], np.uint64
        )[self.ids]

    def totals(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, which holds one integer per distinct word, over the words of each text."""
        return np.diff(
            lengths_to_offsets(np.asarray(word_values)[self.ids])[self.offsets]
        )
