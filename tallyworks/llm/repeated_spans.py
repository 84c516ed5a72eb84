"""Remove every long substring that occurs more than once in a corpus, using suffix arrays (after Lee et al., 2022).

``fragments`` partitions the text into shards of bounded size. Each shard's suffix array and longest common prefixes
identify its duplicate windows. For windows that may also occur in other shards, the shard emits a sorted run of
distinct 128-bit digests. Runs are range-partitioned by binary search, and a binary search in each merged range
determines whether a window that is unique within its shard has a duplicate in another.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.batches import (
    build_binary_array,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)
from tallyworks.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    select_keyed_texts,
)
from tallyworks.llm.fragments import MIN_WINDOW, find_candidate_fragments
from tallyworks.llm.staging import configure_python_execution, stage
from tallyworks.llm.suffix_arrays import compute_window_classes

POSITION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "start": pa.int32()}
)
SPAN_SCHEMA = POSITION_SCHEMA.append(pa.field("end", pa.int32()))
# A run holds the digests of a shard's distinct windows and the positions of those that occur only once in the shard.
SINGLETON_WINDOW_TYPE = pa.struct([*POSITION_SCHEMA, ("entry", pa.int32())])
DIGEST_RUN_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "digests": pa.binary(),
        "lone": pa.list_(SINGLETON_WINDOW_TYPE),
    }
)
SHARD_RESULT_SCHEMA = pa.unify_schemas([SPAN_SCHEMA, DIGEST_RUN_SCHEMA])
DIGEST_DTYPE = "S16"


@dataclass(frozen=True)
class SpanSettings:
    """``window`` is the minimum repeat length in bytes. ``shard_bytes`` bounds memory and does not affect results."""

    window: int = 200
    shard_bytes: int = 2**20


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments, sorted by group, into shards of about ``shard_bytes``. Only ``split`` groups span shards."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        candidate_boundaries = np.flatnonzero(
            mark_run_starts(batch["group"].to_numpy()) | np.asarray(batch["split"])
        )
        boundaries = candidate_boundaries[
            mark_run_starts(
                get_string_buffers(batch["fragment"])[1][candidate_boundaries]
                // shard_bytes
            )
        ].tolist()
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        pending = [batch[boundaries[-1] :]]
    yield from pending


class _Shard:
    """An index of a shard's windows. Duplicate fragments enter the suffix array once, but every occurrence counts."""

    def __init__(self, rows: pa.RecordBatch, window: int) -> None:
        encoded = rows["fragment"].dictionary_encode()
        self._rows = rows
        self._window = window
        self._fragment_of_row = encoded.indices.to_numpy()
        self._data, self._offsets = get_string_buffers(encoded.dictionary)
        n_windows = np.diff(self._offsets) - window + 1
        self._starts = concat_ranges(self._offsets[:-1], n_windows)
        self._owners = np.repeat(np.arange(len(n_windows)), n_windows)
        self._classes = compute_window_classes(self._data, window)[self._starts]
        copies = np.bincount(self._fragment_of_row)[self._owners]
        self._repeated = np.bincount(self._classes, copies)[self._classes] > 1

    def spans(self) -> dict[str, pa.Array]:
        """Return the document spans covered by windows that repeat within this shard."""
        starts = self._starts[self._repeated]
        fragment_indices = self._owners[self._repeated]
        run_starts = np.flatnonzero(mark_run_starts(starts - np.arange(len(starts))))
        lengths = np.diff(run_starts, append=len(starts)) + self._window - 1
        spans_per_fragment = np.bincount(
            fragment_indices[run_starts], minlength=len(self._offsets) - 1
        )
        spans_per_row = spans_per_fragment[self._fragment_of_row]
        span_indices = concat_ranges(
            lengths_to_offsets(spans_per_fragment)[self._fragment_of_row], spans_per_row
        )
        positions = self._places(
            np.repeat(np.arange(len(spans_per_row)), spans_per_row),
            starts[run_starts][span_indices],
        )
        return {
            **positions,
            "end": pa.array(
                positions["start"].to_numpy() + lengths[span_indices], pa.int32()
            ),
        }

    def runs(self, splitters: np.ndarray) -> dict[str, pa.Array]:
        """Return digests of the distinct windows that may occur in other shards, as one sorted run per range."""
        row_of_fragment = np.unique(self._fragment_of_row, return_index=True)[1]
        windows = np.flatnonzero(
            np.asarray(self._rows["split"])[row_of_fragment][self._owners]
        )
        windows = windows[np.unique(self._classes[windows], return_index=True)[1]]
        data = self._data.tobytes()
        window_size = self._window
        starts = self._starts[windows].tolist()
        digests = np.array(
            [
                xxhash.xxh3_128_digest(data[start : start + window_size])
                for start in starts
            ],
            DIGEST_DTYPE,
        )
        order = np.argsort(digests)
        windows, digests = windows[order], digests[order]
        range_ids, run_starts, run_indices = np.unique(
            np.searchsorted(splitters, digests), return_index=True, return_inverse=True
        )
        run_offsets = np.append(run_starts, len(digests))
        singletons = np.flatnonzero(~self._repeated[windows])
        positions = self._places(
            row_of_fragment[self._owners[windows[singletons]]],
            self._starts[windows[singletons]],
        )
        positions = pa.record_batch(
            {
                **positions,
                "entry": pa.array(
                    singletons - run_starts[run_indices[singletons]], pa.int32()
                ),
            }
        )
        singleton_lists = pa.ListArray.from_arrays(
            np.searchsorted(singletons, run_offsets).astype(np.int32),
            positions.to_struct_array(),
        )
        return {
            "range": pa.array(range_ids),
            "digests": build_binary_array(digests, run_offsets),
            "lone": singleton_lists,
        }

    def _places(self, rows: np.ndarray, positions: np.ndarray) -> dict[str, pa.Array]:
        """Convert shard positions to document keys and byte offsets for the given rows."""
        starts = (
            self._rows["start"].to_numpy()[rows]
            + positions
            - self._offsets[self._fragment_of_row[rows]]
        )
        return {
            **{name: self._rows[name].take(rows) for name in DOC_KEY_COLUMNS},
            "start": pa.array(starts, pa.int32()),
        }


def _to_shard_result_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in SHARD_RESULT_SCHEMA
        ],
        SHARD_RESULT_SCHEMA,
    )


def _merge_digest_runs(runs: pa.Table) -> pa.Table:
    """Return the positions of singleton windows whose digest also appears in another run of the same range."""
    data, offsets = get_string_buffers(runs["digests"].combine_chunks())
    digests = data.view(DIGEST_DTYPE)
    singletons = runs["lone"].combine_chunks()
    positions = pa.Table.from_struct_array(singletons.flatten())
    singleton_digests = digests[
        offsets[pc.list_parent_indices(singletons).to_numpy()] // digests.itemsize
        + positions["entry"].to_numpy()
    ]
    sorted_digests = np.sort(digests, kind="stable")
    occurrences = np.searchsorted(
        sorted_digests, singleton_digests, "right"
    ) - np.searchsorted(sorted_digests, singleton_digests, "left")
    return positions.select(POSITION_SCHEMA.names).filter(occurrences > 1)


def find_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return spans (document key, ``start``, ``end``) that together cover all repeated windows. Spans may overlap."""
    if settings.window < MIN_WINDOW:
        raise ValueError(f"the window must be at least {MIN_WINDOW} bytes")
    configure_python_execution(docs.sparkSession)
    fragments_df, n_split_windows = find_candidate_fragments(
        select_keyed_texts(docs), settings.window, settings.shard_bytes // 4
    )
    n_ranges = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        4 * n_split_windows // settings.shard_bytes,
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = (
            np.arange(1, n_ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // n_ranges)
        ).astype(">u8")
        for rows in _iter_shards(batches, settings.shard_bytes):
            shard = _Shard(rows, settings.window)
            yield _to_shard_result_batch(shard.spans())
            yield _to_shard_result_batch(
                shard.runs(splitters.view("S8").astype(DIGEST_DTYPE))
            )

    partitioned_df = fragments_df.repartition("group").sortWithinPartitions("group")
    shard_results_df = stage(
        partitioned_df.mapInArrow(search_shards, from_arrow_schema(SHARD_RESULT_SCHEMA))
    )
    runs_df = shard_results_df.where(col("range").isNotNull()).select(
        *DIGEST_RUN_SCHEMA.names
    )
    cross_shard_df = runs_df.groupBy("range").applyInArrow(
        _merge_digest_runs, from_arrow_schema(POSITION_SCHEMA)
    )
    within_shard_df = shard_results_df.where(col("range").isNull()).select(
        *SPAN_SCHEMA.names
    )
    return within_shard_df.unionByName(
        cross_shard_df.withColumn("end", col("start") + settings.window)
    )


def _merge_and_remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's sorted intervals into maximal spans and remove those spans from the text."""
    data, offsets = get_string_buffers(batch["text"])
    intervals, text_indices = (
        batch["stretches"].flatten(),
        pc.list_parent_indices(batch["stretches"]).to_numpy(),
    )
    starts, ends = (
        intervals.field(name).to_numpy() + offsets[text_indices]
        for name in ("start", "end")
    )
    is_span_start = mark_run_starts(text_indices)
    is_span_start[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_span_start)
    starts, ends, text_indices = (
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        text_indices[first_indices],
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    columns = {
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": build_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **columns})


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (start, end) and ``kept`` bytes.

    A byte is removed if it falls in a window that also occurs elsewhere, in the same text or another. All occurrences
    are removed, including the first, and windows never cross text boundaries. Spans are UTF-8 byte offsets and may
    end inside a character, so ``kept`` is binary. Nothing is removed from null, empty or short texts. Duplicate rows
    count as repeats of each other.
    """
    span = struct("start", "end")
    spans_df = (
        find_repeated_spans(docs, settings)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set(span)).alias("stretches"))
    )
    joined_df = join_on_doc_key(select_keyed_texts(docs), stage(spans_df))
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return joined_df.mapInArrow(
        lambda batches: map(_merge_and_remove_spans, batches), schema
    )
