"""Score document quality with a factorization machine over hashed words, structure statistics and metadata.

The pairwise terms capture feature interactions: for example, having few distinct words is normal in a short text
but indicates low quality in a long one. Features are extracted on the executors. The model is fitted on a bounded
sample of labelled documents and then scores every document without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallyworks.llm.batches import (
    Words,
    mark_run_starts,
    lengths_to_offsets,
    get_string_buffers,
)
from tallyworks.llm.documents import sanitize_text
from tallyworks.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from tallyworks.llm.staging import configure_python_execution

N_STATISTICS = 10
STATISTIC_BINS = 16
METADATA_BUCKETS = 2**12
SYMBOLS, DIGITS, STOPS = b"#*$%&|<>{}[]=_~^@/\\!", b"0123456789", b".,;:?"


def _count_matching_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = get_string_buffers(texts)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def compute_structure_statistics(
    texts: pa.Array, words: Words, n_distinct: np.ndarray
) -> np.ndarray:
    """Return ``N_STATISTICS`` values in [0, 1] per text, covering length, diversity, layout and character classes."""
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(words.totals(pc.utf8_length(words.distinct)), 1)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    is_consecutive_repeat = ~(
        mark_run_starts(words.ids) | mark_run_starts(text_indices)
    )
    statistics = [
        np.log2(1 + words.counts) / 16,
        n_chars / n_words / 16,
        n_distinct / n_words,
        np.bincount(text_indices[is_consecutive_repeat], minlength=len(texts))
        / n_words,
        words.totals(pc.utf8_is_upper(words.distinct)) / n_words,
        words.totals(pc.utf8_is_alpha(words.distinct)) / n_words,
        words.totals(_count_matching_bytes(words.distinct, SYMBOLS) > 0) / n_words,
        words.totals(_count_matching_bytes(words.distinct, STOPS) > 0) / n_words,
        words.totals(_count_matching_bytes(words.distinct, DIGITS)) / n_chars,
        _count_matching_bytes(texts, b"\n") / n_words,
    ]
    return np.minimum(np.column_stack(statistics), 1)


@dataclass(frozen=True)
class FeatureSpace:
    """Feature layout: hashed words, then each statistic as a value and a one-hot bin, then hashed ``metadata``."""

    metadata: Sequence[str] = ()
    word_buckets: int = 2**16

    @property
    def size(self) -> int:
        """The number of features."""
        return (
            self.word_buckets
            + N_STATISTICS * (1 + STATISTIC_BINS)
            + METADATA_BUCKETS * len(self.metadata)
        )

    def tags(self, docs: DataFrame) -> Column:
        """Hash each metadata column to a bucket. Numbers are log-binned; null or missing is its own category."""

        def to_category(name: str) -> Column:
            if name not in docs.columns:
                return lit(None)
            is_numeric = isinstance(docs.schema[name].dataType, NumericType)
            return (
                floor(log2(F.abs(docs[name].cast("double")) + 1))
                if is_numeric
                else docs[name]
            )

        buckets = [
            pmod(xxhash64(to_category(name)), lit(METADATA_BUCKETS))
            for name in self.metadata
        ]
        return F.array(*buckets).cast("array<int>")

    def rows(self, texts: pa.Array, tags: pa.Array) -> SparseRows:
        """Build sparse features for a batch. A word bucket's value is the square root of its relative frequency."""
        words = Words.of(texts)
        row_indices = np.arange(len(texts))
        buckets = (words.hashes() % np.uint64(self.word_buckets)).astype(np.int64)
        flat_indices, counts = np.unique(
            np.repeat(row_indices, words.counts) * self.word_buckets + buckets,
            return_counts=True,
        )
        text_indices, features = np.divmod(flat_indices, self.word_buckets)
        n_distinct = np.bincount(text_indices, minlength=len(texts))
        tags = tags.flatten().to_numpy().reshape(len(texts), len(self.metadata))
        fixed_features, fixed_values = self._fixed_entries(
            compute_structure_statistics(texts, words, n_distinct), tags
        )
        row_ends = np.repeat(np.cumsum(n_distinct), fixed_features.shape[1])
        return SparseRows(
            np.insert(features, row_ends, fixed_features.ravel()),
            np.insert(
                np.sqrt(counts / words.counts[text_indices]),
                row_ends,
                fixed_values.ravel(),
            ),
            lengths_to_offsets(n_distinct + fixed_features.shape[1]),
        )

    def _fixed_entries(
        self, statistics: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        numeric_indices = np.broadcast_to(
            np.arange(N_STATISTICS) * (1 + STATISTIC_BINS), statistics.shape
        )
        bin_indices = (
            numeric_indices
            + 1
            + np.minimum(statistics * STATISTIC_BINS, STATISTIC_BINS - 1).astype(
                np.int64
            )
        )
        tags = (
            N_STATISTICS * (1 + STATISTIC_BINS)
            + np.arange(tags.shape[1]) * METADATA_BUCKETS
            + tags
        )
        one_hot_indices = np.hstack([bin_indices, tags])
        values = np.hstack(
            [statistics, np.full(one_hot_indices.shape, N_STATISTICS**-0.5)]
        )
        return self.word_buckets + np.hstack([numeric_indices, one_hot_indices]), values


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model whose size is fixed by its settings. Scoring requires no shuffle.

    A score depends only on the text and the selected metadata, so duplicate rows get the same score. Null and empty
    texts are scored as texts without words.
    """

    space: FeatureSpace
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        space: FeatureSpace = FeatureSpace(),
        max_examples: int = 10_000,
        training: TrainingSettings = TrainingSettings(),
    ) -> "QualityClassifier":
        """Fit the model on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``label`` of 0 or 1).

        Documents are sampled by a seeded hash of the id, and only their features are collected. Null labels and null
        ids are ignored, conflicting labels are averaged, and duplicate ids resolve to the text that sorts first.
        With no training examples, every score is 0.5.
        """
        configure_python_execution(docs.sparkSession)
        labels_df = (
            labels.filter(col("label").isNotNull())
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        labels_df = labels_df.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sample_df = labels_df.orderBy(
            xxhash64("doc_id", lit(training.seed)), "doc_id"
        ).limit(max_examples)
        inputs = struct(
            sanitize_text().alias("text"), space.tags(docs).alias("tags")
        ).alias("input")
        examples_df = docs.select("doc_id", inputs).join(broadcast(sample_df), "doc_id")
        examples_df = examples_df.groupBy("doc_id", "label").agg(
            F.min("input").alias("input")
        )

        @arrow_udf("features array<int>, values array<float>")
        def extract_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
            rows = space.rows(texts, tags)
            flat_arrays = [
                rows.features.astype(np.int32),
                rows.values.astype(np.float32),
            ]
            list_arrays = [
                pa.ListArray.from_arrays(rows.offsets.astype(np.int32), array)
                for array in flat_arrays
            ]
            return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

        examples_df = examples_df.select(
            "doc_id",
            "label",
            extract_features("input.text", "input.tags").alias("entries"),
        )
        table = (
            examples_df.select("doc_id", "label", "entries.*")
            .toArrow()
            .sort_by("doc_id")
        )
        features, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        rows = SparseRows(
            features,
            values,
            lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
        )
        return cls(
            space,
            FactorizationMachine.fit(
                rows, table["label"].to_numpy(), space.size, training
            ),
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1."""
        return docs.select("doc_id", self._score(docs).alias("score"))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose score is at least ``threshold``."""
        return docs.filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        configure_python_execution(docs.sparkSession)
        space, model = self.space, self.machine

        @arrow_udf("double")
        def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(space.rows(texts, tags)))

        return score(sanitize_text(), space.tags(docs))
