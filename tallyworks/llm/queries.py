"""Queries that run each corpus operator with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyworks.llm.decontamination import build_contamination_report
from tallyworks.llm.fuzzy_lines import drop_duplicate_lines
from tallyworks.llm.minhash import MinHashSettings, find_near_duplicate_groups
from tallyworks.llm.mixing import SourceMix, MixSettings
from tallyworks.llm.quality_classifier import FeatureSpace, QualityClassifier
from tallyworks.llm.quality_rules import evaluate_quality
from tallyworks.llm.repeated_spans import remove_repeated_spans
from tallyworks.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallyworks.llm.token_counts import PieceAutomaton, count_tokens
from tallyworks.llm.token_store import TokenStore
from tallyworks.llm.vocabularies import get_tokenizer_path
from tallyworks.session import apply_runtime_defaults
from tallyworks.workspace import new_workspace_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_passes=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read a Parquet table from ``data_dir``."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a classifier on ``labels.quality``, excluding held-out ids. ``n_chars`` is the only metadata feature."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return QualityClassifier.fit(
        docs,
        train_labels,
        FeatureSpace(metadata=["n_chars"] if "n_chars" in docs.columns else []),
    )


def plan_mix(docs: DataFrame) -> SourceMix:
    """Plan a mix of 1.5 times the corpus, with source weights cycling 5, 2, 1 and at most two passes per source."""
    return SourceMix(
        docs, lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))), MIX_SETTINGS
    )


def store_and_verify(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files (to the shared workspace by default), then read them back and summarize each document."""
    store = TokenStore(
        docs.sparkSession, folder or new_workspace_path(docs.sparkSession, "tokens")
    )
    stored_df = store.write(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def addressable_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the token files, its token count and the checksum of its token ids."""
    return store_and_verify(read_table(spark, data_dir, "documents"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return drop_duplicate_lines(read_table(spark, data_dir, "documents"))


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain benchmark items, verbatim or with different numbers, names and units."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def apportioned_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    report_df = plan_mix(read_table(spark, data_dir, "documents")).report()
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def likelihood_ratio_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using positively labelled documents as the target."""
    docs = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    return evaluate_quality(docs, trusted_ids).drop("text_hash")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching with a 32,000-piece vocabulary."""
    automaton = PieceAutomaton.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_table(spark, data_dir, "documents"), automaton)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 85% of their 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, MinHashSettings(shingle_words=3, percent=85)
    ).drop("text_hash")


def token_efficiency_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, and all spans as kind:start:end."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.tiktoken"),
    ).select(
        "doc_id",
        *[
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def factorization_machine_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).scores(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
