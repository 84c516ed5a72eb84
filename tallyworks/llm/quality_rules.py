"""Rule-based quality filtering using only Spark SQL functions, with no trained classifier.

Base rules reject texts that are too short or too repetitive. The rest are scored with two multinomial models over
hashed n-grams, one for a trusted target and one for the raw corpus (as in Xie et al., 2023). A text is kept unless
its n-grams are, on average, clearly less likely under the target. The n-grams are unigrams, bigrams and
two-character word suffixes, which still carry signal for rare words. Case and punctuation are preserved because
they help identify navigation menus, all-caps text and markup.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.functions.evaluation import let
from tallyworks.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    select_keyed_texts,
    exclude_documents,
    split_words,
)
from tallyworks.llm.sieve import bloom_prefilter
from tallyworks.llm.staging import stage
from tallyworks.operators.joins import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
NGRAM_COLUMNS = ("unigram", "bigram", "ending")
# Store log-ratios as fixed-point integers so that sums do not depend on summation order.
FIXED_POINT_SCALE = 10**6
# Spark's fast aggregation hash map holds only 2^16 keys by default.
BUCKET_AGG_SPARK_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, model parameters, and the minimum mean log-ratio per n-gram, in nats.

    ``prior`` is the smoothing pseudocount: the number of raw occurrences at which a bucket's observed counts carry
    as much weight as the assumption that it is equally frequent in both corpora.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    buckets: int = 2**18
    prior: float = 20.0
    min_log_ratio: float = -0.25


def _filter_duplicate_entries(
    entries: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the entries and keep those that match an adjacent entry according to ``is_equal``."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: is_equal(x, get(sorted_entries, i - 1))
            | is_equal(x, get(sorted_entries, i + 1)),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)


def _window_hashes(words: Column, window: int) -> Column:
    """Compute a cheap hash per sliding window by doubling from bigram hashes. Equal windows have equal hashes."""

    def merge_shifted(
        items: Column, shift: int, merge: Callable[[Column, Column], Column]
    ) -> Column:
        return let(
            items, lambda arr: zip_with(arr, F.slice(arr, shift + 1, size(arr)), merge)
        )

    hashes = merge_shifted(
        words, min(1, window - 1), lambda left, right: xxhash64(left, right)
    )
    width = 2
    while 2 * width <= window:
        hashes = merge_shifted(
            hashes, width, lambda left, right: left.bitwiseXOR(right)
        )
        width = 2 * width
    return F.slice(hashes, 1, size(words) - window + 1)


def count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by a window that occurs more than once in the same text.

    Most texts have no duplicate window hashes. For the rest, each window's start index is packed into the low bits
    of its hash, the packed values are sorted, and windows that share a hash are compared as text.
    """
    start_mask = 2**31 - 1

    def unpack_phrase(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(start_mask).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, window)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(window))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        packed_hashes = transform(
            hashes, lambda value, start: value.bitwiseAND(~start_mask) + start
        )
        candidates = _filter_duplicate_entries(
            packed_hashes,
            lambda left, right: shiftright(left.bitwiseXOR(right), 31) == 0,
        )
        repeats = _filter_duplicate_entries(
            transform(candidates, unpack_phrase),
            lambda left, right: left.phrase == right.phrase,
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(repeats.start), count_covered_words)
        )

    return when(
        size(words) > window, let(_window_hashes(words, window), count_from_hashes)
    ).otherwise(0)


def _with_statistics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    statistics = [
        size("words"),
        length(concat_ws("", "words")),
        regexp_count("text", lit(SYMBOL_PATTERN)),
        let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        count_repeated_words(col("words"), rules.repeat_window),
    ]
    words_df = select_keyed_texts(docs).withColumn("words", split_words("text"))
    return words_df.withColumns(
        {name: stat.cast("bigint") for name, stat in zip(STATISTIC_COLUMNS, statistics)}
    ).drop("text")


def _explode_ngram_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """Explode to one row per word, with a hash bucket for each of ``NGRAM_COLUMNS``.

    The last word forms a bigram with the end of the text. A text without words yields one row with null buckets.
    """
    word = col("word")
    next_word = get("words", col("place") + 1)
    ngram_hashes = [
        xxhash64(word),
        xxhash64(lit(1), word, next_word),
        xxhash64(lit(2), substring(word, -2, 2)),
    ]
    exploded_df = df.select("*", posexplode_outer("words").alias("place", "word"))
    bucket_columns = {
        name: when(word.isNotNull(), pmod(ngram_hash, lit(buckets)))
        for name, ngram_hash in zip(NGRAM_COLUMNS, ngram_hashes)
    }
    return exploded_df.withColumns(bucket_columns).drop("words", "place", "word")


def _mark_trusted(texts_df: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add a ``trusted`` flag, null for all other ids. Rows rejected by the Bloom filter skip the join's shuffle."""
    id_hash = xxhash64(col("doc_id").cast("bigint")).alias("id_hash")
    candidates_df, unmatched_df = (
        bloom_prefilter(
            texts_df.select("*", id_hash),
            trusted_ids.select(id_hash),
            "id_hash",
            keep_matches,
        )
        for keep_matches in (True, False)
    )
    flags_df = trusted_ids.select("doc_id", lit(1).alias("trusted")).distinct()
    return lookup_join(
        candidates_df, flags_df.hint("shuffle_hash"), ["doc_id"]
    ).unionByName(unmatched_df, allowMissingColumns=True)


def compute_log_ratios(
    raw: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each ``bucket``'s ``weight``, log(target probability / raw probability), over both full corpora.

    ``trusted`` contains either its own texts or only the ``doc_id`` of raw documents, which are then read once for
    both counts. The target is smoothed towards the raw corpus, so rare n-grams get a weight near zero. The result
    has at most ``rules.buckets`` rows, and is empty if there are no trusted words.
    """
    texts_df = raw.select("doc_id", "text", lit(1).alias("raw"))
    if "text" in trusted.columns:
        texts_df = texts_df.unionByName(
            trusted.select("text", lit(1).alias("trusted")), allowMissingColumns=True
        )
    else:
        texts_df = _mark_trusted(texts_df, trusted)
    ngrams_df = _explode_ngram_buckets(
        texts_df.select("raw", "trusted", split_words("text").alias("words")),
        rules.buckets,
    )
    ngrams_df = ngrams_df.withColumn("bucket", explode(array(*NGRAM_COLUMNS))).dropna(
        subset=["bucket"]
    )
    counts_df = ngrams_df.groupBy("bucket").agg(
        *[count(name).alias(name) for name in ("raw", "trusted")]
    )
    counts_df = stage(counts_df, BUCKET_AGG_SPARK_CONF)
    n_raw, n_trusted = counts_df.agg(F.sum("raw"), F.sum("trusted")).first()
    if not n_raw or not n_trusted:
        return counts_df.select("bucket", lit(0).cast("bigint").alias("weight")).limit(
            0
        )
    ratio = (col("trusted") * (n_raw / n_trusted) + rules.prior) / (
        col("raw") + rules.prior
    )
    return counts_df.select(
        "bucket", F.round(log(ratio) * FIXED_POINT_SCALE).cast("bigint").alias("weight")
    )


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, ``STATISTIC_COLUMNS``, ``base_failed``, ``kept`` and mean n-gram ``log_ratio``.

    See ``compute_log_ratios`` for ``trusted``. A ratio exactly at the threshold is kept. Null and empty texts get
    zeros and fail the base rules. Duplicate rows each contribute to the model and get the same result. If there are
    no trusted words, every ratio is 0 and only the base rules apply.
    """
    weights_df = broadcast(compute_log_ratios(docs, trusted, rules))
    ngrams_df = _explode_ngram_buckets(_with_statistics(docs, rules), rules.buckets)
    for name in NGRAM_COLUMNS:
        ngrams_df = ngrams_df.join(
            weights_df.toDF(name, f"{name}_weight"), name, "left"
        )
    weight = sum(coalesce(f"{name}_weight", lit(0)) for name in NGRAM_COLUMNS)
    totals_df = ngrams_df.groupBy(*DOC_KEY_COLUMNS, *STATISTIC_COLUMNS).agg(
        F.sum(weight).alias("weight"), count("*").alias("places")
    )

    n_words = col("n_words")
    copies = (col("places") / greatest(n_words, lit(1))).cast("int")
    log_ratio = col("weight") / (len(NGRAM_COLUMNS) * FIXED_POINT_SCALE * col("places"))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= rules.min_log_ratio),
        "log_ratio": log_ratio,
    }
    exploded_df = totals_df.withColumns(result_columns).withColumn(
        "copy", explode(array_repeat(lit(True), copies))
    )
    return exploded_df.select(*DOC_KEY_COLUMNS, *STATISTIC_COLUMNS, *result_columns)


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``."""
    return exclude_documents(
        docs, evaluate_quality(docs, trusted, rules).filter(~col("kept"))
    )
