"""Fuzzy line-level deduplication across a corpus, using only Spark SQL functions.

Each distinct line is normalised and gets a SimHash of its distinct words (Charikar, 2002). The fingerprint is split
into blocks: by the pigeonhole principle, two fingerprints that differ in fewer bits than there are blocks agree on a
whole block. That only finds lines with nearly the same words, so lines also get MinHash LSH bands of their character
n-grams, as many as the similarity threshold requires. Lines that share any block or band are candidates, candidates
are verified by edit similarity, and the first occurrence in each connected component is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_sort,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    isnull,
    left,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    posexplode,
    position,
    regexp_extract_all,
    reverse,
    right,
    sequence,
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

from tallyworks.functions.evaluation import prevent_pushdown, let
from tallyworks.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_sort_key,
    select_with_doc_key,
)
from tallyworks.llm.gram_bands import NgramLSH
from tallyworks.llm.linking import cluster_bucket_members, with_components
from tallyworks.llm.sieve import bloom_prefilter
from tallyworks.llm.staging import Scratch, stage
from tallyworks.operators.joins import lookup_join

LETTER_PATTERN = r"[\p{L}\p{M}]"
# Bit width of one SimHash vote counter, for a run of words and for a whole line respectively.
NARROW, WIDE = 7, 21
MAX_SIMHASH_WORDS = 2**WIDE - 1
WORDS_PER_CHUNK = 24
STRETCH_CHARS, ANCHOR_CHARS = 1_000, 32
# Texts up to this length are aligned on shared phrases. Each lookup scans from the start, too slow for longer texts.
ORDINARY_CHARS = 5 * STRETCH_CHARS
PHRASE_CHARS, PHRASE_SPACING, PROBES = 16, 32, 8
FINGERPRINT_SPARK_CONF = {
    # Spark's fast aggregation hash map holds only 2^16 keys by default, fewer than the lines in a partition.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # The JVM lowercases accented text twice as fast as ICU.
    "spark.sql.icu.caseMappings.enabled": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Fuzzy matching settings. Candidates match when ``percent`` of the longer normalised line needs no edit.

    The SimHash has ``blocks`` blocks of ``block_bits`` bits, a multiple of 3 up to 63. More blocks find less similar
    lines; longer blocks give fewer false positives, and should have about log2(distinct lines) bits or more. Lines
    that share a block but differ in over ``max_differing`` of all bits are chance collisions, and are compared
    only if their n-grams are similar.

    The n-gram bands are sized to find ``recall`` of the pairs exactly at ``percent``, assuming edits about a word
    long. Raising ``band_rows`` gives fewer false positives but requires more bands.
    """

    percent: int = 80
    blocks: int = 6
    block_bits: int = 30
    max_differing: float = 0.25
    recall: float = 0.99
    band_rows: int = 3

    def __post_init__(self) -> None:
        if self.block_bits not in range(3, 64, 3):
            raise ValueError("block_bits must be a multiple of 3 up to 63")
        if not (0 < self.percent <= 100 and 0 < self.recall < 1 and self.band_rows > 0):
            raise ValueError(
                "percent must be from 1 to 100, recall between 0 and 1, and band_rows positive"
            )


def _words(line: Column | str) -> Column:
    """Tokenise a line into lowercase words, treating numbers, punctuation and whitespace as separators."""
    return regexp_extract_all(lower(line), lit(f"{LETTER_PATTERN}+"), 0)


def _replicate_across_lanes(value: int, lane_bits: int) -> int:
    return sum(value << offset for offset in range(0, 63, lane_bits))


def compute_simhashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the number of ``copies`` and the SimHash ``blocks`` of each ``node`` whose ``line`` contains a word.

    Words are exploded and aggregated within their line's partition, so they are never shuffled. Vote counters are
    packed into lanes of a 64-bit integer: a narrow sum counts the votes of up to 127 words for nine bits, and those
    counts are then spread over wide sums of three lanes, which hold the totals for a whole line.
    """
    sums_per_block = similarity.block_bits // 3
    words = col("words")
    n_wide = similarity.blocks * sums_per_block
    n_narrow = -(-n_wide // 3)

    def sum_narrow_lanes(n: int) -> Column:
        return F.sum(
            shiftright(f"hash_{n // NARROW}", n % NARROW).bitwiseAND(
                _replicate_across_lanes(1, NARROW)
            )
        )

    def sum_wide_lanes(n: int) -> Column:
        return F.sum(
            shiftright(f"run_{n // 3}", n % 3 * NARROW).bitwiseAND(
                _replicate_across_lanes(2**NARROW - 1, WIDE)
            )
        )

    def extract_majority_bits(n: int) -> Column:
        top_bits = shiftright(
            col(f"line_{n}") + col("head_start"), WIDE - 1 - n % sums_per_block
        )
        return top_bits.bitwiseAND(
            _replicate_across_lanes(1 << n % sums_per_block, WIDE)
        )

    distinct_lines = lines.groupBy("node").agg(
        count("*").alias("copies"), first("line").alias("line")
    )
    tokenised = distinct_lines.withColumn("words", array_distinct(_words("line")))
    tokens = when(size(words) <= MAX_SIMHASH_WORDS, words).otherwise(
        array(col("node").cast("string"))
    )
    tokens = tokenised.select(
        "node", "copies", posexplode(tokens).alias("place", "word")
    )
    hashes = {
        f"hash_{seed}": xxhash64("hash", lit(seed))
        for seed in range(-(-n_narrow // NARROW))
    }
    tokens = tokens.withColumn("hash", xxhash64("word")).withColumns(hashes)
    partial_votes = tokens.groupBy(
        "node", "copies", (col("place") / (2**NARROW - 1)).cast("int")
    )
    partial_votes = partial_votes.agg(
        count("*").alias("voters"),
        *[sum_narrow_lanes(n).alias(f"run_{n}") for n in range(n_narrow)],
    )
    # Adding this bias sets a lane's top bit if and only if its count is a majority.
    bias = (
        (MAX_SIMHASH_WORDS // 2 - shiftright(F.sum("voters"), 1))
        * _replicate_across_lanes(1, WIDE)
    ).alias("head_start")
    votes = partial_votes.groupBy("node", "copies").agg(
        bias, *[sum_wide_lanes(n).alias(f"line_{n}") for n in range(n_wide)]
    )
    # Keep the final projection separate and free of null checks, so it is small enough for the JVM to JIT-compile.
    votes = votes.fillna(0).withColumn(
        "head_start", prevent_pushdown(col("head_start"))
    )
    block_parts = (
        map(extract_majority_bits, range(start, start + sums_per_block))
        for start in range(0, n_wide, sums_per_block)
    )
    blocks = [reduce(lambda acc, x: acc.bitwiseOR(x), parts) for parts in block_parts]
    return votes.select("node", "copies", array(*blocks).alias("blocks"))


def _join_words(words: Column) -> Column:
    return concat_ws(" ", words, lit(""))


def _total(edits: Column) -> Column:
    return aggregate(edits, lit(0), lambda acc, x: acc + x)


def _chunked_distance_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance by summing it over aligned chunks of about ``STRETCH_CHARS``.

    The shorter text is split evenly, and the longer one where it contains the text following each split point, so an
    insertion is counted only once.
    """

    def sum_chunk_distances(texts: Column) -> Column:
        n_chunks = (
            floor(greatest(length(texts[0]), length(texts[1])) / STRETCH_CHARS) + 1
        )

        def even_boundary(text: Column, index: Column) -> Column:
            return (index * length(text) / n_chunks).cast("int") + 1

        def anchored_boundary(index: Column) -> Column:
            anchor = substring(texts[0], even_boundary(texts[0], index), ANCHOR_CHARS)
            anchor_pos = when(index % n_chunks > 0, position(anchor, texts[1]))
            return let(
                anchor_pos,
                lambda pos: when(pos > 0, pos).otherwise(
                    even_boundary(texts[1], index)
                ),
            )

        def chunk_distance(boundaries: Column, n: Column) -> Column:
            chunk = substring(
                texts[0],
                even_boundary(texts[0], n),
                even_boundary(texts[0], n + 1) - even_boundary(texts[0], n),
            )
            return levenshtein(
                chunk,
                substring(texts[1], boundaries[n], boundaries[n + 1] - boundaries[n]),
            )

        sorted_boundaries = sort_array(
            transform(sequence(lit(0), n_chunks), anchored_boundary)
        )
        return let(
            sorted_boundaries,
            lambda boundaries: _total(
                transform(
                    sequence(lit(0), n_chunks - 1), partial(chunk_distance, boundaries)
                )
            ),
        )

    return let(
        array_sort(array(one, other), lambda a, b: length(a) - length(b)),
        sum_chunk_distances,
    )


def _bounded_edit_distance(one: Column, other: Column, threshold: Column) -> Column:
    """Return the edit distance, or -1 as soon as it is known to exceed ``threshold``."""
    return call_function("levenshtein", one, other, threshold)


def _has_shared_phrases(one: Column, other: Column) -> Column:
    """Check whether ``other`` contains at least two phrases sampled evenly from ``one``. Unrelated texts rarely do."""
    starts = ((octet_length(one) * (n / PROBES)).cast("int") + 1 for n in range(PROBES))
    phrases = (substring(one.cast("binary"), start, PHRASE_CHARS) for start in starts)
    return (
        sum(contains(other.cast("binary"), phrase).cast("int") for phrase in phrases)
        >= 2
    )


def _anchored_distance_bound(one: Column, other: Column, allowed: Column) -> Column:
    """Return an upper bound on the edit distance, summed between shared phrases, or null if it exceeds ``allowed``."""

    def make_state(one_pos: Column, other_pos: Column, edits: Column) -> Column:
        return struct(
            one_pos.alias("ours"), other_pos.alias("theirs"), edits.alias("edits")
        )

    def advance(state: Column, one_pos: Column, other_pos: Column) -> Column:
        segments = substring(one, state.ours, one_pos - state.ours), substring(
            other, state.theirs, other_pos - state.theirs
        )

        def accumulate_edits(pair: Column) -> Column:
            distance = when(pair[0] == pair[1], 0).otherwise(
                _bounded_edit_distance(pair[0], pair[1], allowed - state.edits)
            )
            return let(distance, lambda edits: when(edits >= 0, state.edits + edits))

        return make_state(one_pos, other_pos, let(array(*segments), accumulate_edits))

    def advance_to_phrase(state: Column, one_pos: Column) -> Column:
        def advance_if_within_budget(other_pos: Column) -> Column:
            shift = F.abs((other_pos - state.theirs) - (one_pos - state.ours))
            return when(
                (other_pos > 0) & (shift <= allowed - state.edits),
                advance(state, one_pos, other_pos),
            ).otherwise(state)

        return let(
            position(substring(one, one_pos, PHRASE_CHARS), other, state.theirs + 1),
            advance_if_within_budget,
        )

    def finish(state: Column) -> Column:
        return advance(state, length(one) + 1, length(other) + 1).edits

    starts = sequence(
        lit(1), greatest(length(one) - PHRASE_CHARS, lit(1)), lit(PHRASE_SPACING)
    )
    return aggregate(
        array_remove(starts, 1),
        make_state(lit(1), lit(1), lit(0)),
        advance_to_phrase,
        finish,
    )


def prefix_or_suffix_exceeds_edits(
    one: Column, other: Column, allowed: Column
) -> Column:
    """Check whether the prefixes or the suffixes of two texts alone need more than ``allowed`` edits.

    Trimming the same number of characters from both never increases their distance (Ukkonen, 1985). Unrelated text
    needs about three edits per four characters, so comparing 1.5 times ``allowed`` characters is usually enough.
    """
    trim_chars = greatest(length(one), length(other)) - (allowed * 1.5).cast("int") - 4

    def exceeds_allowed(take_affix: Callable[[Column, Column], Column]) -> Column:
        return (
            levenshtein(
                *[take_affix(text, length(text) - trim_chars) for text in (one, other)]
            )
            > allowed
        )

    return (trim_chars > 0) & (exceeds_allowed(left) | exceeds_allowed(right))


def is_edit_similar(one: Column, other: Column, percent: int) -> Column:
    """Check whether two texts have an edit similarity of at least ``percent``, relative to the longer one.

    Spark's edit distance takes quadratic time, so it is skipped if the distance between shared phrases is low enough,
    or if the prefix or suffix alone needs too many edits. Very long texts are instead compared word by word, and then,
    with their common prefix and suffix removed, in word chunks and character chunks. All these shortcuts are true
    bounds, so the result is exact at any length.
    """
    max_length = greatest(length(one), length(other)).cast("bigint")
    allowed = floor(max_length * (100 - percent) / 100).cast("int")

    def check_exact_distance(*texts: Column) -> Column:
        return when(prefix_or_suffix_exceeds_edits(*texts, allowed), False).otherwise(
            _bounded_edit_distance(*texts, allowed) >= 0
        )

    def strip_prefix_and_reverse(pair: Column) -> Column:
        first_mismatch = array_position(
            zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b)), False
        ).cast("int")
        return let(
            first_mismatch,
            lambda pos: transform(
                pair, lambda words: reverse(F.slice(words, pos, size(words)))
            ),
        )

    def check_long_texts(pair: Column) -> Column:
        def get_chunk(words: Column, index: Column) -> Column:
            start, end = (
                ((index + step) * size(words) / n_chunks).cast("int") for step in (0, 1)
            )
            return _join_words(F.slice(words, start + 1, end - start))

        n_chunks = floor(size(pair[0]) / WORDS_PER_CHUNK) + 1
        indices = sequence(lit(0), n_chunks - 1)
        word_chunk_bounds = transform(
            indices,
            lambda index: _chunked_distance_bound(
                get_chunk(pair[0], index), get_chunk(pair[1], index)
            ),
        )

        def check_distance(text_pair: Column) -> Column:
            texts = text_pair[0], text_pair[1]
            within_char_chunk_bound = (length(texts[0]) > STRETCH_CHARS) & (
                _chunked_distance_bound(*texts) <= allowed
            )
            return when(
                (_total(word_chunk_bounds) <= allowed) | within_char_chunk_bound, True
            ).otherwise(check_exact_distance(*texts))

        return let(transform(pair, _join_words), check_distance)

    def substitution_cost(a: Column, b: Column) -> Column:
        return when(a == b, 0).otherwise(greatest(length(a), length(b)) + 1)

    word_arrays = split(one, " "), split(other, " ")
    within_word_bound = (
        _total(array_remove(zip_with(*word_arrays, substitution_cost), 0)) <= allowed
    )
    trimmed = let(
        let(array(*word_arrays), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    within_phrase_bound = (
        let(allowed, partial(_anchored_distance_bound, one, other)) <= allowed
    )
    return (
        when(F.abs(length(one) - length(other)) > allowed, False)
        .when(one == other, True)
        .when(
            max_length > ORDINARY_CHARS,
            when(within_word_bound, True).otherwise(let(trimmed, check_long_texts)),
        )
        .when(_has_shared_phrases(one, other) & within_phrase_bound, True)
        .otherwise(check_exact_distance(one, other))
    )


def _cluster_lines(
    lines: DataFrame, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Return the ``component`` of every ``node`` that occurs more than once or is linked to another.

    MinHash signatures and SimHashes together are about as large as the corpus, so they are deleted before any pair is
    compared.
    """
    lsh = NgramLSH(similarity.percent, similarity.recall, similarity.band_rows)
    normalised = concat_ws(" ", _words("line"))
    texts = lines.dropDuplicates(["node"]).select("node", normalised.alias("text"))
    signatures = scratch.stage(lsh.signatures(texts), FINGERPRINT_SPARK_CONF)
    # The LSH band search has the largest shuffles, so run it before the SimHashes take up disk space.
    band_members = lsh.members(signatures, scratch.stage)
    simhashes = scratch.stage(
        compute_simhashes(lines, similarity), FINGERPRINT_SPARK_CONF
    )
    exact_duplicates = stage(simhashes.filter(col("copies") > 1).select("node"))
    block_names = [f"block_{n}" for n in range(similarity.blocks)]

    def enrich_nodes(nodes: DataFrame) -> DataFrame:
        enriched = (
            bloom_prefilter(lines, nodes, "node")
            .dropDuplicates(["node"])
            .join(nodes, "node")
        )
        enriched = enriched.join(
            bloom_prefilter(simhashes, nodes, "node"), "node"
        ).join(bloom_prefilter(signatures, nodes, "node"), "node")
        sketch = struct(
            "sketch.*",
            *[col("blocks")[n].alias(name) for n, name in enumerate(block_names)],
        )
        return enriched.select(
            "node", sketch.alias("sketch"), normalised.alias("content")
        )

    def may_link(one: Column, other: Column) -> Column:
        hamming_distance = sum(
            bit_count(one[name].bitwiseXOR(other[name])) for name in block_names
        )
        simhashes_match = (
            hamming_distance
            <= similarity.max_differing * similarity.blocks * similarity.block_bits
        )
        return simhashes_match | lsh.may_be_alike(one, other)

    blocks = simhashes.select("node", posexplode("blocks").alias("place", "block"))
    members = blocks.select(xxhash64("place", "block").alias("bucket"), "node").union(
        band_members
    )
    is_link = partial(is_edit_similar, percent=similarity.percent)
    components = cluster_bucket_members(
        members, enrich_nodes, may_link, is_link, release=scratch.clear
    )
    linked_nodes = components.select(explode(array("node", "component")))
    numeric_lines = lines.filter(
        ~col("line").rlike(LETTER_PATTERN) & col("line").rlike(r"\p{N}")
    )
    exact_duplicates = exact_duplicates.union(
        numeric_lines.groupBy("node").count().filter(col("count") > 1).select("node")
    )
    return stage(
        with_components(exact_duplicates.union(linked_nodes).distinct(), components)
    )


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each line to drop: its document key, zero-based index (``place``) and retained occurrence (``keeper``)."""
    lines = select_with_doc_key(docs, "text").select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("place", "line")
    )
    lines = lines.withColumn("node", prevent_pushdown(xxhash64("line")))
    with Scratch(docs.sparkSession) as scratch:
        components = _cluster_lines(lines.select("node", "line"), similarity, scratch)
    clustered_lines = stage(
        bloom_prefilter(lines.drop("line"), components, "node")
        .join(components, "node")
        .drop("node")
    )
    first_occurrences = clustered_lines.groupBy("component").agg(
        F.min(doc_sort_key("place")).alias("keeper")
    )
    duplicates = lookup_join(
        clustered_lines, first_occurrences, ["component"], "inner"
    ).filter(col("keeper") != doc_sort_key("place"))
    return duplicates.select(
        *DOC_KEY_COLUMNS, "place", col("keeper").dropFields("unnamed").alias("keeper")
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, returning each row's ``doc_id``, ``n_removed``, ``removed`` indices and remaining ``text``.

    Each cluster keeps the occurrence with the smallest id, then line index. A line with digits but no letters
    matches only exact duplicates, and a line with neither is always kept.
    Null text is returned as an empty string. Rows with the same id and text are one document and get the same result.
    Identical lines are detected by a 64-bit hash. A line with over two million distinct words would overflow the
    SimHash counters, so it is matched by its n-grams only.
    """

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return concat_ws("\n", transform(kept_indices, lambda index: get(lines, index)))

    removed_by_doc = (
        find_duplicate_lines(docs, similarity)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("place")).alias("removed"))
    )
    rows = join_on_doc_key(
        select_with_doc_key(docs, coalesce("text", lit("")).alias("text")),
        stage(removed_by_doc),
    )
    removed = coalesce("removed", array()).alias("removed")
    text = when(isnull("removed"), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    return rows.select(
        "doc_id",
        size(removed).cast("bigint").alias("n_removed"),
        removed,
        text.alias("text"),
    )
