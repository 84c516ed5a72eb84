"""MinHash LSH over character n-grams, to find candidate texts within a small edit distance of each other.

An edit changes only the n-grams it overlaps, so the edit rate gives the expected n-gram overlap of two texts at any
length, which in turn gives the number of bands needed for them to share a bucket. No Python UDFs are used.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    encode,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyworks.functions.evaluation import prevent_pushdown
from tallyworks.llm.staging import StageFn, stage

NGRAM_CHARS = 5
# Assumed mean length of a run of consecutive edits, roughly one word.
EDIT_RUN_CHARS = 5
SKETCH_BITS = 4
SKETCH_VALUES_PER_LONG = 64 // SKETCH_BITS
LOW_BITS_MASK = sum(1 << offset for offset in range(0, 64, SKETCH_BITS))
# Number of adjacent marks (bin boundaries on the hash ring) whose minima are aggregated together. Must be a power of 2.
ARC_MARKS = 16
BANDS_PER_PASS = 5
# The JVM does not JIT-compile methods over 8,000 bytes, so skip whole-stage codegen for joins that would exceed that.
BAND_PASS_SPARK_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _bitwise_or_all(columns: Iterable[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), columns)


@dataclass(frozen=True)
class NgramLSH:
    """MinHash LSH with enough bands of ``rows`` minima to find ``recall`` of the pairs at ``percent`` similarity.

    A text with fewer n-grams than there are minima repeats some of them, which slightly lowers its recall.
    """

    percent: int
    recall: float
    rows: int

    @property
    def overlap(self) -> float:
        """The expected n-gram Jaccard similarity of a pair exactly at the threshold."""
        unedited_fraction = self.percent / 100
        intact_fraction = unedited_fraction * math.exp(
            -(NGRAM_CHARS - 1)
            * (1 - unedited_fraction)
            / (unedited_fraction * EDIT_RUN_CHARS)
        )
        return intact_fraction / (2 - intact_fraction)

    @property
    def count(self) -> int:
        collision_prob = self.overlap**self.rows
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    @property
    def minima(self) -> int:
        return self.count * self.rows

    @property
    def _planes(self) -> list[list[str]]:
        """The names of the sketch's bit-plane fields: one list per 64 minima, with one name per bit position."""
        return [
            [f"plane_{start}_{bit}" for bit in range(SKETCH_BITS)]
            for start in range(0, self.minima, 64)
        ]

    def _arcs(self, texts: DataFrame) -> DataFrame:
        """Return, per text and non-empty ring ``arc``, the ``least`` hash after each mark from ``start`` up to ``end``.

        N-grams are exploded into rows so that Spark generates code for the loop over them. They are aggregated within
        their text's partition.
        """
        # Marks are even and hashes are odd, so a hash never equals a mark.
        next_marks = lit(
            [(2**64 * n // self.minima - 2**63) & -2 for n in range(1, self.minima)]
            + [2**63 - 1]
        )
        # Fixed-width code units let an n-gram be extracted without scanning from the start of the text.
        code_units = encode(concat(lit(" "), "text", lit(" ")), "UTF-16BE")
        starts = sequence(
            lit(1), greatest(length("units") - 2 * NGRAM_CHARS + 1, lit(1)), lit(2)
        )
        texts = texts.select(
            "node", prevent_pushdown(col("text")).alias("text")
        ).filter(col("text") != "")
        ngrams = texts.select(
            "node",
            prevent_pushdown(length("text")).alias("length"),
            code_units.alias("units"),
        )
        ngrams = ngrams.withColumn("at", explode(starts))
        ngrams = ngrams.withColumn(
            "hash",
            xxhash64(substring("units", col("at"), 2 * NGRAM_CHARS)).bitwiseOR(1),
        )
        # The upper 32 bits of a hash give the index of the preceding mark, possibly one too low.
        approx_mark = shiftright(
            (shiftright("hash", 32) + 2**31) * self.minima, 32
        ).cast("int")
        ngrams = ngrams.withColumn(
            "mark", approx_mark + (col("hash") > next_marks[approx_mark]).cast("int")
        )
        offset_in_arc = col("mark").bitwiseAND(ARC_MARKS - 1)
        min_hashes = array(
            *[F.min(when(offset_in_arc >= n, col("hash"))) for n in range(ARC_MARKS)]
        )
        arcs = ngrams.groupBy(
            "node", "length", col("mark").bitwiseAND(-ARC_MARKS).alias("start")
        )
        arcs = arcs.agg((F.max("mark") + 1).alias("end"), min_hashes.alias("least"))
        arc = struct(
            "start",
            "end",
            F.slice("least", 1, col("end") - col("start")).alias("least"),
        )
        return arcs.select("node", "length", arc.alias("arc"))

    def signatures(self, texts: DataFrame) -> DataFrame:
        """Return each ``node``'s hashed ``bands`` and a ``sketch`` of its length and minima, given one ``text`` each.

        The n-grams are hashed once, onto a ring with evenly spaced marks. Each minimum is the first hash after a mark.
        """
        arcs, min_hashes = col("arcs"), col("least")

        def backfill_gap(arc: Column, index: Column) -> Column:
            gap = arc["start"] - coalesce(get(arcs, index - 1)["end"], lit(0))
            return when(
                gap > 0, concat(array_repeat(arc["least"][0], gap), arc["least"])
            ).otherwise(arc["least"])

        def append_bits(acc: Column, value: Column) -> Column:
            return shiftleft(acc, SKETCH_BITS).bitwiseOR(
                shiftright(value, 1).bitwiseAND(2**SKETCH_BITS - 1)
            )

        def pack_minima(start: Column) -> Column:
            return aggregate(
                F.slice(min_hashes, start, SKETCH_VALUES_PER_LONG),
                lit(0).cast("bigint"),
                append_bits,
            )

        def extract_bit_plane(group: int, bit: int) -> Column:
            word_indices = range(-(-self.minima // SKETCH_VALUES_PER_LONG))[
                group * SKETCH_BITS : (group + 1) * SKETCH_BITS
            ]
            masked_words = (
                shiftright(col("bits")[index], bit).bitwiseAND(LOW_BITS_MASK)
                for index in word_indices
            )
            return _bitwise_or_all(
                shiftleft(word, shift) for shift, word in enumerate(masked_words)
            )

        texts = (
            self._arcs(texts)
            .groupBy("node", "length")
            .agg(sort_array(collect_list("arc")).alias("arcs"))
        )
        wraparound = array_repeat(
            arcs[0]["least"][0], self.minima - element_at(arcs, -1)["end"]
        )
        texts = texts.withColumn(
            "least", concat(flatten(transform(arcs, backfill_gap)), wraparound)
        )
        row_offsets = range(0, self.minima, self.count)
        bands = transform(
            lit(list(range(self.count))),
            lambda n: F.hash(n, *[min_hashes[n + offset] for offset in row_offsets]),
        )
        packed_bits = transform(
            lit(list(range(1, self.minima + 1, SKETCH_VALUES_PER_LONG))), pack_minima
        )
        texts = texts.select(
            "node", "length", bands.alias("bands"), packed_bits.alias("bits")
        )
        planes = [
            extract_bit_plane(n, bit).alias(name)
            for n, names in enumerate(self._planes)
            for bit, name in enumerate(names)
        ]
        sketch = struct(col("length").cast("bigint").alias("length"), *planes)
        return texts.select("node", "bands", sketch.alias("sketch"))

    def may_be_alike(self, left: Column, right: Column) -> Column:
        """Check whether two sketches could belong to similar texts.

        Their lengths must be compatible, and their mismatch count at most five standard deviations above the mean for
        a pair at the threshold.
        """
        mismatches = (
            bit_count(_bitwise_or_all(left[n].bitwiseXOR(right[n]) for n in names))
            for names in self._planes
        )
        mismatch_prob = (1 - self.overlap) * (1 - 2**-SKETCH_BITS)
        max_mismatches = int(
            self.minima * mismatch_prob
            + 5 * math.sqrt(self.minima * mismatch_prob * (1 - mismatch_prob))
        )
        lengths = left["length"], right["length"]
        return (sum(mismatches) <= max_mismatches) & (
            100 * least(*lengths) >= self.percent * greatest(*lengths)
        )

    def members(self, signatures: DataFrame, stage_fn: StageFn = stage) -> DataFrame:
        """Return each (``bucket``, ``node``) whose bucket contains another node with a similar sketch.

        Common n-grams cause many false positives, which this filters out before any text is fetched. The semi join
        stops at the first match. Bands are processed in passes, so only one pass's shuffle is on disk at a time.
        """
        # The join reads a sketch for every pair, which is cheapest from flat, non-nullable columns.
        flattened = signatures.select("node", "bands", "sketch.*").fillna(0)
        sketch_fields = flattened.drop("node", "bands").columns
        sketches_match = self.may_be_alike(
            *[
                struct(*[f"{side}.{name}" for name in sketch_fields])
                for side in ("ours", "theirs")
            ]
        )

        def run_pass(first_band: int) -> DataFrame:
            banded = flattened.withColumn(
                "band", explode(F.slice("bands", first_band + 1, BANDS_PER_PASS))
            ).drop("bands")
            left = banded.alias("ours")
            right = banded.alias("theirs")
            shares_band = (col("ours.band") == col("theirs.band")) & (
                col("ours.node") != col("theirs.node")
            )
            candidates = left.join(right, shares_band & sketches_match, "left_semi")
            return stage_fn(
                candidates.select(xxhash64("band").alias("bucket"), "node"),
                BAND_PASS_SPARK_CONF,
            )

        return reduce(
            lambda acc, df: acc.union(df),
            map(run_pass, range(0, self.count, BANDS_PER_PASS)),
        )
