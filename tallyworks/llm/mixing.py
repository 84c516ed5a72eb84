"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

The mix is a sequence of blocks, split into shards. Each block is assigned to the source with the highest quotient
target / (2 x blocks so far + 1), so every shard gets integer quotas and every prefix of the shard sequence is as
close to the targets as whole blocks allow. A source fills its blocks from its documents in a seeded shuffle order,
and starts another pass when they are exhausted.

Texts are scanned once to compute word counts. Only one row per source is collected to the driver.
"""

import heapq
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    shiftright,
    to_json,
    xxhash64,
)

from tallyworks.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    join_on_doc_key,
    select_with_doc_key,
    pack_keyed_rows,
    sanitize_text,
)
from tallyworks.llm.staging import configure_python_execution, stage

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

LANE_ROWS = 50_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_passes`` over any source.

    Exceeding ``max_sources`` raises an error, because the list of sources is collected and broadcast.
    """

    volume: float = 1.0
    max_passes: int = 2
    block_words: int = 32
    shard_blocks: int = 2**19
    seed: int = 0
    max_sources: int = 100_000


def compute_capped_targets(
    sizes: list[int], weights: list[float], volume: float, max_passes: int
) -> list[float]:
    """Allocate the volume by weight, redistributing any excess over a source's cap to the others by weight."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    targets = [0.0] * len(sizes)
    shares = {idx: Fraction(weight) for idx, weight in enumerate(weights) if weight}
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(shares.values())
    for idx in sorted(shares, key=lambda idx: sizes[idx] / shares[idx]):
        target = min(
            remaining_words * shares[idx] / remaining_weight, max_passes * sizes[idx]
        )
        targets[idx], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - shares[idx],
        )
    return targets


def apportion_sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Return the seats per party, awarding each seat to the highest quotient. Ties go to the earlier party.

    All quotients above a safe divisor are awarded in one step, so runtime does not depend on the number of seats.
    """
    exact_votes = [Fraction(vote) for vote in votes]
    if not (total_votes := sum(exact_votes)):
        return [0] * len(votes)
    allocation = [
        int(vote * max(seats - len(votes), 0) / total_votes + Fraction(1, 2))
        for vote in exact_votes
    ]
    heap = [
        (-vote / (2 * allocation[party] + 1), party)
        for party, vote in enumerate(exact_votes)
    ]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocation)):
        party = heap[0][1]
        allocation[party] += 1
        heapq.heapreplace(
            heap, (-exact_votes[party] / (2 * allocation[party] + 1), party)
        )
    return allocation


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _with_shuffled_offsets(
    sizes_df: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Add ``offset``, the number of words from the same source that precede a document in the seeded order.

    Documents are bucketed (``lane``) by the leading bits of their seeded hash. Prefix sums are computed within and
    then across buckets, so no task holds an entire source. The bucket count does not affect the result.
    """
    bucket_bits = max(8, (max_source_rows // LANE_ROWS).bit_length())
    word_count = col("size") * col("copies")
    hashed_df = sizes_df.withColumn("draw", xxhash64(lit(seed), *DOC_KEY_COLUMNS))
    hashed_df = hashed_df.withColumn("lane", shiftright("draw", 64 - bucket_bits))
    buckets_df = hashed_df.groupBy("source", "lane").agg(
        F.sum(word_count).alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("lane")
    ) - col("words")
    local_offset = (
        F.sum(word_count).over(
            Window.partitionBy("source", "lane").orderBy("draw", *DOC_KEY_COLUMNS)
        )
        - word_count
    )
    buckets_df = buckets_df.select("source", "lane", bucket_offset.alias("before"))
    joined_df = join_on_doc_key(
        hashed_df.withColumn("within", local_offset),
        buckets_df,
        "inner",
        on=("source", "lane"),
    )
    return joined_df.select(
        *sizes_df.columns, (col("before") + col("within")).alias("offset")
    )


def _safe_int_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, greatest(lit(divisor), lit(1)))


class SourceMix:
    """A weighted sampling plan for ``docs``, which must also have a ``source`` column.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the list of sources sorted
    by code point. A null source is treated as a separate source and sorts last. Sources without a weight are
    excluded. Texts without words have size 0 and are never sampled. Duplicate rows are treated as separate documents
    and are adjacent in the shuffle order. The plan is deterministic for the same rows and seed.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ) -> None:
        self._docs = docs
        self._settings = settings
        self._spark = docs.sparkSession
        keyed_df = select_with_doc_key(
            docs,
            _source(),
            regexp_count(sanitize_text(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
        sizes_df = stage(
            keyed_df.groupBy(*keyed_df.columns).agg(count("*").alias("copies"))
        )
        word_count = col("size") * col("copies")
        totals = sizes_df.groupBy("source").agg(
            F.sum(word_count).alias("size"), count("*").alias("rows")
        )
        totals = (
            totals.orderBy(asc_nulls_last("source"))
            .limit(settings.max_sources + 1)
            .collect()
        )
        if len(totals) > settings.max_sources:
            raise ValueError(
                f"more than {settings.max_sources} sources; group them or raise max_sources"
            )
        self._names = [row.source for row in totals]
        self._sizes = [row.size for row in totals]
        weights = weights(self._names) if callable(weights) else weights
        weights = [weights.get(name, 0) for name in self._names]
        self._targets = compute_capped_targets(
            self._sizes, weights, settings.volume, settings.max_passes
        )
        self._blocks = round(sum(self._targets) / settings.block_words)
        self._lined_up = stage(
            _with_shuffled_offsets(
                sizes_df, max((row.rows for row in totals), default=0), settings.seed
            )
        )

    def sources(self) -> DataFrame:
        """Return each source's ``source_size``, ``target``, allocated ``blocks`` and ``granted`` word count.

        A source's last block is partial if its final pass ends inside that block.
        """
        sizes = np.array(self._sizes, np.int64)
        blocks = np.array(apportion_sainte_lague(self._targets, self._blocks), np.int64)
        granted = np.minimum(
            blocks * self._settings.block_words, sizes * self._settings.max_passes
        )
        columns = {
            "source_size": sizes,
            "target": np.array(self._targets),
            "blocks": blocks,
            "granted": granted,
        }
        return self._spark.createDataFrame(
            pa.table({"source": pa.array(self._names, pa.string()), **columns})
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` and the source-relative ``first_block`` per ``shard`` and ``source``."""
        configure_python_execution(self._spark)
        names = self._names
        targets = self._targets
        total_blocks = self._blocks
        shard_blocks = self._settings.shard_blocks

        def apportion_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                starts, ends = (
                    np.array(
                        apportion_sainte_lague(
                            targets, min(n * shard_blocks, total_blocks)
                        )
                    )
                    for n in (shard, shard + 1)
                )
                columns = {
                    "shard": [shard] * len(names),
                    "source": pa.array(names, pa.string()),
                }
                quotas = pa.record_batch(
                    {**columns, "first_block": starts, "blocks": ends - starts}
                )
                yield quotas.filter(ends > starts)

        shards_df = self._spark.range(-(-total_blocks // shard_blocks))
        return shards_df.mapInArrow(
            apportion_shards,
            "shard bigint, source string, first_block bigint, blocks bigint",
        )

    def report(self) -> DataFrame:
        """Return each row's key, ``source``, ``size``, ``source_size``, ``target`` and number of words ``taken``.

        ``taken`` is the sum of the row's ``pieces`` over all shards, so it includes repeated passes.
        """
        row_key = (*DOC_KEY_COLUMNS, "source", "copy")
        taken_df = stage(
            self.pieces().groupBy(*row_key).agg(F.sum("n_words").alias("taken"))
        )
        taken = coalesce("taken", lit(0)).alias("taken")
        return join_on_doc_key(self._placed(), taken_df, on=row_key).select(
            *DOC_KEY_COLUMNS, "source", "size", "source_size", "target", taken
        )

    def pieces(self) -> DataFrame:
        """Return the word range (``first_word``, ``n_words``) per ``shard``, document, ``copy`` and ``pass``.

        Documents are matched to quotas with a binned range join on word offsets. Each bin (``stretch``) is about
        one shard's quota long, which spreads a large source over as many tasks as there are shards.
        """
        block_words = self._settings.block_words
        granted = col("granted")
        bin_size = _safe_int_divide(
            granted, -(-self._blocks // self._settings.shard_blocks)
        )

        def explode_bins(
            rows: DataFrame,
            start: Column,
            length: Column,
            prefix: str,
            *columns: Column | str,
        ) -> DataFrame:
            end = least(start + length, granted)
            bin_id = explode(
                sequence(
                    _safe_int_divide(start, bin_size),
                    _safe_int_divide(end - 1, bin_size),
                )
            ).alias("stretch")
            bounds = start.alias(f"{prefix}_start"), end.alias(f"{prefix}_end")
            return rows.filter(start < end).select("source", bin_id, *bounds, *columns)

        passes_df = self._placed().withColumn(
            "pass", explode(lit(list(range(self._settings.max_passes))))
        )
        start = col("pass") * col("source_size") + col("offset")
        doc_ranges_df = explode_bins(
            passes_df,
            start,
            col("size"),
            "use",
            *DOC_KEY_COLUMNS,
            "copy",
            "pass",
            granted,
        )
        quotas_df = self._with_source(self.quotas())
        quotas_df = explode_bins(
            quotas_df,
            col("first_block") * block_words,
            col("blocks") * block_words,
            "quota",
            "shard",
        )
        overlap_start = greatest("use_start", "quota_start")
        overlap_end = least("use_end", "quota_end")
        overlaps_df = join_on_doc_key(
            doc_ranges_df, quotas_df, "inner", on=("source", "stretch")
        )
        overlaps_df = overlaps_df.filter(
            (overlap_start < overlap_end)
            & (_safe_int_divide(overlap_start, bin_size) == col("stretch"))
        )
        word_range = (overlap_start - col("use_start")).alias("first_word"), (
            overlap_end - overlap_start
        ).alias("n_words")
        return overlaps_df.select(
            "shard", "source", *DOC_KEY_COLUMNS, "copy", "pass", *word_range
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as the mix samples it.

        Texts are never truncated: the document in which a source's last block ends is included if at least half of
        it is sampled.
        """
        uses = _safe_int_divide(2 * col("taken") + col("size"), 2 * col("size"))
        counts_df = (
            self.report()
            .groupBy(*DOC_KEY_COLUMNS, "source")
            .agg(F.sum(uses).alias("uses"), count("*").alias("copies"))
        )
        counts_df = stage(counts_df.filter(col("uses") > 0))
        uses, copies = col("uses"), col("copies")
        packed_df = pack_keyed_rows(self._docs, _source())
        join_keys = (*DOC_KEY_COLUMNS, "source")
        sampled_df = join_on_doc_key(
            packed_df, counts_df.filter(uses >= copies), "inner", on=join_keys
        )
        sampled_df = sampled_df.select(
            "row", _safe_int_divide(uses, copies).alias("times")
        )
        # If a source's last block ends within a group of duplicate rows, assign the remainder to one of them.
        if not (uneven_df := counts_df.filter(uses % copies > 0)).isEmpty():
            remainders = join_on_doc_key(
                packed_df, uneven_df, "inner", on=join_keys
            ).groupBy(*join_keys, (uses % copies).alias("times"))
            sampled_df = sampled_df.union(
                remainders.agg(min_by("row", to_json("row")).alias("row")).select(
                    "row", "times"
                )
            )
        return sampled_df.select("row", explode(sequence(lit(1), "times"))).select(
            "row.*"
        )

    def _with_source(self, rows: DataFrame) -> DataFrame:
        sources_df = broadcast(
            self.sources().drop("blocks").withColumnRenamed("source", "name")
        )
        return rows.join(sources_df, col("source").eqNullSafe(col("name")))

    def _placed(self) -> DataFrame:
        exploded_df = self._lined_up.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        return self._with_source(
            exploded_df.withColumn("offset", col("offset") + col("copy") * col("size"))
        )
