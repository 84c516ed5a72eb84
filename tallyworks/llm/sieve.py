"""Bloom filter for pruning the large side of a join before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

SIEVE_WORDS = 2**19


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str, keep_matches: bool = True
) -> DataFrame:
    """Drop most rows whose 64-bit hash ``key`` is not in ``keys_df``.

    There are no false negatives, but an exact join must follow to remove false positives. The Bloom filter is
    broadcast as a table of at most ``SIEVE_WORDS`` rows, regardless of the number of keys. The false positive rate
    is about 20% at ten million keys and effectively 100% at a hundred million.
    If ``keep_matches`` is false, return the rejected rows instead.
    """
    word_index = col(key).bitwiseAND(SIEVE_WORDS - 1)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (32, 40, 48)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(bloom_df), might_contain, "left_semi" if keep_matches else "left_anti"
    )
