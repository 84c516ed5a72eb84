"""Helpers to reduce shuffle size. A shuffle stores eight bytes per column and then compresses repeated data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftleft, shiftright, zeroifnull

from tallyworks.functions.evaluation import prevent_pushdown

_LOW_BITS_COLUMN = "_low_bits"
_BITS_PER_COLUMN = 16


def cluster_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Sort each partition so that rows with the same key are adjacent."""
    # The optimizer eliminates a sort that feeds directly into a join, but does not look past a generator.
    return df.sortWithinPartitions(key).withColumn(key, prevent_pushdown(col(key)))


def _get_bit_offsets(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    dtypes = dict(df.dtypes)
    return dict(
        zip(
            [name for name in columns if dtypes[name] in ("int", "bigint")],
            range(0, 64, _BITS_PER_COLUMN),
        )
    )


def pack_low_bits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack the low bits of the first four integer columns in ``columns`` into one leading column.

    Packing is lossless: the original columns keep their nulls and high bits, which compress well for small values.
    """
    offsets = _get_bit_offsets(df, columns)
    low_bits = [
        shiftleft(
            zeroifnull(name).cast("bigint").bitwiseAND(2**_BITS_PER_COLUMN - 1), offset
        )
        for name, offset in offsets.items()
    ]
    packed = reduce(lambda acc, bits: acc.bitwiseOR(bits), low_bits, lit(0))
    return df.select(packed.alias(_LOW_BITS_COLUMN), "*").withColumns(
        {name: shiftright(name, _BITS_PER_COLUMN) for name in offsets}
    )


def unpack_low_bits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_low_bits``, given the same ``columns``."""
    low_bits = {
        name: shiftright(_LOW_BITS_COLUMN, offset).bitwiseAND(2**_BITS_PER_COLUMN - 1)
        for name, offset in _get_bit_offsets(df, columns).items()
    }
    unpacked_cols = {
        name: shiftleft(name, _BITS_PER_COLUMN).bitwiseOR(bits.cast("int"))
        for name, bits in low_bits.items()
    }
    return df.withColumns(unpacked_cols).drop(_LOW_BITS_COLUMN)
