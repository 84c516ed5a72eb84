"""Lenient number parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, try_mod, when

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_WIDE_INTEGER_TYPE = "decimal(38,0)"


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer, accepting forms such as ``12.0``. Return null for fractional values or on overflow."""
    number = text.try_cast("decimal(38,18)")
    return coalesce(
        text.try_cast(integer_type),
        when(number % 1 == 0, number.try_cast(integer_type)),
    )


def parse_finite(text: Column) -> Column:
    """Parse a number in decimal notation as a double. Return null for NaN and infinities."""
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def widen_to_decimal(integer: Column) -> Column:
    """Cast an integer to a wide decimal so that products of sums stay exact beyond 64 bits."""
    return integer.cast(_WIDE_INTEGER_TYPE)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide two integers and round once, half away from zero.

    Only integer arithmetic is used, so a quotient near a tie cannot be rounded in the wrong direction.
    Return null if the denominator is 0 or the result overflows ``decimal(precision, scale)``.
    """
    divisor = F.abs(widen_to_decimal(denominator)) * 2
    dividend = F.abs(widen_to_decimal(numerator)) * (2 * 10**scale) + F.abs(
        widen_to_decimal(denominator)
    )
    magnitude = try_divide(dividend - try_mod(dividend, divisor), divisor * 10**scale)
    sign = when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return (magnitude * sign).try_cast(f"decimal({precision},{scale})")


def percent_of_ratio(percent: Column, numerator: Column, denominator: Column) -> Column:
    """Compute a percentage of a ratio of non-negative integers, with exact half-even rounding as in ``two_places``."""
    dividend = widen_to_decimal(numerator) * percent
    divisor = widen_to_decimal(denominator)
    remainder = dividend % divisor
    hundredths = widen_to_decimal((dividend - remainder) / divisor)
    rounds_up = 2 * remainder + hundredths % 2 > divisor
    return ((hundredths + rounds_up.cast("int")) / 100).try_cast("decimal(10,2)")


def two_places(number: Column) -> Column:
    """Round to ``decimal(10,2)``, halves to even; null if it does not fit."""
    return bround(number, 2).try_cast("decimal(10,2)")
