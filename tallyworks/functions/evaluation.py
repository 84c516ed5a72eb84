"""Helpers that avoid repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters.

    Predicate pushdown moves a filter below a projection by duplicating the projected expressions,
    regardless of cost. Filters on a generator's output are not pushed down, even if it yields one row.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
