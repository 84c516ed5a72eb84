"""Mergeable sketches, with library-wide accuracy settings so that stored sketches stay compatible."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, percentile_approx, when, xxhash64

# 2^14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch."""
    # Values are hashed first because the sketch would ignore empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )


def approx_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Aggregate values into an array of approximate quantiles, or null if there are no values."""
    return percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)
