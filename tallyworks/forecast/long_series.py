"""Distributed version of the ``boosting`` learner for series that are too long for one task.

All series are trained together, with one job per tree level. Executors aggregate residuals into a histogram per node
and feature value, one task per node finds the best split, and only the splits are collected to the driver. All sums
are exact, so the models are bit-for-bit identical to those fitted in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from tallyworks.forecast import boosting
from tallyworks.forecast.boosting import BoostingParams, Ensembles
from tallyworks.session import register_pickle_by_value
from tallyworks.workspace import checkpoint

# Between residual checkpoints, each job reapplies the trees built since the last checkpoint.
_TREES_PER_CHECKPOINT = 4
_BATCHES_PER_BLOCK = 20

_BLOCK_SCHEMA = "series binary, inputs binary, residual binary"
_HISTOGRAM_SUM_TYPES = {
    "rows": "bigint",
    "pull": "bigint",
    "residual": "double",
    "spread": "double",
}
_HISTOGRAM_SCHEMA = "node bigint, feature bigint, value double, " + ", ".join(
    map(" ".join, _HISTOGRAM_SUM_TYPES.items())
)
_SPLIT_SCHEMA = """
    node bigint, feature bigint, threshold double, rows bigint, residual double, spread double,
    left_rows bigint, left_residual double"""


def _pack_block(
    series: np.ndarray, inputs: np.ndarray, residual: np.ndarray
) -> pa.RecordBatch:
    """Pack many rows into one binary row to avoid per-row conversion in each of the hundreds of jobs."""
    columns = [[array.tobytes()] for array in (series, inputs, residual)]
    return pa.record_batch(columns, ["series", "inputs", "residual"])


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        series, inputs, residual = pa.Table.from_batches(block_batches).columns
        yield _pack_block(
            series.to_numpy(),
            inputs.combine_chunks().flatten().to_numpy(),
            residual.to_numpy(),
        )


@dataclass(frozen=True)
class _BoostingState:
    """Training state sent to executors: the trees since the last checkpoint, including the one being built."""

    recent: Ensembles
    scale: np.ndarray
    level: int

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series, inputs, residual in self._read(batches):
            tree_node = self.recent.part(slice(-1, None)).nodes(
                inputs, series, self.level
            )[:, 0]
            node_id = (series - 1) * 2**self.level + tree_node
            gradient = (residual * self.scale[series]).astype(np.int64)
            row_stats = dict(
                zip(
                    _HISTOGRAM_SUM_TYPES,
                    [np.ones_like(gradient), gradient, residual, np.abs(residual)],
                )
            )
            for feature, column in enumerate(inputs.T):
                codes, values = pd.factorize(column)
                bin_idx, bin_keys = pd.factorize(node_id * len(values) + codes)
                node_ids, codes = np.divmod(bin_keys, len(values))
                sums = {
                    name: np.bincount(bin_idx, stat).astype(stat.dtype)
                    for name, stat in row_stats.items()
                }
                keys = {
                    "node": node_ids,
                    "feature": np.full(len(bin_keys), feature),
                    "value": values[codes],
                }
                yield pa.record_batch(keys | sums)

    def residuals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_block(*arrays) for arrays in self._read(batches))

    def _read(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            series = np.frombuffer(block["series"], np.int64)
            inputs = np.frombuffer(block["inputs"]).reshape(len(series), -1)
            yield series, inputs, np.frombuffer(
                block["residual"]
            ) - self.recent.predict(inputs, series)


def _find_best_split(histogram: pa.Table) -> pa.Table:
    """Find a node's best split, given one row per distinct feature value. If no split is beneficial, all rows go left."""
    sorted_bins = histogram.sort_by([("feature", "ascending"), ("value", "ascending")])
    feature = sorted_bins["feature"].to_numpy()
    value = sorted_bins["value"].to_numpy()
    feature_boundaries = np.flatnonzero(np.diff(feature)) + 1
    left_sums = {
        name: np.concatenate(
            [
                *map(
                    np.cumsum,
                    np.split(sorted_bins[name].to_numpy(), feature_boundaries),
                )
            ]
        )
        for name in _HISTOGRAM_SUM_TYPES
    }
    node_size = left_sums["rows"][-1]
    gradient_sum = float(left_sums["pull"][-1])

    deviation = np.abs(
        left_sums["pull"]
        - boosting.compute_expected_left_sum(
            gradient_sum, node_size, left_sums["rows"]
        ).astype(np.int64)
    )
    gain = boosting.compute_split_gain(
        deviation * (left_sums["rows"] < node_size), node_size, left_sums["rows"]
    )
    best_idx = np.lexsort((feature, left_sums["rows"], -gain))[0]
    if boosting.gain_exceeds_penalty(gain[best_idx], gradient_sum, node_size):
        split = {
            "feature": feature[best_idx],
            "threshold": (value[best_idx] + value[best_idx + 1]) / 2,
        }
    else:
        split, best_idx = {"feature": 0, "threshold": np.inf}, -1
    node_stats = {name: left_sums[name][-1] for name in ("rows", "residual", "spread")}
    left_stats = {
        f"left_{name}": left_sums[name][best_idx] for name in ("rows", "residual")
    }
    return pa.Table.from_pylist(
        [{"node": sorted_bins["node"][0].as_py(), **split, **node_stats, **left_stats}]
    )


def _compute_splits(
    blocks_df: DataFrame, state: _BoostingState
) -> dict[str, np.ndarray]:
    histograms = blocks_df.mapInArrow(state.histograms, _HISTOGRAM_SCHEMA).groupBy(
        "node", "feature", "value"
    )
    histograms = histograms.agg(
        *[F.sum(name).alias(name) for name in _HISTOGRAM_SUM_TYPES]
    )
    splits = (
        histograms.groupBy("node")
        .applyInArrow(_find_best_split, _SPLIT_SCHEMA)
        .toArrow()
    )
    return {name: splits[name].to_numpy() for name in splits.column_names}


def fit(df: DataFrame, params: BoostingParams) -> Ensembles:
    """Fit one model per ``series``, numbered consecutively from 0, on its ``inputs`` array and integer ``target``."""
    register_pickle_by_value()
    target = col("target").cast("double")
    series_stats_df = df.groupBy("series").agg(
        count("*"), F.sum(target), F.sum(F.abs(target))
    )
    _, counts, target_sum, abs_target_sum = np.array(
        sorted(series_stats_df.collect())
    ).T
    quant_step = boosting.compute_quantization_step(abs_target_sum)
    model = Ensembles.untrained(
        boosting.quantize(target_sum / counts, quant_step), params
    )

    residual = (
        target - get(lit(model.base.tolist()), col("series").cast("int"))
    ).alias("residual")
    df = df.select(
        col("series").cast("bigint"), col("inputs").cast("array<double>"), residual
    )
    _, abs_residual_sum = np.array(
        sorted(df.groupBy("series").agg(F.sum(F.abs("residual"))).collect())
    ).T
    df = checkpoint(df.mapInArrow(_pack_batches, _BLOCK_SCHEMA))
    for tree in range(params.trees):
        recent_trees = model.part(slice(tree - tree % _TREES_PER_CHECKPOINT, tree + 1))
        scale = boosting.compute_gradient_scale(abs_residual_sum, counts)
        for level in range(params.depth):
            splits = _compute_splits(df, _BoostingState(recent_trees, scale, level))
            series_idx, node_offset = np.divmod(splits["node"], 2**level)
            model.feature[series_idx, tree, 2**level + node_offset] = splits["feature"]
            model.threshold[series_idx, tree, 2**level + node_offset] = splits[
                "threshold"
            ]

        left_stats = splits["left_residual"], splits["left_rows"]
        for side, leaf_stats in enumerate(
            [
                left_stats,
                (splits["residual"] - left_stats[0], splits["rows"] - left_stats[1]),
            ]
        ):
            model.leaf[series_idx, tree, 2 * node_offset + side] = (
                boosting.compute_leaf_values(
                    *leaf_stats, quant_step[series_idx], params
                )
            )
        abs_residual_sum = np.bincount(series_idx, splits["spread"])
        if (tree + 1) % _TREES_PER_CHECKPOINT == 0 and tree + 1 < params.trees:
            df = checkpoint(
                df.mapInArrow(
                    _BoostingState(recent_trees, scale, params.depth).residuals,
                    _BLOCK_SCHEMA,
                )
            )
    return model
