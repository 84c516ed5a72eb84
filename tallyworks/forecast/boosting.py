"""Gradient-boosted regression trees for the many short series inside one Spark task.

A series has a few hundred rows at most, too few to justify its own Spark job or even to amortize
NumPy's call overhead, so each task trains a whole batch of series in one vectorized pass. The method is
squared-error boosting (Friedman, 2001) with exact greedy splits and L2-regularized leaves (Chen and
Guestrin, 2016). A series' model does not depend on the other series in its batch.

All sums are exact regardless of summation order: the split search uses integer gradients, and means
and leaf values are quantized to a small power-of-two step. This lets ``long_series`` build identical
trees from Spark aggregations.
"""

from dataclasses import dataclass

import numpy as np

# Added to the row count of every leaf, which shrinks the values of leaves with few rows.
L2_REGULARIZATION = 1.0

_PREDICTION_CELLS = 12_800
_COMPACT_DTYPE_ROW_LIMIT = 2**18


@dataclass(frozen=True)
class BoostingParams:
    """Model hyperparameters. The seed only affects learners that sample; this one is deterministic."""

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class Ensembles:
    """One tree ensemble per series. Arrays are indexed by series, tree and node; node n has children 2n and 2n + 1."""

    base: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def untrained(cls, base: np.ndarray, params: BoostingParams) -> "Ensembles":
        """Create models that predict ``base``, with arrays preallocated for all trees."""
        shape = (len(base), params.trees, 2**params.depth)
        return cls(base, np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape))

    def part(self, trees: slice) -> "Ensembles":
        """Return a view of the selected trees with a base prediction of zero."""
        arrays = (
            array[:, trees] for array in (self.feature, self.threshold, self.leaf)
        )
        return Ensembles(np.zeros_like(self.base), *arrays)

    def nodes(self, inputs: np.ndarray, series: np.ndarray, depth: int) -> np.ndarray:
        """Return the node that each row of ``inputs`` reaches at ``depth`` in each tree of its series."""
        _, n_trees, n_leaves = self.leaf.shape
        tree_offset = (series[:, None] * n_trees + np.arange(n_trees)) * n_leaves
        node = np.ones_like(tree_offset)
        flat_inputs = inputs.ravel()
        row_offset = np.arange(len(inputs))[:, None] * inputs.shape[1]
        for _ in range(depth):
            node_idx = tree_offset + node
            feature_values = flat_inputs.take(self.feature.take(node_idx) + row_offset)
            node += node
            node += feature_values > self.threshold.take(node_idx)
        return node

    def predict(self, inputs: np.ndarray, series: np.ndarray) -> np.ndarray:
        """Predict each row of ``inputs`` with the model at its ``series`` index."""
        _, n_trees, n_leaves = self.leaf.shape
        predictions = self.base[series]
        chunk_size = _PREDICTION_CELLS // (n_trees + 1) + 1
        for start in range(0, len(inputs), chunk_size):
            chunk = slice(start, start + chunk_size)
            tree_offset = (
                series[chunk, None] * n_trees + np.arange(n_trees)
            ) * n_leaves
            node = self.nodes(inputs[chunk], series[chunk], n_leaves.bit_length() - 1)
            predictions[chunk] += self.leaf.take(tree_offset + node - n_leaves).sum(
                axis=1
            )
        return predictions


def compute_quantization_step(abs_target_sum: np.ndarray) -> np.ndarray:
    """Return a power of two whose multiples sum exactly in a series whose absolute targets total ``abs_target_sum``."""
    return np.ldexp(1.0, np.frexp(abs_target_sum + 1)[1] - 50)


def quantize(values: np.ndarray, quant_step: np.ndarray) -> np.ndarray:
    """Round ``values`` to the nearest multiple of ``quant_step``."""
    return np.round(values / quant_step) * quant_step


def compute_gradient_scale(spread: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the scale factor that converts a series' residuals to integer gradients.

    ``spread`` is the sum of absolute residuals before the previous tree, and one tree at most doubles it. Gradient sums
    therefore fit in 32 bits for series of up to ``_COMPACT_DTYPE_ROW_LIMIT`` rows; longer series keep 11 bits per row.
    """
    return (
        np.maximum(rows, _COMPACT_DTYPE_ROW_LIMIT) * 2**11 / np.maximum(spread, 1e-12)
    )


def compute_expected_left_sum(
    gradient_sum: np.ndarray, size: np.ndarray, left_size: np.ndarray
) -> np.ndarray:
    """Return the left child's gradient sum at which a split with ``left_size`` rows on the left has zero gain."""
    return (
        gradient_sum / (size + 2 * L2_REGULARIZATION) * (left_size + L2_REGULARIZATION)
    )


def compute_split_gain(
    deviation: np.ndarray, size: np.ndarray, left_size: np.ndarray
) -> np.ndarray:
    """Return the split gain, which is quadratic in the left gradient sum's ``deviation`` from its expected value."""
    return np.square(deviation, dtype=float) / (
        (left_size + L2_REGULARIZATION) * (size - left_size + L2_REGULARIZATION)
    )


def gain_exceeds_penalty(
    gain: np.ndarray, gradient_sum: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return whether ``gain`` exceeds the regularization penalty of an additional leaf."""
    weight = size + 2 * L2_REGULARIZATION
    return gain * weight > gradient_sum * gradient_sum * (
        1 / (size + L2_REGULARIZATION) - 1 / weight
    )


def compute_leaf_values(
    residual_sums: np.ndarray,
    rows: np.ndarray,
    quant_step: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    """Compute each leaf's contribution to a prediction from its residual sum and row count."""
    return quantize(
        params.learning_rate * (residual_sums / (rows + L2_REGULARIZATION)), quant_step
    )


def _find_best_splits(
    cells: np.ndarray, node_sizes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last position in its left child.

    ``cells`` has one row per feature, in which each node is a contiguous segment sorted by that feature.
    A node with no beneficial split returns its last position, so all its rows go left.
    """
    gradient = cells["pull"]
    rank = cells["rank"].copy()
    last_idx = node_sizes.cumsum() - 1
    first_idx = last_idx - node_sizes + 1
    # Integer sums stay exact even when they wrap on overflow, so earlier nodes cannot affect later ones.
    prefix_sum = gradient.cumsum(axis=1, dtype=gradient.dtype)
    preceding_sum = prefix_sum[0][first_idx] - gradient[0][first_idx]
    gradient_sum = (prefix_sum[0][last_idx] - preceding_sum).astype(float)

    # Inlines ``compute_expected_left_sum`` and ``compute_split_gain`` so that per-node terms are computed once.
    weight = node_sizes + 2 * L2_REGULARIZATION
    left_weight = positions - (first_idx - 1 - L2_REGULARIZATION).repeat(node_sizes)
    expected_left_sum = (gradient_sum / weight).repeat(node_sizes)
    expected_left_sum *= left_weight
    prefix_sum -= expected_left_sum.astype(gradient.dtype) + preceding_sum.repeat(
        node_sizes
    )
    deviation = np.abs(prefix_sum, out=prefix_sum)
    deviation.ravel()[:-1] *= rank.ravel()[:-1] != rank.ravel()[1:]
    gain = deviation.max(axis=0).astype(float)
    denominator = weight.repeat(node_sizes)
    gain[last_idx] = 0
    denominator -= left_weight
    denominator *= left_weight
    gain *= gain
    gain /= denominator

    best_gain = np.maximum.reduceat(gain, first_idx)
    best_positions = np.flatnonzero(gain == best_gain.repeat(node_sizes))
    split_idx = best_positions[best_positions.searchsorted(first_idx)]
    return deviation.take(split_idx, axis=1).argmax(axis=0), np.where(
        gain_exceeds_penalty(best_gain, gradient_sum, node_sizes), split_idx, last_idx
    )


def _select_informative_features(
    inputs: np.ndarray, series: np.ndarray, sort_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of the features to include in the split search.

    A feature adds no candidate splits if it is constant within each series or is a non-decreasing
    function of an earlier feature, as quarter is of month.
    """
    same_series = np.diff(np.sort(series)) == 0
    selected = []
    is_redundant = np.zeros(inputs.shape[1], bool)
    for feature, order in enumerate(sort_indices):
        if not is_redundant[feature]:
            selected.append(feature)
            diffs = np.diff(inputs[order], axis=0)[same_series]
            is_redundant |= (
                (diffs == 0) | (diffs > 0) & (diffs[:, [feature]] > 0)
            ).all(axis=0)
    return np.array(selected)


def _build_sorted_feature_index(
    values: np.ndarray, sort_indices: np.ndarray, max_series_rows: int
) -> np.ndarray:
    """Build a sorted index per feature, holding each ``row``, its value's ``rank`` and a gradient slot (``pull``).

    In a typical batch a cell is eight bytes, so copying it costs the same as copying a single number.
    """
    index_dtype = np.uint16 if values.shape[1] <= 2**16 else np.uint32
    gradient_dtype = (
        np.int32 if max_series_rows <= _COMPACT_DTYPE_ROW_LIMIT else np.int64
    )
    cells = np.zeros(
        values.shape,
        [("pull", gradient_dtype), ("rank", index_dtype), ("row", index_dtype)],
    )
    cells["row"] = sort_indices
    cells["rank"] = [
        np.unique(column, return_inverse=True)[1][order]
        for column, order in zip(values, sort_indices)
    ]
    return cells


def _left_then_right(
    cells: np.ndarray, goes_right: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Stably partition each feature's cells into left children, then right; each child stays contiguous and sorted."""
    for source, dest in zip(cells, out):
        is_right = goes_right.take(source["row"], mode="wrap")
        (left_idx,), (right_idx,) = (~is_right).nonzero(), is_right.nonzero()
        # All indices are in range; mode="wrap" only avoids the buffered copy that NumPy makes in its default mode.
        source.take(left_idx, out=dest[: len(left_idx)], mode="wrap")
        source.take(right_idx, out=dest[len(left_idx) :], mode="wrap")
    return out


def fit(
    inputs: np.ndarray, target: np.ndarray, series: np.ndarray, params: BoostingParams
) -> Ensembles:
    """Fit one model per series. ``series`` holds each row's series index, numbered consecutively from 0."""
    counts, n_rows = np.bincount(series), len(target)
    quant_step = compute_quantization_step(np.bincount(series, np.abs(target)))
    model = Ensembles.untrained(
        quantize(np.bincount(series, target) / counts, quant_step), params
    )

    sort_indices = np.array([np.lexsort((column, series)) for column in inputs.T])
    selected_features = _select_informative_features(inputs, series, sort_indices)
    values = inputs.T[selected_features]
    sort_indices = sort_indices[selected_features]
    root_cells = _build_sorted_feature_index(values, sort_indices, counts.max())
    buffers = (np.empty_like(root_cells), np.empty_like(root_cells))
    row_indices = np.arange(n_rows)
    positions = np.arange(float(n_rows))
    residual = target - model.base[series]
    abs_residual_sum = np.bincount(series, np.abs(residual))

    for tree in range(params.trees):
        gradient = (
            residual * compute_gradient_scale(abs_residual_sum, counts).take(series)
        ).astype(root_cells["pull"].dtype)
        root_cells["pull"] = gradient.take(sort_indices, mode="wrap")
        abs_residual_sum = np.bincount(series, np.abs(residual))
        cells, node_sizes, nodes = root_cells, counts, np.ones_like(counts)
        tree_offsets = (np.arange(len(counts)) * params.trees + tree) * 2**params.depth
        leaf_path = np.zeros(n_rows, np.min_scalar_type(2**params.depth))
        for level in range(params.depth):
            feature, split_idx = _find_best_splits(cells, node_sizes, positions)
            right_sizes = node_sizes.cumsum() - 1 - split_idx
            (split_nodes,) = right_sizes.nonzero()
            feature, split_right_sizes, parents, parent_offsets = (
                array.take(split_nodes)
                for array in (feature, right_sizes, nodes, tree_offsets)
            )
            cell_rows, feature_offset = cells.ravel()["row"], feature * n_rows
            right_start = feature_offset + split_idx.take(split_nodes) + 1
            left_max, right_min = (
                values.take(feature_offset + cell_rows[idx])
                for idx in (right_start - 1, right_start)
            )
            model.feature.ravel()[parent_offsets + parents] = selected_features.take(
                feature
            )
            model.threshold.ravel()[parent_offsets + parents] = (
                left_max + right_min
            ) / 2

            right_idx = (
                right_start - split_right_sizes.cumsum() + split_right_sizes
            ).repeat(split_right_sizes)
            right_idx += row_indices[: len(right_idx)]
            goes_right = np.zeros(n_rows, bool)
            goes_right[cell_rows[right_idx].astype(int)] = True
            leaf_path += leaf_path + goes_right.view(np.uint8)
            if level + 1 < params.depth:
                cells = _left_then_right(cells, goes_right, buffers[level % 2])
                node_sizes = np.concatenate(
                    [node_sizes - right_sizes, split_right_sizes]
                )
                nodes, tree_offsets = np.concatenate(
                    [2 * nodes, 2 * parents + 1]
                ), np.concatenate([tree_offsets, parent_offsets])

        leaf_idx, total_leaves = (
            series * 2**params.depth + leaf_path,
            len(counts) * 2**params.depth,
        )
        leaf_stats = (
            np.bincount(leaf_idx, weights, total_leaves).reshape(len(counts), -1)
            for weights in (residual, None)
        )
        model.leaf[:, tree] = leaf_values = compute_leaf_values(
            *leaf_stats, quant_step[:, None], params
        )
        residual = residual - leaf_values.take(leaf_idx)
    return model
