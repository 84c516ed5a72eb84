import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.forecast import boosting
from tallyworks.forecast.models import recursive_forecast

SMALL_PARAMS = boosting.BoostingParams(trees=8, depth=3)


def fit_reference_tree(features, residual, depth):
    """Fit a tree by exhaustive search over all features and thresholds, and return each row's leaf value."""

    def leaf_score(leaf_residual):
        return leaf_residual.sum() ** 2 / (
            len(leaf_residual) + boosting.L2_REGULARIZATION
        )

    candidate_splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)[:-1]
        ]
        if depth
        else []
    )
    best_split = max(
        candidate_splits,
        key=lambda left_mask: leaf_score(residual[left_mask])
        + leaf_score(residual[~left_mask]),
        default=None,
    )
    if best_split is None or leaf_score(residual[best_split]) + leaf_score(
        residual[~best_split]
    ) <= leaf_score(residual):
        return np.full(
            len(residual), residual.sum() / (len(residual) + boosting.L2_REGULARIZATION)
        )
    leaf_values = np.empty(len(residual))
    for child_mask in (best_split, ~best_split):
        leaf_values[child_mask] = fit_reference_tree(
            features[child_mask], residual[child_mask], depth - 1
        )
    return leaf_values


def make_random_batch(seed, lengths):
    rng = np.random.default_rng(seed)
    series_ids = np.repeat(np.arange(len(lengths)), lengths)
    month = rng.integers(1, 13, len(series_ids))
    weekday = np.where(
        series_ids == 0, rng.integers(0, 7, len(series_ids)), series_ids % 7
    )
    features = np.column_stack(
        [rng.integers(0, 30, (len(series_ids), 2)), weekday, month, (month + 2) // 3]
    ).astype(float)
    return (
        features,
        rng.normal(features[:, 0] + 3 * weekday, 4) * 100.0**series_ids,
        series_ids,
    )


@pytest.mark.parametrize("seed", range(5))
def test_batched_trees_match_exhaustive_search_reference(seed):
    features, target, series_ids = make_random_batch(seed, [40, 1, 9, 25])
    predicted = boosting.fit(features, target, series_ids, SMALL_PARAMS).predict(
        features, series_ids
    )
    for mask in (series_ids == series_id for series_id in range(4)):
        expected = np.full(mask.sum(), target[mask].mean())
        for _ in range(SMALL_PARAMS.trees):
            expected += SMALL_PARAMS.learning_rate * fit_reference_tree(
                features[mask], target[mask] - expected, SMALL_PARAMS.depth
            )
        assert predicted[mask] == pytest.approx(expected)


@settings(max_examples=25, deadline=None, database=None)
@given(st.integers(0, 10**6), st.lists(st.integers(1, 40), min_size=2, max_size=5))
def test_model_is_bitwise_identical_regardless_of_other_series_in_batch(seed, lengths):
    features, target, series_ids = make_random_batch(seed, lengths)
    batched_model = boosting.fit(features, target.round(), series_ids, SMALL_PARAMS)
    last_series_mask = series_ids == series_ids.max()
    single_model = boosting.fit(
        features[last_series_mask],
        target[last_series_mask].round(),
        series_ids[last_series_mask] * 0,
        SMALL_PARAMS,
    )
    assert (
        batched_model.predict(features, np.full(len(series_ids), series_ids.max()))
        == single_model.predict(features, series_ids * 0)
    ).all()


def test_constant_series_predicts_constant_value():
    series_ids = np.zeros(12, int)
    model = boosting.fit(
        np.ones((12, 3)), np.full(12, 7.0), series_ids, boosting.BoostingParams()
    )
    assert (
        model.predict(np.arange(36.0).reshape(12, 3), series_ids).tolist() == [7.0] * 12
    )


def test_recursive_forecast_uses_unclipped_predictions_as_lags_and_keeps_calendar_features():
    recorded_features = []

    def predict(features):
        recorded_features.append(features[0].tolist())
        return features[:, 0] - 5

    assert recursive_forecast(
        predict, np.array([[4.0, 3, 2, 1, 0, 12, 4]]), 3
    ).tolist() == [[-1, -6, -11]]
    assert recorded_features == [
        [4, 3, 2, 1, 0, 12, 4],
        [-1, 4, 3, 2, 0, 12, 4],
        [-6, -1, 4, 3, 0, 12, 4],
    ]


def test_tree_levels_reuse_two_buffers_of_eight_byte_cells(monkeypatch):
    original_partition = boosting._left_then_right
    results = []

    def spy_partition(*arrays):
        results.append(original_partition(*arrays))
        return results[-1]

    monkeypatch.setattr(boosting, "_left_then_right", spy_partition)
    boosting.fit(*make_random_batch(0, [40, 25]), SMALL_PARAMS)
    assert (
        len({cells.ctypes.data for cells in results}) == 2 and results[0].itemsize == 8
    )


@pytest.mark.parametrize("rows", [2**16, 2**16 + 1, 2**18 + 100])
def test_model_is_independent_of_batch_cell_bit_width(rows):
    features, target, series_ids = make_random_batch(0, [rows - 40, 40])
    batched_model = boosting.fit(features, target.round(), series_ids, SMALL_PARAMS)
    single_model = boosting.fit(
        features[-40:], target[-40:].round(), series_ids[:40], SMALL_PARAMS
    )
    assert (
        batched_model.predict(features[-40:], series_ids[-40:])
        == single_model.predict(features[-40:], series_ids[:40])
    ).all()


def test_predict_peak_memory_is_under_one_megabyte_to_fit_cpu_cache():
    features, target, series_ids = make_random_batch(0, [1500, 1500])
    model = boosting.fit(features, target, series_ids, boosting.BoostingParams())
    tracemalloc.start()
    model.predict(features, series_ids)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**20
