"""Train and apply one gradient-boosted tree model per series.

Data is partitioned by series, and each task fits its series in batches. The rare series that are too
long for one task use distributed training instead. Both approaches produce the same model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    lit,
    max_by,
    pandas_udf,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyworks.forecast import boosting, long_series
from tallyworks.forecast.boosting import BoostingParams, Ensembles
from tallyworks.forecast.columns import LAG_COLUMNS, FEATURE_COLUMNS, OUTFLOW
from tallyworks.forecast.history import History
from tallyworks.inventory.columns import LOT_ID, SERIES_KEY, WEEK
from tallyworks.session import register_pickle_by_value

_SCORED_COLUMNS = [*SERIES_KEY, WEEK, LOT_ID, "is_holdout", OUTFLOW]
_PATHS_SCHEMA = "sala_id bigint, medicamento_id bigint, usable_rows bigint, mae double, path array<double>"

# Large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
_BATCH_ROWS = 16_000

# Distributed training runs one job per tree level, so tasks must be large to amortize scheduling overhead.
_CLUSTER_FIT_ROWS_PER_TASK = 160_000

# The models of each distributed fit are collected and sent to the executors: 40 MB with the default parameters.
_SERIES_PER_CLUSTER_FIT = 512


def recursive_forecast(
    predict: Callable[[np.ndarray], np.ndarray], inputs: np.ndarray, weeks: int
) -> np.ndarray:
    """Forecast ``weeks`` steps for each row of ``inputs``, feeding each unclipped prediction back as the latest lag.

    The first step uses the inputs unchanged, and the calendar features stay fixed across steps.
    """
    inputs, path = inputs.copy(), np.empty((len(inputs), weeks))
    for step in range(weeks):
        path[:, step] = predict(inputs)
        inputs[:, : len(LAG_COLUMNS)] = np.column_stack(
            [path[:, step], inputs[:, : len(LAG_COLUMNS) - 1]]
        )
    return path


def holdout_mae() -> Column:
    """Return an aggregate expression for the mean absolute error on holdout rows, or 0 if there are none."""
    return zeroifnull(
        avg(when(col("is_holdout"), F.abs(col(OUTFLOW) - col("prediction"))))
    )


def _is_series_start(rows: pd.DataFrame) -> np.ndarray:
    keys = rows[SERIES_KEY].to_numpy()
    return np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])


def _rebatch_by_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch a partition's sorted rows so that no series spans two batches."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch], ignore_index=True)
        if len(buffer) >= _BATCH_ROWS and (
            last_series_start := np.flatnonzero(_is_series_start(buffer))[-1]
        ):
            yield buffer[:last_series_start]
            buffer = buffer[last_series_start:]
    if buffer is not None and len(buffer):
        yield buffer


@dataclass(frozen=True)
class _TaskFit:
    """Models for one batch of series, fitted within a single task."""

    rows: pd.DataFrame
    series: np.ndarray
    inputs: np.ndarray
    models: Ensembles

    @classmethod
    def of(cls, rows: pd.DataFrame, params: BoostingParams) -> "_TaskFit":
        series = np.cumsum(_is_series_start(rows)) - 1
        inputs = rows[FEATURE_COLUMNS].to_numpy(float)
        is_train = ~rows["is_holdout"].to_numpy()
        models = boosting.fit(
            inputs[is_train],
            rows[OUTFLOW].to_numpy(float)[is_train],
            series[is_train],
            params,
        )
        return cls(rows, series, inputs, models)

    def _mae(self, predictions: np.ndarray | None = None) -> np.ndarray:
        is_holdout = self.rows["is_holdout"].to_numpy()
        holdout_predictions = (
            self.models.predict(self.inputs[is_holdout], self.series[is_holdout])
            if predictions is None
            else predictions[is_holdout]
        )
        errors = holdout_predictions - self.rows[OUTFLOW].to_numpy()[is_holdout]
        return np.bincount(self.series[is_holdout], np.abs(errors)) / np.bincount(
            self.series[is_holdout]
        )

    def scores(self) -> pd.DataFrame:
        predictions = self.models.predict(self.inputs, self.series)
        return self.rows[_SCORED_COLUMNS].assign(
            prediction=predictions, mae=self._mae(predictions)[self.series]
        )

    def paths(self, weeks: int) -> pd.DataFrame:
        last_idx = np.cumsum(np.bincount(self.series)) - 1
        path = recursive_forecast(
            partial(self.models.predict, series=self.series[last_idx]),
            self.inputs[last_idx],
            weeks,
        )
        return (
            self.rows[[*SERIES_KEY, "usable_rows"]]
            .iloc[last_idx]
            .assign(mae=self._mae(), path=list(path))
        )


@dataclass(frozen=True)
class _ClusterFit:
    """Models for a batch of oversized series, fitted across the cluster. The ``series`` column holds the model index."""

    rows: DataFrame
    models: Ensembles

    @classmethod
    def of(
        cls, rows: DataFrame, series_sizes: Sequence[Row], params: BoostingParams
    ) -> "_ClusterFit":
        spark = rows.sparkSession
        series_index_pdf = pd.DataFrame(
            [row[:2] for row in series_sizes], columns=SERIES_KEY
        ).assign(series=range(len(series_sizes)))
        indexed_df = rows.join(
            broadcast(spark.createDataFrame(series_index_pdf)), SERIES_KEY
        )
        num_partitions = (
            sum(row.usable_rows for row in series_sizes) // _CLUSTER_FIT_ROWS_PER_TASK
            + 1
        )
        train_df = indexed_df.where("NOT is_holdout").repartition(
            num_partitions, *SERIES_KEY, WEEK, LOT_ID
        )
        train_df = train_df.select(
            "series",
            array(*FEATURE_COLUMNS).alias("inputs"),
            col(OUTFLOW).alias("target"),
        )
        return cls(indexed_df, long_series.fit(train_df, params))

    def scores(self) -> DataFrame:
        scored_df = self._scored()
        mae_df = scored_df.groupBy("series").agg(holdout_mae().alias("mae"))
        return scored_df.join(broadcast(mae_df), "series").select(
            *_SCORED_COLUMNS, "prediction", "mae"
        )

    def paths(self, weeks: int) -> DataFrame:
        last_inputs = max_by(array(*FEATURE_COLUMNS), struct(WEEK, LOT_ID)).alias(
            "inputs"
        )
        series_summaries = (
            self._scored()
            .groupBy("series", *SERIES_KEY, "usable_rows")
            .agg(holdout_mae(), last_inputs)
            .collect()
        )
        predict = partial(
            self.models.predict,
            series=np.array([summary.series for summary in series_summaries]),
        )
        paths = recursive_forecast(
            predict,
            np.array([summary.inputs for summary in series_summaries], float),
            weeks,
        ).tolist()
        rows = [
            (*summary[1:-1], path) for summary, path in zip(series_summaries, paths)
        ]
        return self.rows.sparkSession.createDataFrame(rows, _PATHS_SCHEMA)

    def _scored(self) -> DataFrame:
        models = self.models

        @pandas_udf("double")
        def predict_udf(series: pd.Series, inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(models.predict(inputs.to_numpy(float), series.to_numpy()))

        return self.rows.withColumn(
            "prediction", predict_udf("series", struct(*FEATURE_COLUMNS))
        )


def _map_series_batches(
    rows: DataFrame,
    batch_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    register_pickle_by_value()
    sorted_df = rows.sortWithinPartitions(*SERIES_KEY, WEEK, LOT_ID)
    return sorted_df.mapInPandas(
        lambda batches: map(batch_fn, _rebatch_by_series(batches)), schema
    )


def _fit_on_cluster(history: History) -> Iterator[_ClusterFit]:
    if history.oversized_features is None:
        return
    modelled_df = history.oversized_features.where(history.gets_model())
    series_sizes = (
        modelled_df.select(*SERIES_KEY, "usable_rows").distinct().toLocalIterator()
    )
    while series_batch := list(islice(series_sizes, _SERIES_PER_CLUSTER_FIT)):
        yield _ClusterFit.of(modelled_df, series_batch, history.settings.model)


def fit_series_models(history: History) -> DataFrame:
    """Fit a model per eligible series and return its usable rows with their ``prediction`` and holdout ``mae``."""
    modelled_df = history.ordinary_features.where(history.gets_model())
    params = history.settings.model
    schema = (
        modelled_df.select(*_SCORED_COLUMNS)
        .schema.add("prediction", "double")
        .add("mae", "double")
    )
    ordinary_scores_df = _map_series_batches(
        modelled_df, lambda batch: _TaskFit.of(batch, params).scores(), schema
    )
    return reduce(
        DataFrame.unionByName,
        [fit.scores() for fit in _fit_on_cluster(history)],
        ordinary_scores_df,
    )


def predict_mean_paths(features_df: DataFrame, weeks: int) -> DataFrame:
    """Forecast each series' mean over its usable rows, with ``mae`` 0 and the columns of ``predict_model_paths``."""
    path = array_repeat(avg(OUTFLOW), weeks).alias("path")
    return features_df.groupBy(*SERIES_KEY, "usable_rows").agg(
        lit(0.0).alias("mae"), path
    )


def predict_model_paths(history: History) -> DataFrame:
    """Return the holdout ``mae`` and unclipped forecast ``path`` for each series with ``usable_rows``.

    Series that are too short for a model fall back to a constant mean forecast, computed in the same pass over the features.
    """
    params = history.settings.model
    weeks = history.settings.horizon
    min_rows = history.settings.min_model_rows

    def predict_batch_paths(batch: pd.DataFrame) -> pd.DataFrame:
        is_short = batch["usable_rows"] < min_rows
        mean_paths = (
            batch[is_short]
            .groupby([*SERIES_KEY, "usable_rows"], as_index=False)
            .agg(path=(OUTFLOW, "mean"))
        )
        mean_paths = mean_paths.assign(
            mae=0.0,
            path=pd.Series(
                [[mean] * weeks for mean in mean_paths["path"]], dtype=object
            ),
        )
        return (
            mean_paths
            if is_short.all()
            else pd.concat(
                [_TaskFit.of(batch[~is_short], params).paths(weeks), mean_paths]
            )
        )

    path_dfs = [
        _map_series_batches(
            history.ordinary_features, predict_batch_paths, _PATHS_SCHEMA
        )
    ]
    if history.oversized_features is not None:
        path_dfs.append(
            predict_mean_paths(
                history.oversized_features.where(~history.gets_model()), weeks
            )
        )
    return reduce(
        DataFrame.unionByName,
        [*path_dfs, *(fit.paths(weeks) for fit in _fit_on_cluster(history))],
    )
