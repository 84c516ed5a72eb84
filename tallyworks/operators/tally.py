"""Metrics for job reports, collected during the write to avoid a second pass over the data."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class WriteMetrics:
    """Named integer aggregates observed during a single write.

    Observe the DataFrame after its last shuffle: Spark counts each final-stage task once, regardless
    of retries, so the metrics stay exact when executors are lost. Use them for reporting only;
    data processing decisions must not rely on a metric being 0.
    """

    def __init__(self, **measures: Column) -> None:
        self._measures = measures
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to the DataFrame without changing its rows."""
        return df.observe(
            self._observation,
            *[expr.alias(name) for name, expr in self._measures.items()]
        )

    def counts(self) -> dict[str, int]:
        """Return the metrics after a successful write, defaulting missing or null values to 0."""
        try:
            observed = self._observation.get
        except Py4JJavaError:
            # Spark optimizes the observation away when the input is empty, so no metrics are available.
            observed = {}
        return {name: observed.get(name) or 0 for name in self._measures}
