"""Metrics for job logs, collected in the same pass as the write."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class WriteMetrics:
    """Aggregate metrics observed during a single write of `rows` to files or a catalog table.

    A recomputed stage is counted twice, so use these metrics for logging only, not in results.
    """

    def __init__(self, source: DataFrame, **aggregates: Column):
        self._source = source
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = source.observe(self._observation, *self._aggregates)

    def result(self) -> dict[str, int]:
        """Return the metrics by name. Call this after the action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # AQE drops empty stages along with their metrics, so recompute them from the source.
            return self._source.agg(*self._aggregates).first().asDict()
