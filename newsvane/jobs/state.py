"""Persisted rollup state: scores aggregated by window, region, entity and article."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from newsvane import schemas
from newsvane.operators import rollup
from newsvane.sources.stored import SnapshotTable


class StateStore:
    """Stores the rollup state. Before the first save, reads return ``initial`` if given, or an empty state."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        keep: int | None = None,
    ):
        self.table = SnapshotTable(
            spark, path, f"{schemas.STATE_SCHEMA}, outcome string", keep=keep
        )
        self._initial = initial

    def read(self) -> DataFrame:
        if self._initial is not None and self.table.current_path() is None:
            return self._initial
        return self.table.read().drop("outcome")

    def merge(
        self, scores: DataFrame, label: str, retention: timedelta | None = None
    ) -> None:
        """Merge a batch of individual scores, evict state older than ``retention`` if set, and save.

        Each label is applied only once, and a failed save leaves the state unchanged.
        """
        merged = rollup.merge_state(
            self.read(), rollup.scores_to_state(scores), retention
        )
        self.table.replace(merged, label)
