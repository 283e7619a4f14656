"""Streaming heavy hitters: each region's most frequent entities, tracked with a bounded-size sketch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsvane.operators import sketches
from newsvane.sources.stored import SnapshotTable
from newsvane.streaming.runtime import start_foreach_batch


class EntityHeavyHitters:
    """Tracks frequent entities. The only state is ``summary``, which has at most 1,000 rows per region."""

    def __init__(self, spark: SparkSession, folder: str):
        self.summary = SnapshotTable(
            spark, f"{folder}/summary", sketches.FREQUENCY_SUMMARY_SCHEMA, keep=4
        )
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, mentions: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            mentions.select("region", "entity"), self.apply, self._checkpoint, every
        )

    def apply(self, mentions: DataFrame, label: str) -> None:
        self.summary.replace(
            sketches.update_frequencies(self.summary.read(), mentions), label
        )

    def read(self) -> DataFrame:
        """Return all entities with at least 0.5% of their region's mentions, and none below 0.4%."""
        return sketches.heavy_entities(self.summary.read())
