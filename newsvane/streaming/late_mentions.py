"""Half-hourly history that captures late-arriving mentions and can be corrected with them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane import schemas
from newsvane.functions.times import shift_timestamp
from newsvane.operators.rollup import (
    STATE_KEY,
    pooled_mean,
    score_totals,
    assign_windows,
)
from newsvane.operators.window_lines import GROUP
from newsvane.session import cached, materialize
from newsvane.settings import LATENESS, WINDOW
from newsvane.sources.stored import AppendTable, SnapshotTable
from newsvane.streaming.runtime import start_foreach_batch

_SCORES_SCHEMA = f"{schemas.STATE_SCHEMA}, mention_count bigint, last_time timestamp"


class RepairableHistory:
    """Appends each closed window's per-article scores to ``history`` as additive partial aggregates.

    A Spark watermark would silently drop late rows, so the job stores ``open`` windows in its own
    state table and routes late rows to ``late``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = LATENESS
    ):
        self.history = AppendTable(
            spark, f"{folder}/history", f"{_SCORES_SCHEMA}, is_late boolean"
        )
        self.late = AppendTable(spark, f"{folder}/late", schemas.MENTIONS_SCHEMA)
        self.open = SnapshotTable(spark, f"{folder}/open", _SCORES_SCHEMA, keep=2)
        self._checkpoint = f"{folder}/checkpoint"
        self._lateness = lateness

    def start(
        self, mentions: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(mentions, self.apply, self._checkpoint, every)

    def apply(self, mentions: DataFrame, label: str) -> None:
        """Process a micro-batch. Open windows are committed last, so a retry flags the same rows as late."""
        if self.open.has(label):
            return
        state = self.open.read()
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("score_sum", "score_count", "mention_count")
        ]
        with cached(
            assign_windows(mentions).withColumn("is_late", self._is_closed_by(state))
        ) as windowed:
            self.late.append(windowed.where("is_late").select(*mentions.columns), label)
            merged = _aggregate_mentions(windowed.where(~F.col("is_late"))).unionByName(
                state
            )
            scores = materialize(
                merged.groupBy(*STATE_KEY).agg(
                    *sum_exprs, F.max("last_time").alias("last_time")
                )
            )
        is_closed = self._is_closed_by(scores)
        self.history.append(
            scores.where(is_closed).withColumn("is_late", F.lit(False)), label
        )
        self.open.replace(scores.where(~is_closed), label)

    def repair(self) -> None:
        """Backfill stored late rows into their windows. Each late batch is applied only once."""
        for label in self.late.labels():
            if not self.history.has(correction_label := f"late-{label}"):
                scores = _aggregate_mentions(assign_windows(self.late.read(label)))
                self.history.append(
                    scores.withColumn("is_late", F.lit(True)), correction_label
                )

    def corrections(self) -> DataFrame:
        """Return each repaired group with its article count and sentiment before and after repair."""

        def sum_if(col_name: str, condition: Column) -> Column:
            return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

        def mean_sentiment_if(condition: Column) -> Column:
            return F.when(
                F.bool_or(condition),
                pooled_mean(
                    sum_if("score_sum", condition), sum_if("score_count", condition)
                ),
            )

        is_late = F.col("is_late")
        articles = (
            self.history.read()
            .groupBy(*STATE_KEY)
            .agg(
                sum_if("mention_count", is_late).alias("late_mentions"),
                mean_sentiment_if(~is_late).alias("old"),
                mean_sentiment_if(F.lit(True)).alias("new"),
            )
        )
        metrics = [
            metric
            for prefix in ("old", "new")
            for metric in (
                F.count(prefix).alias(f"{prefix}_articles"),
                F.avg(prefix).alias(f"{prefix}_sentiment"),
            )
        ]
        groups = articles.groupBy(*GROUP).agg(
            F.sum("late_mentions").alias("late_mentions"), *metrics
        )
        return groups.where(F.col("late_mentions") > 0)

    def _is_closed_by(self, scores: DataFrame) -> Column:
        """Return a predicate for windows closed as of the latest event time in ``scores``.

        The latest mention is always in an open window, so the open windows' scores are sufficient.
        """
        cutoff = scores.agg(
            shift_timestamp(F.max("last_time"), -self._lateness - WINDOW)
        ).scalar()
        return F.coalesce(F.col("window_start") <= cutoff, F.lit(False))


def _aggregate_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(*STATE_KEY).agg(
        *score_totals(),
        F.count("*").alias("mention_count"),
        F.max("event_time").alias("last_time"),
    )
