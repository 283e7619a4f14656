"""Coverage episodes: sessions of mentions per region and entity, separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane.functions.times import shift_timestamp, window_start
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize
from newsvane.settings import LATENESS
from newsvane.sources.storage import AtomicDirectory
from newsvane.sources.stored import AppendTable, SnapshotTable
from newsvane.streaming.runtime import start_foreach_batch

SESSION_GAP = timedelta(minutes=30)

EPISODES_SCHEMA = """
    region string, entity string, first_time timestamp, last_time timestamp, mention_count bigint,
    articles bigint, mean_score double
"""

_METRICS_SCHEMA = "first_time timestamp, last_time timestamp, mention_count bigint, score_sum double, score_count bigint"
_ARTICLES_SCHEMA = (
    f"region string, entity string, slot timestamp, url string, {_METRICS_SCHEMA}"
)
_SLOTS_SCHEMA = f"region string, entity string, slot timestamp, {_METRICS_SCHEMA}, batches array<string>"

_KEY_COLUMNS = ["region", "entity"]


class CoverageEpisodes:
    """Appends each episode to ``finished`` once no on-time mention can extend it.

    A session window would need all of an episode's URLs in one state row to count them, and a
    popular entity's episode may never end. Instead, each batch's ``articles`` are written once and
    read back when one of their episodes closes, while ``open`` holds only per-slot aggregates.
    A slot is a time bucket as long as the session gap (``silence``), so no gap can fall within one
    and episode boundaries follow from each slot's first and last event times alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silence: timedelta = SESSION_GAP,
        lateness: timedelta = LATENESS,
    ):
        self.finished = AppendTable(spark, f"{folder}/finished", EPISODES_SCHEMA)
        self.open = SnapshotTable(spark, f"{folder}/open", _SLOTS_SCHEMA, keep=2)
        self.articles = AppendTable(spark, f"{folder}/articles", _ARTICLES_SCHEMA)
        self._own_batches: dict[str, AtomicDirectory] = {}
        self._checkpoint = f"{folder}/checkpoint"
        self._silence = silence
        self._lateness = lateness

    def start(
        self, mentions: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(mentions, self.apply, self._checkpoint, every)

    def apply(self, mentions: DataFrame, label: str) -> None:
        """Process a micro-batch. State is committed last, so a retry produces the same episodes."""
        if self.open.has(label):
            return
        state = self.open.read()
        url_metrics = (
            self._on_time(mentions, state)
            .groupBy(*_KEY_COLUMNS, "slot", "url")
            .agg(*_metric_aggregations())
        )
        if batch_dir := self.articles.append(url_metrics, label):
            self._own_batches[label] = batch_dir
        batch_metrics = (
            self.articles.read(label).drop("url").withColumn("batches", F.lit([label]))
        )
        slots = materialize(self._slot_episodes(batch_metrics.unionByName(state)))
        self._finish(slots.where("is_over"), label)
        self.open.replace(slots.where(~F.col("is_over")).select(*state.columns), label)
        for unreferenced_label in self._own_batches.keys() - _get_batch_labels(
            self.open.read()
        ):
            self._own_batches.pop(unreferenced_label).discard()

    def _finish(self, slots: DataFrame, label: str) -> None:
        if not (batch_labels := _get_batch_labels(slots)):
            return
        episode_lookup = slots.select(
            *_KEY_COLUMNS, "slot", "episode", F.col("mention_count").alias("size")
        )
        episodes = (
            lookup_join(
                self.articles.read(*batch_labels),
                episode_lookup,
                [*_KEY_COLUMNS, "slot"],
                size="size",
            )
            .groupBy(*_KEY_COLUMNS, "episode")
            .agg(*_metric_aggregations(), F.count_distinct("url").alias("articles"))
            .withColumn("mean_score", F.try_divide("score_sum", "score_count"))
        )
        self.finished.append(
            episodes.drop("episode", "score_sum", "score_count"), label
        )

    def _watermark(self, state: DataFrame) -> Column:
        """Derive the watermark from the state, since the latest mention is always in an open episode."""
        return state.agg(shift_timestamp(F.max("last_time"), -self._lateness)).scalar()

    def _on_time(self, mentions: DataFrame, state: DataFrame) -> DataFrame:
        """Return the mentions after the watermark, which cannot belong to a closed episode."""
        event_time = F.col("event_time")
        return mentions.where(
            F.coalesce(event_time > self._watermark(state), event_time.isNotNull())
        ).select(
            *_KEY_COLUMNS,
            window_start(event_time, self._silence).alias("slot"),
            "url",
            event_time.alias("first_time"),
            event_time.alias("last_time"),
            F.lit(1).alias("mention_count"),
            F.col("sentiment").alias("score_sum"),
            F.col("sentiment").isNotNull().cast("bigint").alias("score_count"),
        )

    def _slot_episodes(self, df: DataFrame) -> DataFrame:
        """Aggregate by slot, assign each slot an ``episode`` and flag closed episodes with ``is_over``."""
        window_spec = Window.partitionBy(*_KEY_COLUMNS).orderBy("slot")
        is_episode_start = F.col("first_time") > shift_timestamp(
            F.lag("last_time").over(window_spec), self._silence
        )
        last_time = F.max("last_time").over(
            Window.partitionBy(*_KEY_COLUMNS, "episode")
        )
        return (
            df.groupBy(*_KEY_COLUMNS, "slot")
            .agg(
                *_metric_aggregations(),
                F.flatten(F.collect_set("batches")).alias("batches"),
            )
            .withColumns({"begins": is_episode_start, "watermark": self._watermark(df)})
            .withColumn("episode", F.count_if("begins").over(window_spec))
            .withColumn(
                "is_over",
                shift_timestamp(last_time, self._silence) <= F.col("watermark"),
            )
            .drop("begins", "watermark")
        )


def _get_batch_labels(slots: DataFrame) -> set[str]:
    return {
        label for (label,) in slots.select(F.explode("batches")).distinct().collect()
    }


def _metric_aggregations() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(
            F.sum(name).alias(name)
            for name in ("mention_count", "score_sum", "score_count")
        ),
    ]
