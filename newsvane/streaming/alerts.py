"""Breaking-news alerts for entities mentioned in multiple articles and countries within one window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane.functions.times import format_interval
from newsvane.session import cached
from newsvane.settings import WINDOW
from newsvane.sources.stored import AppendTable
from newsvane.streaming.event_clock import EventTimeShifter
from newsvane.streaming.redeliveries import deduplicate_stream
from newsvane.streaming.runtime import start_foreach_batch

ALERTS_SCHEMA = "window_start timestamp, entity string, articles_at_alert bigint"


class BreakingAlerts:
    """Appends each alert to ``alerts`` once, in the micro-batch where it first meets the thresholds.

    By default there is no watermark, so late mentions are never dropped. Set ``forget_after`` to
    bound the state: a window is evicted once the latest event time is that far past its end.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_articles: int = 3,
        forget_after: timedelta | None = None,
    ):
        self.alerts = AppendTable(spark, f"{folder}/alerts", ALERTS_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"
        self._min_articles = min_articles
        self._forget_after = forget_after

    def start(
        self, mentions: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        candidate_alerts = self._qualifying(mentions)
        return start_foreach_batch(
            candidate_alerts, self._raise_new, self._checkpoint, every, "update"
        )

    def _qualifying(self, mentions: DataFrame) -> DataFrame:
        events = mentions.where(F.col("event_time").isNotNull())
        window_start = F.col("window.start")
        if self._forget_after is not None:
            shifter = EventTimeShifter()
            events = shifter.watermarked(events, self._forget_after)
            window_start = shifter.real(window_start)
        windowed = events.withColumn(
            "window", F.window("event_time", format_interval(WINDOW))
        )
        article_key = ["window", "entity", "url"]
        distinct_articles = deduplicate_stream(
            windowed.select(*article_key), article_key
        )
        # min(region) < max(region) detects multiple regions, so these rows need no deduplication.
        regions = windowed.select("window", "entity", "region")
        return (
            distinct_articles.unionByName(regions, allowMissingColumns=True)
            .groupBy("window", "entity")
            .agg(
                F.count("url").alias("articles_at_alert"),
                (F.min("region") < F.max("region")).alias("crosses_borders"),
            )
            .where(
                (F.col("articles_at_alert") >= self._min_articles)
                & F.col("crosses_borders")
            )
            .select(window_start.alias("window_start"), "entity", "articles_at_alert")
        )

    def _raise_new(self, candidate_alerts: DataFrame, label: str) -> None:
        with cached(candidate_alerts):
            min_window_start = candidate_alerts.agg(
                F.min(F.unix_seconds("window_start"))
            ).first()[0]
            if min_window_start is None:
                return
            existing_alerts = self.alerts.read().where(
                F.col("window_start") >= F.timestamp_seconds(F.lit(min_window_start))
            )
            self.alerts.append(
                candidate_alerts.join(
                    existing_alerts, ["window_start", "entity"], "left_anti"
                ),
                label,
            )
