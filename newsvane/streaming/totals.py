"""All-time totals per region and entity, updated incrementally from the mention stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane.operators.rollup import pooled_mean, score_totals
from newsvane.sources.stored import UpsertTable
from newsvane.streaming.runtime import start_foreach_batch

_KEY_COLUMNS = ["region", "entity"]
_ARTICLE_KEY_COLUMNS = [*_KEY_COLUMNS, "url"]

_TOTALS_SCHEMA = """
    region string, entity string, mention_count bigint, articles bigint, sentiment_sum double,
    last_time timestamp
"""


class EntityTotals:
    """Running totals where each batch updates only its own keys, at a cost independent of history size.

    An article can span batches, so Spark's state store holds its running scores. Each batch writes
    per-entity deltas computed from the articles it changed. Deltas are summed on read; call
    ``table.compact()`` between runs to pre-aggregate them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, combine=_aggregate_deltas
        )
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, mentions_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        metrics = F.struct(F.count("*").alias("mention_count"), *score_totals())
        running_totals_df = mentions_df.groupBy(*_ARTICLE_KEY_COLUMNS).agg(
            metrics.alias("so_far")
        )
        # The aggregation emits only updated totals. Include the batch's mentions to derive the previous ones.
        combined_df = running_totals_df.unionByName(
            mentions_df.select(*_ARTICLE_KEY_COLUMNS, "sentiment", "event_time"), True
        )
        return start_foreach_batch(
            combined_df, self._apply, self._checkpoint, every, "update"
        )

    def read(self) -> DataFrame:
        avg_sentiment = (F.col("sentiment_sum") / F.col("articles")).alias(
            "avg_sentiment"
        )
        return self.table.read().select(
            *_KEY_COLUMNS, "mention_count", "articles", avg_sentiment, "last_time"
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
            return
        new_sum = F.max("so_far.score_sum")
        new_count = F.max("so_far.score_count")
        old_sum = new_sum - F.coalesce(F.sum("sentiment"), F.lit(0.0))
        sentiment_delta = pooled_mean(new_sum, new_count) - pooled_mean(
            old_sum, new_count - F.count("sentiment")
        )
        batch_mention_count = F.count_if(F.col("so_far").isNull())
        deltas_df = batch_df.groupBy(*_ARTICLE_KEY_COLUMNS).agg(
            batch_mention_count.alias("mention_count"),
            (batch_mention_count == F.max("so_far.mention_count"))
            .cast("bigint")
            .alias("articles"),
            sentiment_delta.alias("sentiment_sum"),
            F.max("event_time").alias("last_time"),
        )
        self.table.upsert(_aggregate_deltas(deltas_df), label)


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("mention_count", "articles", "sentiment_sum")
    )
    return deltas_df.groupBy(*_KEY_COLUMNS).agg(
        *sums, F.max("last_time").alias("last_time")
    )
