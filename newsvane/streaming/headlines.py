"""Stream-stream join of mentions with article messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.functions.times import format_interval, shift_timestamp, window_start
from newsvane.operators.articles import parse_valid_articles
from newsvane.settings import LATENESS
from newsvane.streaming.event_clock import EventTimeShifter

JOIN_TOLERANCE = timedelta(minutes=15)


def find_hot_urls(
    mentions: DataFrame, min_mentions: int = 10_000, limit: int = 1000
) -> list[str]:
    """Return the URLs in stored mentions that are frequent enough to need salting.

    Any URL excluded by ``limit`` accounts for less than 1/``limit`` of the mentions.
    """
    hot_url_counts = (
        mentions.groupBy("url").count().where(F.col("count") >= min_mentions)
    )
    return [
        row.url for row in hot_url_counts.orderBy(F.desc("count"), "url").take(limit)
    ]


def join_mentions_with_headlines(
    mentions: DataFrame,
    messages: DataFrame,
    hot_urls: Sequence[str] = (),
    tolerance: timedelta = JOIN_TOLERANCE,
    lateness: timedelta = LATENESS,
    num_shards: int = 8,
) -> DataFrame:
    """Join each mention to every message with the same URL and region and an event time within ``tolerance``.

    Watermarks and the time-range condition let Spark evict rows that can no longer match, and each
    message is normally stored once. For ``hot_urls`` only, the join key is salted with a time bucket
    and a shard, which avoids task skew and comparisons against the URL's entire history. Their
    messages are replicated to every shard of the two buckets they can match. Do not change
    ``hot_urls`` while reusing a checkpoint.
    """
    shifter = EventTimeShifter()
    period = 2 * tolerance
    is_hot = F.col("url").isin(list(hot_urls))
    mention_bucket = F.unix_seconds(window_start("event_time", period))
    left = mentions.select(
        "entity",
        "sentiment",
        "url",
        "region",
        "event_time",
        F.when(is_hot, mention_bucket).otherwise(0).alias("period"),
        F.when(is_hot, F.pmod(F.hash("entity", "event_time"), num_shards))
        .otherwise(0)
        .alias("shard"),
    )
    buckets = [
        F.unix_seconds(window_start(shift_timestamp("event_time", delta), period))
        for delta in (-tolerance, tolerance)
    ]
    right = (
        parse_valid_articles(messages)
        .select("url", "region", "event_time", "msg_offset", "title", "raw_category")
        .withColumn(
            "period", F.explode(F.when(is_hot, F.array(*buckets)).otherwise(F.lit([0])))
        )
        .withColumn(
            "shard",
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot, num_shards - 1).otherwise(0))
            ),
        )
    )
    key_conditions = [
        F.col(f"mention.{key}") == F.col(f"message.{key}")
        for key in ("url", "region", "period", "shard")
    ]
    message_time = F.col("message.event_time")
    interval = F.expr(f"INTERVAL {format_interval(tolerance)}")
    time_condition = F.col("mention.event_time").between(
        message_time - interval, message_time + interval
    )
    return (
        shifter.watermarked(left, lateness)
        .alias("mention")
        .join(
            shifter.watermarked(right, lateness).alias("message"),
            [*key_conditions, time_condition],
        )
        .select("mention.*", "msg_offset", "title", "raw_category")
        .drop("period", "shard")
        .withColumn("event_time", shifter.real("event_time"))
    )
