"""Data quality checks for mentions: late data, future-dated rows, and packed-format round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.functions.packed import SEPARATOR, pack_mention, unpack_mention
from newsvane.functions.times import to_whole_seconds
from newsvane.operators.rollup import assign_windows
from newsvane.operators.skew import with_preceding_max
from newsvane.settings import WINDOW

WATERMARK_DELAYS_MINUTES = (0, 5, 15, 30, 60, 120)


def lateness_tradeoff(
    mentions: DataFrame, delays_minutes: Sequence[int] = WATERMARK_DELAYS_MINUTES
) -> DataFrame:
    """Count the mentions each region would drop as late under each watermark delay.

    A mention is dropped if its window had closed when it arrived, meaning that the maximum event
    time of earlier arrivals (``front``) was past the window's end by at least the delay.
    """
    arrivals = (
        assign_windows(mentions)
        .groupBy("arrived_at", "region", "window_start")
        .agg(F.count("*").alias("count"), F.max("event_time").alias("event_time"))
    )
    lateness_seconds = (
        F.unix_seconds("front")
        - F.unix_seconds("window_start")
        - to_whole_seconds(WINDOW)
    )
    dropped_counts = [
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.sum(
                F.when(lateness_seconds >= minutes * 60, F.col("count")).otherwise(0)
            ).alias("lost"),
        )
        for minutes in delays_minutes
    ]
    return (
        with_preceding_max(arrivals, "arrived_at", "event_time", "front")
        .groupBy("region")
        .agg(
            F.sum("count").alias("mention_count"),
            F.array(*dropped_counts).alias("losses"),
        )
        .select("region", "mention_count", F.inline("losses"))
        .select(
            "region",
            "delay_minutes",
            "mention_count",
            "lost",
            (F.col("lost") / F.col("mention_count")).alias("lost_share"),
        )
    )


def future_dated_articles(mentions: DataFrame) -> DataFrame:
    """Find articles dated after their first arrival, flagging those that advanced the maximum event time.

    Any earlier arrival with an equal or later event time is itself future-dated, so the running
    maximum only needs to be computed over this small subset.
    """
    event_time = F.col("event_time")
    future_dated = (
        mentions.where(event_time.isNotNull())
        .groupBy("url", "region", "event_time")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.count("*").alias("mention_count"),
        )
        .where(event_time > F.col("first_arrival"))
    )
    return with_preceding_max(
        future_dated, "first_arrival", "event_time", "front"
    ).select(
        "url",
        "region",
        "event_time",
        "first_arrival",
        ((F.unix_micros(event_time) - F.unix_micros("first_arrival")) / 1e6).alias(
            "ahead_seconds"
        ),
        "mention_count",
        F.coalesce(event_time > F.col("front"), F.lit(True)).alias("moved_front"),
    )


def find_round_trip_failures(mentions: DataFrame) -> DataFrame:
    """Return the distinct mentions that fail a pack/unpack round trip, with their unpacked values."""
    entity = F.col("entity")
    sentiment = F.col("sentiment")
    url = F.col("url")
    has_separator_conflict = (
        entity.contains(SEPARATOR) | entity.endswith("-") | url.contains(SEPARATOR)
    )
    unpacked = F.col("back")
    return (
        mentions.where(sentiment.isNotNull() & has_separator_conflict)
        .groupBy(entity, sentiment, url)
        .agg(F.count("*").alias("mention_count"))
        .withColumn("back", unpack_mention(pack_mention(entity, sentiment, url)))
        .where(~unpacked.eqNullSafe(F.struct(entity, sentiment, url)))
        .select(
            entity,
            sentiment,
            url,
            unpacked.entity.alias("entity_back"),
            unpacked.sentiment.alias("sentiment_back"),
            unpacked.url.eqNullSafe(url).alias("url_intact"),
            "mention_count",
        )
    )
