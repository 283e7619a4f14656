"""Exact coverage metrics for event-time windows, computed directly on the mention stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.functions.times import format_interval
from newsvane.operators.rollup import (
    pooled_mean,
    score_totals,
    compute_sliding_coverage,
)
from newsvane.settings import LATENESS, WINDOW
from newsvane.streaming.event_clock import EventTimeShifter


def aggregate_coverage_by_window(
    mentions_df: DataFrame,
    size: timedelta = WINDOW,
    slide: timedelta | None = None,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Aggregate mention counts, distinct articles and sentiment by window, region and entity.

    A window is emitted once and its state evicted when the latest event time is ``lateness`` past
    its end; rows arriving after that are dropped. Streaming does not support distinct counts, so
    one aggregation reduces mentions to articles and a second counts them. The first is keyed by
    URL, which also mitigates skew by spreading a hot entity across partitions.

    Batch input returns all windows and needs no state. Streaming state stores an article once per
    window, so use ``SlidingReport`` for overlapping windows.
    """
    if not mentions_df.isStreaming:
        return compute_sliding_coverage(mentions_df, size, slide or size)
    shifter = EventTimeShifter(slide or size)
    window = F.window(
        "event_time", format_interval(size), format_interval(slide or size)
    )
    return (
        shifter.watermarked(mentions_df, lateness)
        .groupBy(window, "region", "entity", "url")
        .agg(F.count("*").alias("mention_count"), *score_totals())
        .groupBy("window", "region", "entity")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            F.count("*").alias("articles"),
            F.sum("score_sum").alias("score_sum"),
            F.avg(pooled_mean(F.col("score_sum"), F.col("score_count"))).alias(
                "avg_sentiment"
            ),
        )
        .withColumns(
            {
                "window_start": shifter.real("window.start"),
                "window_end": shifter.real("window.end"),
            }
        )
        .drop("window")
    )
