"""Aggregate mentions into the per-country entity report.

Two rules apply throughout. Coverage counts distinct articles, not mentions. Sentiment is the mean
of per-article means, so a live blog has the same weight as a short article.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.times import shift_timestamp, window_start
from newsvane.operators.skew import (
    TASK,
    repartition_with_task_id,
    summary_join,
    estimate_partition_count,
)
from newsvane.settings import RETENTION, WINDOW

REPORT_KEY = ("country", "name")
STATE_KEY = ("window_start", "region", "entity", "url")

_REPORT_COLUMN_MAPPING = {"region": "country", "entity": "name"}


def assign_windows(mentions: DataFrame) -> DataFrame:
    """Add ``window_start``, dropping mentions with a null event time."""
    timestamped_mentions = mentions.where(F.col("event_time").isNotNull())
    return timestamped_mentions.withColumn("window_start", window_start("event_time"))


def latest_window(df: DataFrame, minus: timedelta = timedelta(0)) -> Column:
    """Return the latest window start across regions, less ``minus``, as a scalar subquery for filter pushdown."""
    return df.agg(shift_timestamp(window_start(F.max("event_time")), -minus)).scalar()


def filter_recent_mentions(
    mentions: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Keep mentions whose window starts at most ``retention`` before the latest across all regions.

    The cutoff uses event time, not wall-clock time, and countries with no recent mentions are dropped.
    """
    return mentions.where(
        F.col("event_time") >= latest_window(mentions, minus=retention)
    )


def rename_to_report_columns(df: DataFrame) -> DataFrame:
    """Rename ``region`` to ``country`` and ``entity`` to ``name`` to match the report schema."""
    return df.withColumnsRenamed(_REPORT_COLUMN_MAPPING)


def mean_score() -> Column:
    """Return an article's ``sentiment``: the mean of its non-null scores, or 0 if there are none."""
    return F.coalesce(F.avg("sentiment"), F.lit(0.0)).alias("sentiment")


def pooled_mean(score_sum: Column, score_count: Column) -> Column:
    """Compute the mean score from a sum and a count, or 0 if there are no scores."""
    return F.coalesce(F.try_divide(score_sum, score_count), F.lit(0.0))


def score_totals() -> tuple[Column, Column]:
    """Return the partial aggregates ``score_sum`` and ``score_count``, for computing pooled means."""
    return (
        F.coalesce(F.sum("sentiment"), F.lit(0.0)).alias("score_sum"),
        F.count("sentiment").alias("score_count"),
    )


def aggregate_url_sentiment(mentions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per key and ``url`` with the article's mean ``sentiment``."""
    return mentions.groupBy(*keys, "url").agg(mean_score())


def coverage(
    articles: DataFrame, *keys: Column | str, count_as: str = "articles"
) -> DataFrame:
    """Compute the article count and ``avg_sentiment`` per key."""
    return articles.groupBy(*keys).agg(
        F.count("*").alias(count_as), F.avg("sentiment").alias("avg_sentiment")
    )


def count_distinct_articles(mentions: DataFrame, *keys: str) -> DataFrame:
    """Count distinct URLs per key as ``articles``."""
    return mentions.groupBy(*keys).agg(F.count_distinct("url").alias("articles"))


def report_articles(mentions: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Return the current report's article-level rows: ``country``, ``name``, ``url`` and ``sentiment``."""
    return aggregate_url_sentiment(
        rename_to_report_columns(filter_recent_mentions(mentions, retention)),
        *REPORT_KEY,
    )


def build_flat_report(articles: DataFrame) -> DataFrame:
    """Compute the article count (``value``) and ``avg_sentiment`` for each country and name."""
    return coverage(articles, *REPORT_KEY, count_as="value")


def entity_report(mentions: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Report the article count and mean sentiment per country and entity over the retained windows."""
    return build_flat_report(report_articles(mentions, retention))


def aggregate_window_url_scores(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions into rollup state without evicting any windows."""
    return assign_windows(mentions).groupBy(*STATE_KEY).agg(*score_totals())


def scores_to_state(scores: DataFrame) -> DataFrame:
    """Convert individual scores to state rows for :func:`merge_state`."""
    return scores.select(
        *STATE_KEY,
        F.col("sentiment").alias("score_sum"),
        F.lit(1).cast("bigint").alias("score_count"),
    )


def merge_state(
    state: DataFrame, delta: DataFrame, retention: timedelta | None = None
) -> DataFrame:
    """Add ``delta`` to ``state``; ``outcome`` marks each key as inserted, updated or unchanged.

    If ``retention`` is set, windows that would be expired after the merge are evicted before the shuffle.
    """
    combined = state.withColumn("is_new", F.lit(False)).unionByName(
        delta.withColumn("is_new", F.lit(True))
    )
    if retention is not None:
        combined = evict_expired_windows(combined, retention)
    return combined.groupBy(*STATE_KEY).agg(
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_count").alias("score_count"),
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "updated")
        .otherwise("unchanged")
        .alias("outcome"),
    )


def evict_expired_windows(
    state: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Evict the windows that start strictly more than ``retention`` before the latest one."""
    cutoff = state.agg(shift_timestamp(F.max("window_start"), -retention)).scalar()
    return state.where(F.col("window_start") >= cutoff)


def merge_windows(state: DataFrame) -> DataFrame:
    """Aggregate each article's scores across the windows in ``state`` into article-level report rows."""
    sentiment = pooled_mean(F.sum("score_sum"), F.sum("score_count")).alias("sentiment")
    return (
        rename_to_report_columns(state)
        .groupBy(*REPORT_KEY, "url")
        .agg(sentiment, F.sum("score_count").alias("score_count"))
    )


def summarize_retention_by_country(
    mentions: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Count each region's retained and evicted windows and mentions, and flag whether it stays ``active``."""
    is_retained = F.col("window_start") >= shift_timestamp("latest_window", -retention)
    return (
        assign_windows(mentions)
        .groupBy("region", "window_start")
        .count()
        .withColumn("latest_window", latest_window(mentions))
        .groupBy("region", "latest_window")
        .agg(
            F.max("window_start").alias("own_latest_window"),
            F.count_if(is_retained).alias("kept_windows"),
            F.count_if(~is_retained).alias("evicted_windows"),
            F.sum(F.when(is_retained, F.col("count")).otherwise(0)).alias(
                "kept_mentions"
            ),
            F.sum(F.when(is_retained, 0).otherwise(F.col("count"))).alias(
                "evicted_mentions"
            ),
            F.bool_or(is_retained).alias("active"),
        )
    )


def compute_sliding_coverage(
    mentions: DataFrame, size: timedelta, slide: timedelta
) -> DataFrame:
    """Compute mention count, distinct articles and sentiment per region and entity over sliding windows.

    Each mention is shuffled once, then exploded into its windows within a bounded-size partition.
    Partial aggregates for adjacent windows are then shuffled together so that they compress well.
    """
    timestamped_mentions = mentions.where(F.col("event_time").isNotNull())
    windows_per_mention = math.ceil(size / slide)
    num_partitions = estimate_partition_count(timestamped_mentions, windows_per_mention)

    def floor_timestamp(time_col: str, interval: timedelta) -> Column:
        return F.timestamp_micros(
            F.unix_micros(time_col)
            - F.pmod(F.unix_micros(time_col), interval // timedelta.resolution)
        )

    window_starts = F.array(
        *(
            shift_timestamp(floor_timestamp("event_time", slide), -offset * slide)
            for offset in range(windows_per_mention)
        )
    )
    window_end = shift_timestamp("window_start", size)
    group_keys = ("window_start", "region", "entity")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("mention_count", "articles", "score_sum", "sentiment")
    ]
    return (
        repartition_with_task_id(
            timestamped_mentions, num_partitions, "region", "entity", "url"
        )
        .withColumn("window_start", F.explode(window_starts))
        .where(F.col("event_time") < window_end)
        .groupBy(TASK, *group_keys, "url")
        .agg(F.count("*").alias("mention_count"), *score_totals())
        .withColumns(
            {
                "articles": F.lit(1),
                "sentiment": pooled_mean(F.col("score_sum"), F.col("score_count")),
            }
        )
        .groupBy(TASK, *group_keys)
        .agg(*sum_exprs)
        .withColumn(
            "period", floor_timestamp("window_start", windows_per_mention * size)
        )
        .repartition(num_partitions, "period", "region", "entity")
        .groupBy("period", *group_keys)
        .agg(*sum_exprs)
        .select(
            "region",
            "entity",
            "mention_count",
            "articles",
            "score_sum",
            (F.col("sentiment") / F.col("articles")).alias("avg_sentiment"),
            "window_start",
            window_end.alias("window_end"),
        )
    )


def report_history(mentions: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Build a report snapshot ``as_of`` every window in which any region has a mention."""
    lookback = retention // WINDOW * WINDOW
    reports = rename_to_report_columns(
        compute_sliding_coverage(mentions, lookback + WINDOW, WINDOW)
    ).select(
        shift_timestamp("window_start", lookback).alias("as_of"),
        *REPORT_KEY,
        F.col("articles").alias("value"),
        "avg_sentiment",
    )
    non_empty_windows = (
        assign_windows(mentions).select(F.col("window_start").alias("as_of")).distinct()
    )
    return summary_join(reports, non_empty_windows, ["as_of"])


def build_previous_report(
    mentions: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Build the report as of one window before the latest."""
    previous_mentions = filter_recent_mentions(mentions, retention + WINDOW).where(
        F.col("event_time") < latest_window(mentions)
    )
    return build_flat_report(
        aggregate_url_sentiment(
            rename_to_report_columns(previous_mentions), *REPORT_KEY
        )
    )


def compute_report_changes(
    mentions: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Compute the inserts, updates and deletes from :func:`build_previous_report` to the current report.

    Only entities in the newly added window or the newly evicted window can change.
    """
    snapshot_filters = {
        "old": F.col("event_time") < F.col("newest"),
        "new": F.col("event_time") >= shift_timestamp("newest", -retention),
    }

    def compute_article_sentiment(in_snapshot: Column) -> Column:
        mean = F.coalesce(F.avg(F.when(in_snapshot, F.col("sentiment"))), F.lit(0.0))
        return F.when(F.bool_or(in_snapshot), mean)

    articles = (
        rename_to_report_columns(filter_recent_mentions(mentions, retention + WINDOW))
        .withColumn("newest", latest_window(mentions))
        .groupBy(*REPORT_KEY, "url")
        .agg(
            *(
                compute_article_sentiment(in_snapshot).alias(snapshot)
                for snapshot, in_snapshot in snapshot_filters.items()
            ),
            F.bool_or(snapshot_filters["old"] != snapshot_filters["new"]).alias(
                "touched"
            ),
        )
    )
    change_type = (
        F.when(F.count("old") == 0, "insert")
        .when(F.count("new") == 0, "delete")
        .otherwise("update")
    )
    metrics = [
        metric
        for snapshot in snapshot_filters
        for metric in (
            F.nullif(F.count(snapshot), F.lit(0)).alias(f"{snapshot}_value"),
            F.avg(snapshot).alias(f"{snapshot}_sentiment"),
        )
    ]
    return (
        articles.groupBy(*REPORT_KEY)
        .agg(
            change_type.alias("change_type"),
            *metrics,
            F.bool_or("touched").alias("touched"),
        )
        .where("touched")
        .drop("touched")
    )
