"""Coverage trends over time and across countries.

Window functions run only after aggregation, so each window partition has one row per half hour or
per region, regardless of how often the entity is mentioned.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions.times import shift_timestamp, to_whole_seconds, window_start
from newsvane.operators.rollup import (
    count_distinct_articles,
    coverage,
    latest_window,
    pooled_mean,
    filter_recent_mentions,
    score_totals,
    aggregate_url_sentiment,
    assign_windows,
)
from newsvane.operators.skew import (
    lookup_join,
    estimate_partition_count,
    top_n_per_group,
)
from newsvane.session import materialize
from newsvane.settings import WINDOW


def trending_entities(mentions: DataFrame, limit: int = 20) -> DataFrame:
    """Return each region's top entities by article growth, comparing the latest two windows with the prior two."""
    is_current = F.col("event_time") >= latest_window(mentions, minus=WINDOW)
    current_count = F.col("articles_now")
    previous_count = F.col("articles_before")
    growing_entities = (
        filter_recent_mentions(mentions, 3 * WINDOW)
        .select("region", "entity", "url", is_current.alias("is_now"))
        .distinct()
        .groupBy("region", "entity")
        .agg(
            F.count_if("is_now").alias("articles_now"),
            F.count_if(~F.col("is_now")).alias("articles_before"),
        )
        .where(current_count > previous_count)
        .withColumn("growth", (current_count + 1) / (previous_count + 1))
    )
    return top_n_per_group(
        growing_entities,
        ["region"],
        [F.desc("growth"), current_count.desc(), "entity"],
        limit,
    ).select("region", "entity", "place", current_count, previous_count, "growth")


def entity_bursts(
    mentions: DataFrame, lookback: int = 6, min_articles: int = 3, min_ratio: int = 3
) -> DataFrame:
    """Find windows where an entity's article count across all regions is at least ``min_ratio`` times its baseline.

    The baseline is the mean over the preceding ``lookback`` windows, including empty ones.
    """
    lookback_window = (
        Window.partitionBy("entity")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-lookback * to_whole_seconds(WINDOW), -1)
    )
    articles = F.col("articles")
    earlier_articles = F.col("earlier_articles")
    baseline = earlier_articles / lookback
    return (
        count_distinct_articles(assign_windows(mentions), "entity", "window_start")
        .withColumn(
            "earlier_articles",
            F.coalesce(F.sum(articles).over(lookback_window), F.lit(0)),
        )
        .where(
            (articles >= min_articles)
            & (articles * lookback >= earlier_articles * min_ratio)
        )
        .select(
            "entity",
            "window_start",
            "articles",
            baseline.alias("baseline"),
            ((articles - baseline) / F.sqrt(baseline + 1)).alias("burst_score"),
        )
    )


def entity_timeline(
    mentions: DataFrame, top_n: int = 10, num_windows: int = 24
) -> DataFrame:
    """Build a gap-filled time series over the latest ``num_windows`` for each region's most covered entities."""
    keys = ["region", "entity"]
    recent = assign_windows(
        filter_recent_mentions(mentions, (num_windows - 1) * WINDOW)
    )
    order_by = [F.desc("articles"), "entity"]
    top_entities = materialize(
        top_n_per_group(
            count_distinct_articles(recent, *keys), ["region"], order_by, top_n
        ).select(*keys)
    )
    top_entity_mentions = lookup_join(
        recent, top_entities, keys, lookup_rows=top_entities.count()
    )
    articles = aggregate_url_sentiment(top_entity_mentions, *keys, "window_start")
    new_article_counts = (
        articles.groupBy(*keys, "url")
        .agg(F.min("window_start").alias("window_start"))
        .groupBy(*keys, "window_start")
        .agg(F.count("*").alias("debuts"))
    )
    window_starts = F.array(
        *(shift_timestamp("newest", -offset * WINDOW) for offset in range(num_windows))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("window_start")
    return (
        top_entities.withColumn("newest", latest_window(mentions))
        .select(*keys, F.explode(window_starts).alias("window_start"))
        .join(
            coverage(articles, *keys, "window_start"), [*keys, "window_start"], "left"
        )
        .join(new_article_counts, [*keys, "window_start"], "left")
        .fillna({"articles": 0, "debuts": 0})
        .select(
            *keys,
            "window_start",
            "articles",
            F.sum("debuts").over(cumulative_window).alias("articles_so_far"),
            "avg_sentiment",
            F.last("avg_sentiment", ignorenulls=True)
            .over(cumulative_window)
            .alias("last_sentiment"),
        )
    )


def entity_spread(mentions: DataFrame) -> DataFrame:
    """For entities in multiple regions, return each region's first mention and its lag behind the earliest."""
    entity_window = Window.partitionBy("entity")
    first_seen_window = entity_window.orderBy("first_time", "region")
    first_mention = F.struct(
        F.col("event_time").alias("first_time"), F.col("url").alias("first_url")
    )
    lag_micros = F.unix_micros("first_time") - F.unix_micros(
        F.first("first_time").over(first_seen_window)
    )
    return (
        mentions.where(F.col("event_time").isNotNull())
        .groupBy("entity", "region")
        .agg(F.min(first_mention).alias("debut"))
        .select("entity", "region", "debut.*")
        .select(
            "*",
            F.row_number().over(first_seen_window).alias("place"),
            F.first("region").over(first_seen_window).alias("origin"),
            F.floor(lag_micros / 1_000_000).alias("lag_seconds"),
            F.count("*").over(entity_window).alias("regions"),
        )
        .where(F.col("regions") >= 2)
        .drop("regions")
    )


def coverage_totals(mentions: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment by region and hour, by region, by hour, and overall.

    Distinct counts are not additive, so every grain is computed from the mentions. A single scan
    pre-aggregates them per article and per entity. The result is repartitioned by URL and entity
    into bounded-size partitions before each row is expanded to one row per grain.
    """
    keys = ["region", "hour_start"]
    hourly_mentions = mentions.where(F.col("event_time").isNotNull()).withColumn(
        "hour_start", window_start("event_time", timedelta(hours=1))
    )
    distinct_cols = ["url", "entity"]
    pre_aggregated = hourly_mentions.groupingSets(
        [[*keys, col] for col in distinct_cols], *keys, *distinct_cols
    ).agg(F.count("*").alias("count"), *score_totals())
    grains = {
        "region_hour": keys,
        "region": ["region"],
        "hour": ["hour_start"],
        "all": [],
    }
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(F.when(F.lit(key in grain_keys), F.col(key)).alias(key) for key in keys),
        )
        for grain, grain_keys in grains.items()
    ]
    return (
        pre_aggregated.repartition(
            estimate_partition_count(hourly_mentions, len(grains)), *distinct_cols
        )
        .select(
            F.inline(F.array(*grain_structs)),
            *distinct_cols,
            "count",
            "score_sum",
            "score_count",
        )
        .groupBy("grain", *keys, *distinct_cols)
        .agg(
            F.sum("count").alias("count"),
            pooled_mean(F.sum("score_sum"), F.sum("score_count")).alias("sentiment"),
        )
        .groupBy("grain", *keys)
        .agg(
            F.sum(F.when(F.col("url").isNotNull(), F.col("count"))).alias(
                "mention_count"
            ),
            F.count("url").alias("articles"),
            F.count("entity").alias("entities"),
            F.avg(F.when(F.col("url").isNotNull(), F.col("sentiment"))).alias(
                "avg_sentiment"
            ),
        )
    )
