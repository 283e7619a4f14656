"""Compare entity sentiment over time and across articles, countries and outlets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions.text import outlet
from newsvane.operators.rollup import coverage, aggregate_url_sentiment, assign_windows
from newsvane.operators.skew import aggregate_with_median, lookup_join
from newsvane.session import materialize


def _round_score(score: Column) -> Column:
    """Round a score so that floating-point summation error does not affect threshold comparisons."""
    return F.round(score, 9)


def sentiment_swings(
    mentions: DataFrame, min_articles: int = 2, min_swing: float = 0.25
) -> DataFrame:
    """Find sentiment changes of at least ``min_swing`` between successive windows per region and entity.

    Windows with fewer than ``min_articles`` articles are skipped.
    """
    keys = ["region", "entity", "window_start"]
    lag_window = Window.partitionBy("region", "entity").orderBy("window_start")
    return (
        coverage(aggregate_url_sentiment(assign_windows(mentions), *keys), *keys)
        .where(F.col("articles") >= min_articles)
        .withColumn("previous_start", F.lag("window_start").over(lag_window))
        .withColumn("previous_sentiment", F.lag("avg_sentiment").over(lag_window))
        .withColumn("swing", F.col("avg_sentiment") - F.col("previous_sentiment"))
        .where(_round_score(F.abs("swing")) >= min_swing)
    )


def compute_polarization(mentions: DataFrame, min_articles: int = 2) -> DataFrame:
    """Return article counts by polarity and the sentiment median and standard deviation per region and entity."""
    keys = ["region", "entity"]
    # A hash of the URL is enough to distribute a hot entity's articles across tasks.
    articles = materialize(
        aggregate_url_sentiment(mentions, *keys).withColumn("url", F.hash("url"))
    )
    rounded_sentiment = F.col("leaning")
    count_exprs = {
        "articles": F.count("*"),
        "favourable": F.count_if(rounded_sentiment > 0),
        "neutral": F.count_if(rounded_sentiment == 0),
        "unfavourable": F.count_if(rounded_sentiment < 0),
    }
    stats = aggregate_with_median(
        articles.withColumn("leaning", _round_score(F.col("sentiment"))),
        keys,
        "sentiment",
        "median_sentiment",
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.stddev_pop("sentiment").alias("spread"),
    )
    filtered_stats = stats.where(F.col("articles") >= min_articles)
    return filtered_stats.select(*keys, *count_exprs, "median_sentiment", "spread")


def cross_country_sentiment(mentions: DataFrame) -> DataFrame:
    """Compare each region's average sentiment for an entity with the mean of the other regions' averages."""
    entity_window = Window.partitionBy("entity")
    region_avg = F.col("avg_sentiment")
    return (
        coverage(
            aggregate_url_sentiment(mentions, "entity", "region"), "entity", "region"
        )
        .withColumn("other_regions", F.count("*").over(entity_window) - 1)
        .withColumn(
            "others_sentiment",
            F.try_divide(
                F.sum(region_avg).over(entity_window) - region_avg, "other_regions"
            ),
        )
        .where(F.col("other_regions") > 0)
        .withColumn("gap", region_avg - F.col("others_sentiment"))
    )


def outlet_slant(mentions: DataFrame, min_articles: int = 2) -> DataFrame:
    """Compare each outlet's average sentiment for an entity with the average over all other outlets' articles."""
    outlet_totals = (
        aggregate_url_sentiment(mentions.where(F.col("url").contains("://")), "entity")
        .groupBy(outlet("url").alias("outlet"), "entity")
        .agg(F.count("*").alias("articles"), F.sum("sentiment").alias("total"))
    )
    entity_totals = outlet_totals.groupBy("entity").agg(
        F.count("*").alias("outlets"),
        F.sum("articles").alias("all_articles"),
        F.sum("total").alias("all_total"),
    )
    other_articles = F.col("all_articles") - F.col("articles")
    outlet_avg = F.col("total") / F.col("articles")
    others_avg = (F.col("all_total") - F.col("total")) / other_articles
    eligible_outlets = outlet_totals.where(F.col("articles") >= min_articles)
    return (
        lookup_join(eligible_outlets, entity_totals, ["entity"], size="outlets")
        .where(other_articles >= min_articles)
        .select(
            "outlet",
            "entity",
            "articles",
            other_articles.alias("other_articles"),
            outlet_avg.alias("avg_sentiment"),
            others_avg.alias("others_sentiment"),
            (outlet_avg - others_avg).alias("slant"),
        )
    )
