"""Enrich mentions with categories and headlines from the feed.

Mentions are first reduced to one row per entity and article, and the feed is deduplicated to the
latest crawl of each URL, so duplicate documents never cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.text import normalize_category
from newsvane.operators.feed import newest_crawls
from newsvane.operators.rollup import REPORT_KEY, coverage, aggregate_url_sentiment
from newsvane.operators.skew import SHARD, KeyPartitionedRows, lookup_join


def build_category_report(mentions: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate coverage and sentiment per news category and entity; ``''`` is the unknown category."""
    categories = newest_crawls(feed, category=normalize_category("raw_category"))
    by_url = KeyPartitionedRows(
        mentions.select("url", "entity", "sentiment"), "url", split_by="entity"
    )
    articles = by_url.left_join(
        aggregate_url_sentiment(by_url.rows, SHARD, "entity"), categories
    )
    return coverage(articles.fillna({"category": ""}), "category", "entity")


def headline_prominence(mentions: DataFrame, feed: DataFrame) -> DataFrame:
    """Count how many of each entity's crawled articles also mention it in the title or summary."""
    headlines = newest_crawls(
        feed, title=F.col("title.text"), summary=F.col("summary.text")
    )
    entity = F.col("entity")
    return (
        lookup_join(mentions.select("entity", "url").distinct(), headlines, ["url"])
        .groupBy("entity")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.col("title").contains(entity)).alias("in_title"),
            F.count_if(F.col("summary").contains(entity)).alias("in_summary"),
        )
        .withColumn("title_share", F.col("in_title") / F.col("articles"))
    )


def find_extreme_headlines(articles: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the highest- and lowest-sentiment article of each report entity with at least two articles."""

    def min_article_by(score: Column) -> Column:
        return F.min(F.struct(F.round(score, 9).alias("score"), "url", "sentiment"))

    extremes = (
        articles.groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("value"),
            min_article_by(-F.col("sentiment")).alias("best"),
            min_article_by(F.col("sentiment")).alias("worst"),
        )
        .where(F.col("value") >= 2)
        .unpivot(list(REPORT_KEY), ["best", "worst"], "side", "article")
        .select(*REPORT_KEY, "side", "article.url", "article.sentiment")
    )
    with_titles = lookup_join(
        extremes, newest_crawls(feed, title=F.col("title.text")), ["url"], "left"
    )
    return with_titles.groupBy(*REPORT_KEY).agg(
        *(
            F.max(F.when(F.col("side") == side, F.col(field))).alias(f"{side}_{field}")
            for side in ("best", "worst")
            for field in ("url", "sentiment", "title")
        )
    )
