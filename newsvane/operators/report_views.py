"""Views of the current report: top entities, article listings, and names merged by spelling or alias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions.spelling import spelling_key
from newsvane.operators.gazetteer import resolve_canonical_names
from newsvane.operators.rollup import (
    REPORT_KEY,
    pooled_mean,
    filter_recent_mentions,
    score_totals,
)
from newsvane.operators.skew import lookup_join, with_row_number, top_n_per_group
from newsvane.session import materialize


def top_entities(articles: DataFrame, limit: int = 50) -> DataFrame:
    """Return each country's top entities by article count, with the share of its articles that mention them."""
    # Grouping sets give both levels in one scan. The null-name row holds the country total and ranks first.
    is_total = F.col("name").isNull()
    order_by = [F.col("name").isNotNull(), F.desc("value"), "name"]
    metrics = (
        articles.groupingSets([REPORT_KEY, ["country", "url"]], *REPORT_KEY, "url")
        .agg(F.count("*").alias("count"), F.avg("sentiment").alias("mean"))
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum(F.when(is_total, 1).otherwise(F.col("count"))).alias("value"),
            F.max("mean").alias("avg_sentiment"),
        )
    )
    article_share = F.col("value") / F.max("value").over(Window.partitionBy("country"))
    return (
        top_n_per_group(metrics, ["country"], order_by, limit + 1)
        .withColumns({"place": F.col("place") - 1, "article_share": article_share})
        .where(F.col("place") > 0)
        .select(*REPORT_KEY, "place", "value", "avg_sentiment", "article_share")
    )


def number_articles(articles: DataFrame) -> DataFrame:
    """Add ``article_no``, a 1-based row number within each country and name, ordered by ascending URL."""
    return with_row_number(articles, REPORT_KEY, ["url"], "article_no")


def sample_articles(articles: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """Take a uniform, deterministic sample of each entity's articles by keeping the smallest hashes."""
    urls = articles.select(*REPORT_KEY, "url")
    sample_hash = F.xxhash64(F.lit(seed), *REPORT_KEY, "url")
    totals = urls.groupBy(*REPORT_KEY).agg(F.count("*").alias("value"))
    sample = top_n_per_group(urls, REPORT_KEY, [sample_hash, "url"], size).drop("place")
    return sample.join(totals, list(REPORT_KEY))


def spelling_merged_report(mentions: DataFrame) -> DataFrame:
    """Build the report by ``name_key``, using the country's most frequent spelling as the name."""
    scores = _aggregate_scores_by_spelling(mentions).withColumn(
        "name_key", spelling_key("entity")
    )
    return _build_merged_report(scores, "name_key").select(
        "country",
        "name_key",
        F.col("commonest").alias("name"),
        "spellings",
        "value",
        "avg_sentiment",
    )


def build_alias_resolved_report(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build the report by canonical name. Unmatched entities and those in redirect cycles keep their names."""
    scores = lookup_join(
        _aggregate_scores_by_spelling(mentions),
        resolve_canonical_names(gazetteer),
        ["entity"],
        "left",
    )
    resolved_scores = scores.withColumn("name", F.coalesce("name", "entity"))
    return _build_merged_report(resolved_scores, "name").drop("commonest")


def _aggregate_scores_by_spelling(mentions: DataFrame) -> DataFrame:
    return (
        filter_recent_mentions(mentions)
        .groupBy(F.col("region").alias("country"), "entity", "url")
        .agg(*score_totals(), F.count("*").alias("mention_count"))
    )


def _build_merged_report(scores: DataFrame, merge_key: str) -> DataFrame:
    """Aggregate by ``merge_key`` instead of entity, counting an article with multiple spellings once."""
    group_keys = ["country", merge_key]
    scores = materialize(scores)
    spellings = (
        scores.groupBy(*group_keys, "entity")
        .agg((-F.sum("mention_count")).alias("rarity"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.struct("rarity", "entity")).entity.alias("commonest"),
            F.count("*").alias("spellings"),
        )
    )
    report = (
        scores.groupBy(*group_keys, "url")
        .agg(pooled_mean(F.sum("score_sum"), F.sum("score_count")).alias("sentiment"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("value"), F.avg("sentiment").alias("avg_sentiment"))
    )
    return spellings.join(report, group_keys)
