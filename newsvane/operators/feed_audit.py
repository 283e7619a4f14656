"""Backlog, reconciliation and data quality checks on the feed, for use before and after ingest runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.text import outlet
from newsvane.functions.times import object_id_to_epoch_seconds
from newsvane.operators.articles import parse_valid_articles
from newsvane.operators.feed import (
    first_link_field,
    is_publishable,
    filter_pending_documents,
)
from newsvane.operators.skew import aggregate_with_median, lookup_join


def summarize_backlog(feed: DataFrame, mark: str | None) -> DataFrame:
    """Return a one-row summary of the next ingest run's pending documents and resulting bookmark."""
    return filter_pending_documents(feed, mark).agg(
        F.lit(mark).cast("string").alias("mark"),
        F.count("*").alias("pending"),
        F.count_if(is_publishable()).alias("publishable"),
        F.max("object_id").alias("high_water_mark"),
        F.min("time_stamp").alias("oldest_time"),
        F.max("time_stamp").alias("newest_time"),
    )


def describe_rejects(rejects: DataFrame) -> DataFrame:
    """Return each document's rejection reason and whether a later link would be a usable fallback."""
    fallback_links = F.filter(
        "links",
        lambda link, index: (index > 0)
        & link.body.isNotNull()
        & link.final_url.isNotNull(),
    )
    has_fallback = F.coalesce(F.array_size(fallback_links) > 0, F.lit(False))
    return rejects.select(
        "object_id", "feed_region", "reason", has_fallback.alias("later_link_usable")
    )


def find_unpublished_documents(
    feed: DataFrame, mark: str | None, messages: DataFrame
) -> DataFrame:
    """Return the publishable documents up to ``mark`` whose URL does not appear in any valid message."""
    expected_documents = (
        filter_pending_documents(feed, mark=None)
        .where((F.col("object_id") <= F.lit(mark)) & is_publishable())
        .select(
            "object_id",
            first_link_field("final_url").alias("url"),
            "feed_region",
            "time_stamp",
        )
    )
    published_urls = parse_valid_articles(messages).select("url").distinct()
    return lookup_join(expected_documents, published_urls, ["url"], "left_anti").select(
        *expected_documents.columns
    )


def find_bookmark_gaps(feed: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Return the documents inserted between a run's last read and its bookmark write.

    A consumer that resumes from the bookmark row's own id skips these documents. Ids start with a
    timestamp, so the range join is implemented as an equi-join on 4,096-second buckets.
    """

    def time_bucket(id_column: str) -> Column:
        return F.shiftright(object_id_to_epoch_seconds(id_column), 12)

    gaps = bookmarks.where(F.col("last_id_enqueued") < F.col("bookmark_id")).withColumn(
        "period",
        F.explode(
            F.sequence(time_bucket("last_id_enqueued"), time_bucket("bookmark_id"))
        ),
    )
    object_id = F.col("object_id")
    return (
        feed.select(object_id, is_publishable().alias("publishable"))
        .withColumn("period", time_bucket("object_id"))
        .join(gaps, "period")
        .where(
            (object_id > F.col("last_id_enqueued")) & (object_id < F.col("bookmark_id"))
        )
        .groupBy("object_id")
        .agg(
            F.min("bookmark_id").alias("bookmark_id"),
            F.timestamp_seconds(object_id_to_epoch_seconds("object_id")).alias(
                "stored_at"
            ),
            F.max("publishable").alias("publishable"),
        )
    )


def compute_health_metrics(feed: DataFrame) -> DataFrame:
    """Compute validity, missing-field and distinct URL counts and median crawl delay per region and outlet."""

    def is_missing(column: str) -> Column:
        return F.coalesce(column, F.lit("")) == ""

    count_conditions = {
        "documents": F.lit(True),
        "valid": is_publishable(),
        "no_title": is_missing("title.text"),
        "no_summary": is_missing("summary.text"),
        "no_category": is_missing("raw_category"),
    }
    documents = feed.withColumns(
        {
            "outlet": outlet(first_link_field("final_url")),
            "delay": object_id_to_epoch_seconds("object_id")
            - F.unix_seconds("time_stamp"),
        }
    )
    return aggregate_with_median(
        documents,
        ["feed_region", "outlet"],
        "delay",
        "median_delay",
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.count_distinct(first_link_field("final_url")).alias("distinct_urls"),
    )
