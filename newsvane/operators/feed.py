"""Select, validate and flatten nested feed documents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.text import region_language
from newsvane.settings import FIRST_RUN_SINCE


def first_link_field(field: str) -> Column:
    """Select a field of the first link (the article) in a way that allows Parquet nested column pruning."""
    return F.get(F.col(f"links.{field}"), 0)


def reject_reason() -> Column:
    """Return a document's rejection reason, or null if it is publishable. Only the first link is considered."""
    return (
        F.when(F.coalesce(F.array_size("links.body"), F.lit(0)) == 0, "no_links")
        .when(first_link_field("body").isNull(), "no_body")
        .when(first_link_field("final_url").isNull(), "no_url")
        .when(F.col("feed_region").isNull(), "no_region")
        .when(F.col("time_stamp").isNull(), "no_time")
    )


def is_publishable() -> Column:
    return reject_reason().isNull()


def get_latest_bookmark(bookmarks: DataFrame) -> str | None:
    """Return the highest document id read by any ingest run, or ``None`` before the first run."""
    return bookmarks.agg(F.max("last_id_enqueued")).first()[0]


def filter_pending_documents(
    feed: DataFrame, mark: str | None, since: datetime = FIRST_RUN_SINCE
) -> DataFrame:
    """Return the documents after the bookmark ``mark`` or, if there is none, those dated ``since`` or later.

    Both predicates compare against a literal, so they are pushed down to the scan.
    """
    if mark is None:
        return feed.where(F.col("time_stamp") >= F.lit(since))
    return feed.where(F.col("object_id") > mark)


def high_water_mark(documents: DataFrame) -> tuple[int, str | None]:
    """Return the document count and the highest document id, including invalid documents.

    Rows without an id are not counted, because a bookmark could never advance past them.
    """
    return tuple(documents.agg(F.count("object_id"), F.max("object_id")).first())


def split_malformed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into documents and malformed rows (corrupt lines or missing ids) with a ``reason``."""
    if "raw_line" not in feed.columns:
        feed = feed.withColumn("raw_line", F.lit(None).cast("string"))
    is_well_formed = F.col("raw_line").isNull() & F.col("object_id").isNotNull()
    reason = F.when(F.col("raw_line").isNull(), "no_id").otherwise("damaged")
    return feed.where(is_well_formed).drop("raw_line"), feed.where(
        ~is_well_formed
    ).withColumn("reason", reason)


def split_rejects(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into publishable documents and rejects with a ``reason``."""
    rejects = feed.withColumn("reason", reject_reason()).where(
        F.col("reason").isNotNull()
    )
    return feed.where(is_publishable()), rejects


def to_articles(documents: DataFrame) -> DataFrame:
    """Flatten documents to articles. A missing title, summary or category becomes ``''``."""
    return documents.select(
        "object_id",
        first_link_field("body").alias("body"),
        F.coalesce("title.text", F.lit("")).alias("title"),
        F.coalesce("summary.text", F.lit("")).alias("summary"),
        F.col("feed_region").alias("region"),
        F.col("time_stamp").alias("event_time"),
        F.coalesce("raw_category", F.lit("")).alias("raw_category"),
        first_link_field("final_url").alias("url"),
    )


def extract_article_bodies(feed: DataFrame) -> DataFrame:
    """Return ``object_id``, ``lang`` and ``body`` for each document that has a body, valid or not."""
    return feed.select(
        "object_id",
        region_language("feed_region").alias("lang"),
        first_link_field("body").alias("body"),
    ).where(F.col("body").isNotNull())


def newest_crawls(feed: DataFrame, **fields: Column) -> DataFrame:
    """Deduplicate the feed by ``url``, returning the given fields from the latest crawl."""
    selected_fields = F.struct(*(column.alias(name) for name, column in fields.items()))
    return (
        feed.where(first_link_field("final_url").isNotNull())
        .groupBy(first_link_field("final_url").alias("url"))
        .agg(F.max_by(selected_fields, "object_id").alias("crawl"))
        .select("url", "crawl.*")
    )
