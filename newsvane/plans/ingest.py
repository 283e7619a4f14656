"""Plans for feed-to-topic ingestion and data quality checks on the feed and topic."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.jobs.archive import ArticleArchive
from newsvane.jobs.ingest import Ingest
from newsvane.operators import articles, feed_audit
from newsvane.operators.feed import get_latest_bookmark, split_rejects
from newsvane.session import materialize_to_parquet, new_work_dir
from newsvane.sources.feed import read_feed
from newsvane.sources.tables import read_table
from newsvane.sources.topics import FileTopic
from newsvane.streaming.replay import split_at_timestamps

FIRST_LOAD_END = datetime(2018, 8, 8, 6, tzinfo=timezone.utc)


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the documents added since the last bookmark and return the messages."""
    folder = new_work_dir(spark, "ingest")
    job = Ingest(spark, folder)
    read_table(spark, data_dir, "feed_bookmarks").write.parquet(job.bookmarks.path)
    return _ingest_and_read_messages(
        job, read_table(spark, data_dir, "feed_documents"), folder
    )


def ingest_feed_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from a JSON export of the feed, with no existing bookmark log."""
    folder = new_work_dir(spark, "first-ingest")
    read_table(spark, data_dir, "feed_documents").write.json(f"{folder}/export")
    return _ingest_and_read_messages(
        Ingest(spark, folder), read_feed(spark, f"{folder}/export", "json"), folder
    )


def _ingest_and_read_messages(job: Ingest, feed: DataFrame, folder: str) -> DataFrame:
    topic = FileTopic(feed.sparkSession, f"{folder}/topic")
    job.run(feed, topic)
    return articles.parse_messages(topic.read()).select(
        "object_id",
        "topic",
        F.col("msg_key").cast("string"),
        "article.body",
        "article.title",
        "article.summary",
        "article.region",
        F.col("article.timestamp").alias("time_text"),
        F.col("article.rawCategory").alias("raw_category"),
        "article.url",
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed documents and return their rejection reasons."""
    _, rejects = split_rejects(read_table(spark, data_dir, "feed_documents"))
    return feed_audit.describe_rejects(
        materialize_to_parquet(rejects, "feed-quarantine")
    )


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bookmark, backlog size and high-water mark for the next ingest run."""
    bookmark = get_latest_bookmark(read_table(spark, data_dir, "feed_bookmarks"))
    return feed_audit.summarize_backlog(
        read_table(spark, data_dir, "feed_documents"), bookmark
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed quality metrics by country and outlet."""
    return feed_audit.compute_health_metrics(
        read_table(spark, data_dir, "feed_documents")
    )


def unpublished_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents at or before the bookmark whose articles are missing from the topic."""
    return feed_audit.find_unpublished_documents(
        read_table(spark, data_dir, "feed_documents"),
        get_latest_bookmark(read_table(spark, data_dir, "feed_bookmarks")),
        read_table(spark, data_dir, "news_messages", spread=True),
    )


def bookmark_gap_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents inserted while an ingest run was in progress."""
    return feed_audit.find_bookmark_gaps(
        read_table(spark, data_dir, "feed_documents"),
        read_table(spark, data_dir, "feed_bookmarks"),
    )


def decode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed article rows with a language column."""
    decoded = articles.decode_articles(
        read_table(spark, data_dir, "news_messages", spread=True)
    )
    return decoded.select("msg_offset", *articles.ARTICLE_COLUMNS, "lang")


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store messages that extraction cannot process for later replay and return their rejection reasons."""
    dead_letters = articles.dead_letters(
        read_table(spark, data_dir, "news_messages", spread=True)
    )
    value_bytes = F.coalesce(F.length("msg_value"), F.lit(0)).cast("bigint")
    return materialize_to_parquet(dead_letters, "dead-letters").select(
        "msg_offset", "reason", value_bytes.alias("value_bytes"), "appended_at"
    )


def article_archive_upsert(
    spark: SparkSession, data_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Archive the latest version of each article with an initial load followed by an incremental upsert."""
    archive = ArticleArchive(spark, new_work_dir(spark, "archive"))
    messages = read_table(spark, data_dir, "news_messages", spread=True)
    for batch_index, batch in enumerate(
        split_at_timestamps(messages, "appended_at", [first_load_end])
    ):
        archive.merge(batch, f"load-{batch_index}")
    return archive.read()
