"""Article archive that stores the latest version of each URL published to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.operators.articles import parse_valid_articles
from newsvane.sources.stored import UpsertTable

ARCHIVE_SCHEMA = """
    url string, msg_offset bigint, event_time timestamp, region string, title string, body string,
    first_event_time timestamp, deliveries bigint
"""

_VERSION_COLUMNS = ("msg_offset", "event_time", "region", "title", "body")


class ArticleArchive:
    """Archive whose upsert cost depends only on the load size. ``table.compact()`` speeds up reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, ARCHIVE_SCHEMA, combine=_get_latest_versions
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, messages: DataFrame, load_id: str) -> None:
        """Upsert articles by URL. Idempotent for a given ``load_id``.

        The latest version by event time, then offset, is kept, so loads can arrive in any order.
        """
        updates = (
            parse_valid_articles(messages)
            .dropna(subset=["url", "event_time"])
            .select("url", *_VERSION_COLUMNS)
            .withColumns(
                {"first_event_time": F.col("event_time"), "deliveries": F.lit(1)}
            )
        )
        self.table.upsert(_get_latest_versions(updates), load_id)


def _get_latest_versions(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("url")
        .agg(
            F.max_by(
                F.struct(*_VERSION_COLUMNS), F.struct("event_time", "msg_offset")
            ).alias("version"),
            F.min("first_event_time").alias("first_event_time"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("url", "version.*", "first_event_time", "deliveries")
    )
