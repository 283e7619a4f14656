"""Serialize articles to and from topic messages. All functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.functions.arrays import evaluate_once
from newsvane.functions.json_text import parse_json_object
from newsvane.functions.text import region_language
from newsvane.functions.times import format_event_time, parse_event_time
from newsvane.settings import EXCLUDED_REGIONS, MESSAGE_KEY, TOPIC

ARTICLE_COLUMNS = (
    "body",
    "title",
    "summary",
    "region",
    "event_time",
    "raw_category",
    "url",
)


def encode_articles(
    articles: DataFrame, topic: str = TOPIC, key: Column | str = MESSAGE_KEY
) -> DataFrame:
    """Replace the article columns with ``topic``, ``msg_key`` and a JSON ``msg_value``.

    ``key`` is a string literal, or a column such as the URL to distribute messages across partitions.
    """
    fields = F.struct(
        "body",
        "title",
        "summary",
        "region",
        format_event_time("event_time").alias("timestamp"),
        F.col("raw_category").alias("rawCategory"),
        "url",
    )
    message = {
        "topic": F.lit(topic),
        "msg_key": F.lit(key).cast("binary"),
        "msg_value": F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary"),
    }
    return articles.withColumns(message).drop(*ARTICLE_COLUMNS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add an ``article`` struct with the raw message fields, or null if the message cannot be parsed."""
    article = parse_json_object(
        F.col("msg_value").cast("string"), schemas.ARTICLE_JSON_SCHEMA
    )
    return messages.withColumn("article", evaluate_once(article))


def parse_valid_articles(messages: DataFrame) -> DataFrame:
    """Replace ``msg_value`` with typed article columns, dropping messages that cannot be parsed."""
    return (
        parse_messages(messages)
        .where(F.col("article").isNotNull())
        .select(
            *(name for name in messages.columns if name != "msg_value"),
            "article.body",
            "article.title",
            "article.summary",
            "article.region",
            parse_event_time(F.col("article.timestamp")).alias("event_time"),
            F.col("article.rawCategory").alias("raw_category"),
            "article.url",
        )
    )


def decode_articles(
    messages: DataFrame, excluded_regions: Sequence[str] = EXCLUDED_REGIONS
) -> DataFrame:
    """Decode articles with a non-null region outside ``excluded_regions``, and add ``lang``."""
    return (
        parse_valid_articles(messages)
        .where(F.col("region").isNotNull() & ~F.col("region").isin(*excluded_regions))
        .withColumn("lang", region_language("region"))
    )


def decode_articles_with_body(
    messages: DataFrame, excluded_regions: Sequence[str] = ()
) -> DataFrame:
    """Decode articles with a non-null body, drop those in ``excluded_regions``, and add ``lang``."""
    is_excluded = F.col("region").isin(list(excluded_regions)).eqNullSafe(True)
    with_body = parse_valid_articles(messages).where(
        F.col("body").isNotNull() & ~is_excluded
    )
    return with_body.withColumn("lang", region_language("region"))


def get_extractable_articles(messages: DataFrame, need_time: bool = True) -> DataFrame:
    """Return decoded articles eligible for mention extraction. Windowing also requires a valid event time."""
    required_columns = ["body", "url", "event_time"] if need_time else ["body", "url"]
    return decode_articles(messages).dropna(subset=required_columns)


def dead_letters(
    messages: DataFrame, excluded_regions: Sequence[str] = EXCLUDED_REGIONS
) -> DataFrame:
    """Return the messages rejected by :func:`get_extractable_articles`, unchanged, with a ``reason``."""
    article = F.col("article")
    reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(article.isNull(), "unreadable")
        .when(article.region.isNull(), "no_region")
        .when(article.region.isin(*excluded_regions), "excluded_region")
        .when(article.body.isNull(), "no_body")
        .when(article.url.isNull(), "no_url")
        .when(parse_event_time(article.timestamp).isNull(), "bad_time")
    )
    return (
        parse_messages(messages)
        .select(*messages.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
