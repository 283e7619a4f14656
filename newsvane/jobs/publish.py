"""Publish the report as nested JSON, word-cloud data or an incrementally updated table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.operators import display
from newsvane.operators.rollup import REPORT_KEY
from newsvane.sources.stored import UpsertTable, SnapshotTable

FLAT_REPORT_SCHEMA = "country string, name string, value bigint, avg_sentiment double"

NESTED_ENTITY_TYPE = """struct<
    name: string, value: bigint, avg_sentiment: double, score_count: bigint,
    url_sentiments: array<struct<url: string, sentiment: double>>
>"""

NESTED_REPORT_SCHEMA = f"country string, part int, first_entity_no bigint, entities array<{NESTED_ENTITY_TYPE}>"

WORD_CLOUDS_SCHEMA = """
    country string, name string, value bigint, font_size double, title string, width int,
    height int, title_color string, mask_file string, word_color string, panel string
"""


class PublishedReport:
    """The nested report, stored as JSON Lines. Publishing replaces the previous snapshot."""

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.table = SnapshotTable(spark, path, NESTED_REPORT_SCHEMA, "json", keep=keep)

    def publish(self, articles: DataFrame, label: str | None = None) -> None:
        self.table.replace(display.nest_report(articles), label)

    def totals(self) -> DataFrame:
        return display.flatten_report(self.table.read())

    def entities(self) -> DataFrame:
        return display.explode_report_entities(self.table.read())


def country_slug(country: Column | str) -> Column:
    """Return a filename-safe slug for the country.

    The hash suffix prevents collisions between names that are empty or differ only in case or punctuation.
    """
    prefix = F.regexp_replace(F.lower(F.left(country, F.lit(40))), "[^a-z0-9]+", "_")
    return F.ltrim(
        F.concat(prefix, F.lit("_"), F.left(F.md5(country), F.lit(12))), F.lit("_")
    )


def publish_word_clouds(
    report: DataFrame, styles: DataFrame, path: str
) -> SnapshotTable:
    """Overwrite the word-cloud data, partitioned by country."""
    table = SnapshotTable(
        report.sparkSession, path, WORD_CLOUDS_SCHEMA, "json", partition_by="panel"
    )
    words = display.build_word_clouds(report, styles).withColumn(
        "panel", country_slug("country")
    )
    table.replace(words.hint("rebalance", "panel"))
    return table


class ReportTable:
    """The flat report table, maintained by applying inserts, updates and deletes as windows advance."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, FLAT_REPORT_SCHEMA, keys=REPORT_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, report: DataFrame) -> None:
        self._table.upsert(report, "initial")

    def apply(self, changes: DataFrame, label: str) -> None:
        """Apply a batch of changes. Idempotent, because changes hold absolute values rather than deltas."""
        rows = changes.select(
            *REPORT_KEY,
            F.col("new_value").alias("value"),
            F.col("new_sentiment").alias("avg_sentiment"),
            (F.col("change_type") == "delete").alias(UpsertTable.DELETED),
        )
        self._table.upsert(rows, label)
