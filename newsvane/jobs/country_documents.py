"""Publish the report as one JSON document per country, at stable paths."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.functions.json_text import UNLIMITED_STRING_OPTIONS
from newsvane.jobs.publish import NESTED_ENTITY_TYPE, country_slug
from newsvane.operators.display import ARTICLES_PER_LINE, nest_report
from newsvane.sources import storage
from newsvane.sources.tables import empty_table

INDEX_FILE = "index.json"

_DOCUMENTS_DIR = "countries"


class CountryDocuments:
    """Static files for a web server: ``index.json`` lists each ``country`` and its document's ``path``.

    Each file is published by an atomic rename, the index last, so readers never see a partial file.
    When a country leaves the report, its file is deleted only if this instance wrote it. A file from
    an earlier run is overwritten with an empty entity list instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._files = storage.PublishedFiles(spark, folder)

    def index(self) -> dict[str, str]:
        """Return the path of each country's document, relative to the output folder."""
        return {
            entry["country"]: entry["path"]
            for entry in json.loads(self._files.read(INDEX_FILE) or "[]")
        }

    def publish(
        self, articles: DataFrame, articles_per_part: int = ARTICLES_PER_LINE
    ) -> None:
        """Replace the report. A large country's parts are built in parallel, then concatenated by one task."""
        parts = nest_report(articles, articles_per_part).withColumn(
            "slug", country_slug("country")
        )
        countries = articles.select(
            "country", country_slug("country").alias("slug")
        ).distinct()
        slugs = dict(sorted(countries.collect()))
        lines = _build_document_lines(parts, countries)
        writer = (
            lines.write.option("maxRecordsPerFile", 0)
            .option("compression", "none")
            .partitionBy("slug")
        )
        staging_dir = storage.AtomicDirectory(
            self._spark, self._folder, f"draft-{uuid.uuid4().hex}", writer.text
        )
        for slug in slugs.values():
            partition_path = f"{self._folder}/{staging_dir.name}/slug={slug}"
            [file_name] = storage.list_child_names(self._spark, partition_path)
            self._files.move_in(f"{partition_path}/{file_name}", _document_path(slug))
        staging_dir.discard()

        stale_paths = {
            country: path
            for country, path in self.index().items()
            if country not in slugs
        }
        index_entries = [
            {"country": country, "path": _document_path(slug)}
            for country, slug in slugs.items()
        ]
        self._files.write(INDEX_FILE, json.dumps(index_entries))
        for country, path in stale_paths.items():
            if not self._files.withdraw(path):
                self._files.write(
                    path, json.dumps({"country": country, "entities": []})
                )

    def describe(self) -> DataFrame:
        """Return each indexed document's entity count, link count, mean sentiment and first entity name."""
        index = self.index()
        if not index:
            stats = "entity_count bigint, link_count bigint, mean_sentiment double, first_name string"
            return empty_table(self._spark, f"country string, path string, {stats}")
        lines = self._spark.read.text(
            [f"{self._folder}/{path}" for path in index.values()]
        ).select(
            F.concat(F.lit(f"{_DOCUMENTS_DIR}/"), "_metadata.file_name").alias("path"),
            "value",
        )
        headers = lines.where(F.col("value").startswith('{"country"')).select(
            F.get_json_object(F.concat("value", F.lit("]}")), "$.country").alias(
                "country"
            ),
            "path",
        )
        entity = F.from_json(
            F.ltrim("value", F.lit(",")), NESTED_ENTITY_TYPE, UNLIMITED_STRING_OPTIONS
        )
        entities = lines.where(F.col("value").rlike(r'^,?\{"name"')).withColumn(
            "entity", entity
        )
        sentiments = F.col("entity.url_sentiments.sentiment")
        sentiment_sum = F.aggregate(sentiments, F.lit(0.0), lambda acc, x: acc + x)
        link_count = F.sum(F.size(sentiments))
        stats = entities.groupBy("path").agg(
            F.count("*").alias("entity_count"),
            link_count.alias("link_count"),
            (F.sum(sentiment_sum) / link_count).alias("mean_sentiment"),
            F.max(F.when(~F.col("value").startswith(","), F.col("entity.name"))).alias(
                "first_name"
            ),
        )
        return headers.join(stats, "path").select("country", *stats.columns)


def _document_path(slug: str) -> str:
    return f"{_DOCUMENTS_DIR}/{slug}.json"


def _build_document_lines(parts: DataFrame, countries: DataFrame) -> DataFrame:
    """Build each document's text in order: a header line, one line per entity, and a footer line."""
    header = F.rtrim(F.to_json(F.struct("country")), F.lit("}"))
    prefix = F.when(
        F.col("part") == 1, F.concat(header, F.lit(',"entities":[\n'))
    ).otherwise(",")
    entities_json = F.array_join(
        F.transform("entities", lambda entity: F.to_json(entity)), "\n,"
    )
    return (
        parts.select("slug", "part", F.concat(prefix, entities_json).alias("text"))
        .union(countries.select("slug", F.lit(None), F.lit("]}")))
        .repartition("slug")
        .sortWithinPartitions("slug", F.asc_nulls_last("part"))
        .drop("part")
    )
