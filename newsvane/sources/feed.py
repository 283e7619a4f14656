"""Reader for the crawled document feed, and the bookmark log that tracks ingest progress."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsvane import schemas
from newsvane.functions.json_text import UNLIMITED_STRING_OPTIONS
from newsvane.sources import storage
from newsvane.sources.tables import empty_table


def read_feed(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    use_crawler_schema: bool = False,
) -> DataFrame:
    """Read feed documents, allowing any field to be missing.

    ``source_format`` is a file format or an installed connector such as ``mongodb``, which takes
    its connection settings from ``options``. Set ``use_crawler_schema`` to read with
    :data:`newsvane.schemas.CRAWLER_FEED_SCHEMA`. JSON feeds get an extra ``raw_line`` column,
    which holds the text of corrupt records and is null otherwise.
    """
    schema = StructType.fromDDL(
        schemas.CRAWLER_FEED_SCHEMA if use_crawler_schema else schemas.FEED_SCHEMA
    )
    field_pairs = zip(
        schema.names, StructType.fromDDL(schemas.FEED_SCHEMA), strict=True
    )
    columns = [
        F.col(name).cast(target_field.dataType).alias(target_field.name)
        for name, target_field in field_pairs
    ]
    options = {"timeZone": "UTC", **UNLIMITED_STRING_OPTIONS, **(options or {})}
    if source_format == "json":
        options["columnNameOfCorruptRecord"] = "raw_line"
        schema = schema.add("raw_line", "string")
        columns = [*columns, "raw_line"]
    return spark.read.load(path, source_format, schema, **options).select(columns)


@dataclass
class BookmarkLog:
    """Append-only log of ingest runs. A log that does not exist yet is read as empty."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return empty_table(self.spark, schemas.BOOKMARKS_SCHEMA)
        return self.spark.read.schema(schemas.BOOKMARKS_SCHEMA).parquet(self.path)

    def append(self, last_id: str) -> None:
        run_at = datetime.now(timezone.utc)
        bookmark = self.spark.range(1, numPartitions=1).select(
            F.lit(f"{int(run_at.timestamp()):08x}{secrets.token_hex(8)}").alias(
                "bookmark_id"
            ),
            F.lit(last_id).alias("last_id_enqueued"),
            F.lit(run_at).alias("run_at"),
        )
        bookmark.write.mode("append").parquet(self.path)

    def planned_end(self, batch_id: str) -> str | None:
        """Return the last id that a previous attempt at this batch planned to publish, if any."""
        return min(
            storage.list_child_names(self.spark, self._plan_folder(batch_id)),
            default=None,
        )

    def plan(self, batch_id: str, last_id: str) -> None:
        storage.make_dir(
            self.spark, storage.child(self._plan_folder(batch_id), last_id)
        )

    def _plan_folder(self, batch_id: str) -> str:
        return storage.child(f"{self.path}/_planned", batch_id)
