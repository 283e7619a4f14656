"""Kafka and file-backed article topics. Both produce rows matching ``schemas.MESSAGES_SCHEMA``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.settings import TOPIC
from newsvane.sources.stored import AppendTable


class Topic(Protocol):
    name: str

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        """Send ``topic``, ``msg_key`` and ``msg_value``; raise if any message is not delivered."""

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Subscribe to the topic, optionally limiting the number of messages per micro-batch."""


class FileTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch label.

    Messages have no offsets, but retain the ``object_id`` of their source document.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = TOPIC,
        messages_per_file: int = 100_000,
    ):
        self.name = name
        self._messages_per_file = messages_per_file
        self._table = AppendTable(
            spark,
            path,
            f"{schemas.MESSAGES_SCHEMA}, object_id string",
            write_options={"maxRecordsPerFile": str(messages_per_file)},
        )

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        self._table.append(
            messages.withColumn("appended_at", F.current_timestamp()), batch_label
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Stream the topic in whole files. A limit below ``messages_per_file`` reads one file per batch."""
        max_files = (
            max(max_per_batch // self._messages_per_file, 1) if max_per_batch else None
        )
        return self._table.stream(max_files)


@dataclass
class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector.

    Delivery is at-least-once, so retrying a failed run may produce duplicates; see
    :func:`newsvane.streaming.redeliveries.first_deliveries`.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        records = messages.select("topic", "msg_key", "msg_value").toDF(
            "topic", "key", "value"
        )
        records.write.format(self.connector).options(**self._options()).mode(
            "append"
        ).save()

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).option(
            "subscribe", self.name
        )
        if max_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
        records = reader.options(**self._options()).load()
        return records.select(
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("appended_at"),
        )

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
