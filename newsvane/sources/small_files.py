"""Read and write batches containing large numbers of small text files."""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.sources import storage
from newsvane.sources.stored import AppendTable

_LISTING_TASKS_PER_CORE = 4


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that reduce task overhead when reading many small files.

    By default, Spark runs one listing task per directory and reads at most 32 files per task.
    """
    listing_parallelism = (
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": str(64 * 1024),
    }


class SmallFileTable(AppendTable):
    """Text table of ``json_line`` rows, partitioned by ``file_name`` with one file per partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "json_line string, file_name string", "text", "file_name"
        )

    def append_files(
        self, lines: DataFrame, batch_id: str
    ) -> storage.AtomicDirectory | None:
        """Append a batch with each file's lines sorted by ``line_no``, unless ``batch_id`` already exists.

        On a local file system, Hadoop writes a checksum file for each file and, without its native library,
        spawns three processes per file. To avoid that overhead, tasks write the same layout directly.
        """
        sorted_lines = lines.repartition("file_name").sortWithinPartitions(
            "file_name", "line_no"
        )
        output_lines = sorted_lines.select("json_line", "file_name")
        if not storage.is_on_local_disk(self.spark, self.path):
            return self.append(output_lines, batch_id)

        def write_batch(staging_dir: str) -> None:
            storage.make_dir(self.spark, staging_dir)
            _write_to_disk(output_lines, storage.to_local_path(self.spark, staging_dir))

        return (
            None
            if self.has(batch_id)
            else storage.AtomicDirectory(self.spark, self.path, batch_id, write_batch)
        )


def _write_to_disk(df: DataFrame, output_dir: str) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for file_name, lines in groupby(rows, itemgetter(0)):
            escaped_name = re.sub(
                r"[^\w.\x80-\U0010ffff-]",
                lambda match: f"%{ord(match[0]):02X}",
                file_name,
            )
            partition_dir = Path(
                output_dir, f"file_name={escaped_name or '__HIVE_DEFAULT_PARTITION__'}"
            )
            partition_dir.mkdir(exist_ok=True)
            # Replace each file atomically so that task retries cannot truncate it or duplicate its lines.
            temp_path = partition_dir / f"_{uuid.uuid4().hex}"
            with temp_path.open("wb") as file:
                file.writelines(line for _, line in lines)
            temp_path.replace(partition_dir / "lines.txt")
        yield from ()

    text_col = F.concat("json_line", F.lit("\n")).cast("binary").alias("text")
    df.fillna("").select("file_name", text_col).mapInArrow(
        write_partition, "file_name string"
    ).collect()
