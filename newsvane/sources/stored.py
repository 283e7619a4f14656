"""Output tables with idempotent, atomic writes.

Each write goes to a new subdirectory and has a label, such as a batch ID. Writes with an
existing label are skipped, so retries are no-ops, and a failed write leaves the table
unchanged. Files are never modified in place, so readers always see a consistent table.
"""

import re
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.sources import storage
from newsvane.sources.tables import empty_table

_VERSION_PATTERN = re.compile(r"(?P<number>\d{10})-(?P<label>.+)")
_BUCKETS_PER_PARTITION = 32


@dataclass
class _Table:
    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    partition_by: str | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)

    def _commit(
        self, df: DataFrame, name: str, partitions: Sequence[str] = ()
    ) -> storage.AtomicDirectory:
        """Write a subdirectory atomically, creating the given ``partitions`` even if they are empty."""
        writer = df.write.format(self.file_format).options(**self.write_options)
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)

        def write(output_dir: str) -> None:
            writer.save(output_dir)
            for value in partitions:
                storage.make_dir(
                    self.spark,
                    storage.child(output_dir, f"{self.partition_by}={value}"),
                )

        return storage.AtomicDirectory(self.spark, self.path, name, write)

    def _load(self, paths: str | list[str], **options: str) -> DataFrame:
        return self.spark.read.load(paths, self.file_format, self.schema, **options)

    def _union(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if not dfs:
            return empty_table(self.spark, self.schema)
        return reduce(DataFrame.unionByName, dfs)


class AppendTable(_Table):
    """An append-only table, read as the union of its batches."""

    def create(self) -> None:
        storage.make_dir(self.spark, self.path)

    def has(self, label: str) -> bool:
        return storage.exists(self.spark, storage.child(self.path, label))

    def labels(self) -> list[str]:
        return self._visible_names(self.path)

    def append(self, df: DataFrame, label: str) -> storage.AtomicDirectory | None:
        """Append a batch and return its directory, or return ``None`` if the label already exists."""
        return None if self.has(label) else self._commit(df, label)

    def read(self, *labels: str) -> DataFrame:
        """Read the given batches, or the whole table if no labels are given."""
        requested_paths = [storage.child(self.path, label) for label in labels] or [
            self.path
        ]
        # With no partition directories, Spark would look for the partition column in the data files.
        is_readable = partial(
            storage.has_visible_child if self.partition_by else storage.exists,
            self.spark,
        )
        if not (paths := list(filter(is_readable, requested_paths))):
            return empty_table(self.spark, self.schema)
        return self._load(paths, recursiveFileLookup=str(self.partition_by is None))

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        self.create()
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.load(self.path, self.file_format, self.schema)

    def _visible_names(self, path: str) -> list[str]:
        return [
            name
            for name in storage.list_child_names(self.spark, path)
            if not name.startswith(("_", "."))
        ]


@dataclass
class _VersionedTable(_Table):
    """A table stored as numbered versions.

    ``keep`` sets the retention for a long-running writer: each version it wrote is deleted once it
    has written that many newer ones. Versions from earlier runs are never deleted.
    """

    keep: int | None = None
    _written: deque = field(default_factory=deque, init=False, repr=False)

    def versions(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        names = storage.list_child_names(self.spark, self.path)
        return [name for name in names if _VERSION_PATTERN.fullmatch(name)]

    def has(self, label: str) -> bool:
        return any(
            _VERSION_PATTERN.fullmatch(name)["label"] == label
            for name in self.versions()
        )

    def _add_version(
        self, df: DataFrame, label: str | None, partitions: Sequence[str] = ()
    ) -> None:
        if label and self.has(label):
            return
        versions = self.versions()
        next_version = (
            int(_VERSION_PATTERN.fullmatch(versions[-1])["number"]) + 1
            if versions
            else 0
        )
        version_dir = self._commit(
            df, f"{next_version:010d}-{label or uuid.uuid4().hex}", partitions
        )
        if self.keep:
            self._written.append(version_dir)
            live_versions = self._live_versions()
            while (
                len(self._written) > self.keep
                and self._written[0].name not in live_versions
            ):
                self._written.popleft().discard()

    def _live_versions(self) -> list[str]:
        """Return the versions needed to read the current state of the table."""
        return self.versions()


class SnapshotTable(_VersionedTable):
    """A table where each write is a full snapshot and reads return the latest version."""

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._add_version(df, label)

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def read(self) -> DataFrame:
        path = self.current_path()
        return self._load(path) if path else empty_table(self.spark, self.schema)

    def _live_versions(self) -> list[str]:
        return self.versions()[-1:]


class PartitionedTable(_VersionedTable):
    """A table with dynamic partition overwrite: each write replaces only the partitions it touches."""

    def replace_partitions(
        self, df: DataFrame, spread_by: Sequence[str], covered: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``covered``.

        Rebalancing avoids small files and splits skewed partitions across tasks according to size.
        """
        bucket = F.pmod(F.hash(*spread_by), _BUCKETS_PER_PARTITION)
        rebalanced = df.withColumn("_lane", bucket).hint(
            "rebalance", self.partition_by, "_lane"
        )
        self._add_version(rebalanced.drop("_lane"), None, covered)

    def read(self) -> DataFrame:
        dfs, seen_partitions = [], set()
        for version in reversed(self.versions()):
            base_path = f"{self.path}/{version}"
            names = (
                set(storage.list_child_names(self.spark, base_path)) - seen_partitions
            )
            unseen_partitions = sorted(
                name for name in names if name.startswith(f"{self.partition_by}=")
            )
            if unseen_partitions:
                dfs.append(
                    self._load(
                        [f"{base_path}/{name}" for name in unseen_partitions],
                        basePath=base_path,
                    )
                )
                seen_partitions.update(unseen_partitions)
        return self._union(dfs)


@dataclass
class UpsertTable(_VersionedTable):
    """A merge-on-read table: upserts write only their own rows, without reading existing data.

    Reads return the latest row for each key, unless ``combine`` supplies a custom merge.
    :meth:`compact` writes a full snapshot so that readers no longer have to merge earlier versions.
    """

    keys: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    DELETED = "deleted"
    _FULL = ".full"

    def __post_init__(self) -> None:
        self.schema = f"{self.schema}, {self.DELETED} boolean"

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert one row per key. Without ``combine``, a row marked ``deleted`` is a tombstone for its key."""
        self._add_version(df, label)

    def compact(self) -> None:
        self._add_version(self.read(), uuid.uuid4().hex + self._FULL)

    def read(self) -> DataFrame:
        paths = [f"{self.path}/{version}" for version in self._live_versions()]
        df = self._load(paths) if paths else empty_table(self.spark, self.schema)
        if self.combine:
            return self.combine(df)
        if len(paths) > 1:
            version = F.substring_index("_metadata.file_path", "/", -2)
            latest_record = F.max_by(F.struct(*df.columns), version).alias("newest")
            df = df.groupBy(*self.keys).agg(latest_record).select("newest.*")
        return df.where(~F.col(self.DELETED).eqNullSafe(True)).drop(self.DELETED)

    def _live_versions(self) -> list[str]:
        versions = self.versions()
        snapshot_indices = [
            index for index, name in enumerate(versions) if name.endswith(self._FULL)
        ]
        return versions[max(snapshot_indices, default=0) :]
