"""File and directory operations on any Hadoop-compatible file system available to the session."""

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import reduce

from pyspark.sql import SparkSession

_PLAIN_NAME = re.compile(r"[A-Za-z0-9][\w.=-]*")


def child(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``. Names can come from data, so unsafe path segments are rejected."""
    if not _PLAIN_NAME.fullmatch(name):
        raise ValueError(
            f"A name may hold only letters, digits, '.', '_', '=' and '-': {name!r}"
        )
    return f"{folder}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme() == "file"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_visible_child(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has any entry visible to Spark's readers, without fetching every name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return any(
        not status.getPath().getName().startswith(("_", ".")) for status in statuses
    )


def to_local_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an operating system path. It must satisfy :func:`is_on_local_disk`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def change_extensions(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of newly written files in ``folder`` from ``old`` to ``new`` to match their format."""
    for name in list_child_names(spark, folder):
        if name.endswith(old):
            fs, hadoop_path = _get_filesystem_and_path(spark, child(folder, name))
            if not fs.rename(
                hadoop_path,
                _get_filesystem_and_path(
                    spark, child(folder, name.removesuffix(old) + new)
                )[1],
            ):
                raise OSError(f"Could not rename {folder}/{name}")


class AtomicDirectory:
    """A directory that is committed atomically.

    ``write_fn`` populates a staging directory, which Spark's readers skip because its name starts
    with an underscore, and a single rename commits it. Like streaming checkpoints, this requires
    a file system with atomic renames and one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str,
        name: str,
        write_fn: Callable[[str], None],
    ):
        self.name = name
        target_dir = child(parent_dir, name)
        staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        self._file_system, self._location = _get_filesystem_and_path(spark, target_dir)
        if self._file_system.exists(self._location):
            raise FileExistsError(f"Another writer has committed {target_dir}")
        if not self._file_system.rename(
            _get_filesystem_and_path(spark, staging_dir)[1], self._location
        ):
            raise OSError(f"Could not commit {target_dir}")

    def discard(self) -> None:
        """Delete the directory that this instance committed."""
        self._file_system.delete(self._location, True)


class PublishedFiles:
    """Files at fixed paths in a directory, each created or replaced by an atomic rename."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        fs = _get_filesystem_and_path(spark, folder)[0]
        # Use the raw local file system because a file and its checksum file cannot be renamed in one atomic step.
        self._file_system = fs.getRaw() if is_on_local_disk(spark, folder) else fs
        self._own_files = {}

    def read(self, path: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        if not self._file_system.exists(hadoop_path := self._location(path)):
            return None
        with closing(self._file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, path: str, text: str) -> None:
        staging_path = f"{self._folder}/_staging-{uuid.uuid4().hex}"
        with closing(
            self._file_system.create(
                _get_filesystem_and_path(self._spark, staging_path)[1]
            )
        ) as stream:
            stream.write(text.encode())
        self.move_in(staging_path, path)

    def move_in(self, source: str, path: str) -> None:
        """Publish the newly written file ``source`` by renaming it to ``path`` on the same file system."""
        source_path = _get_filesystem_and_path(self._spark, source)[1]
        target_path = self._location(path)
        self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(source_path, target_path):
            # On HDFS, renaming over an existing file requires the FileContext API.
            hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
            sc = self._spark.sparkContext
            rename_options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
            rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self._file_system.getUri(), self._file_system.getConf()
            )
            file_context.rename(source_path, target_path, rename_options)
        self._own_files[path] = target_path

    def withdraw(self, path: str) -> bool:
        """Delete a file if this instance published it, and return whether it was deleted."""
        return path in self._own_files and self._file_system.delete(
            self._own_files.pop(path), False
        )

    def _location(self, path: str):
        return _get_filesystem_and_path(
            self._spark, reduce(child, path.split("/"), self._folder)
        )[1]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
