"""Spark session setup and helpers for materialising intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has the statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A roll-up cycle or graph iteration compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local mode has few cores and small files, so use smaller partitions than on a cluster.
LOCAL_MODE_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_IMPLAUSIBLE_SIZE_BYTES = 10**100


def build_session(
    app_name: str = "newsvane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local_mode(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        apply_default_settings(
            spark, {**LOCAL_MODE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
        )
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply ``defaults`` for config keys not already set on the session and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may go without one. It gets a temporary folder that lasts
    as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_temp_dir().name


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="newsvane-", ignore_cleanup_errors=True)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate for ``df`` that the optimiser uses to choose a join strategy."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared directory and read it back."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage. The result survives executor loss.

    A checkpoint is fastest, but inherits the optimiser's size estimate, which is multiplied at
    every join and in a loop soon has millions of digits. Writing to Parquet resets it to the actual size.
    """
    if estimated_bytes(df) > _IMPLAUSIBLE_SIZE_BYTES:
        return materialize_to_parquet(df, "intermediate")
    return checkpoint(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across writes and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
