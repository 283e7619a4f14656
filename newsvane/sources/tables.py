"""Readers for the input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from newsvane import schemas
from newsvane.session import estimated_bytes
from newsvane.sources import storage

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. ``spread`` repartitions small inputs for expensive per-row work, such as text analysis."""
    df = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
    return repartition_if_few_files(df, df) if spread else df


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return storage.exists(spark, f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table in place as a stream, with all rows in the first micro-batch."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    stream = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
    return (
        repartition_if_few_files(stream, read_table(spark, data_dir, name))
        if spread
        else stream
    )


def repartition_if_few_files(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if ``source`` has too few files to use all cores.

    Large sources are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(source) < parallelism * _ROW_GROUP_BYTES
    return (
        df.repartition(parallelism)
        if is_small and len(source.inputFiles()) < parallelism
        else df
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
