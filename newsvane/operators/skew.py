"""Skew-resistant joins, row numbering and aggregations.

A window partitioned by country or a join on entity sends all rows for a key to one task. These
helpers produce the same exact results while distributing each hot key across multiple tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from newsvane.session import checkpoint, estimated_bytes, materialize

ROWS_PER_SHARD = 200_000
ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Any key outside the largest 10,000 holds under 0.01% of the rows and does not need salting.
MAX_SALTED_KEYS = 10_000

SHARD = "_shard"
TASK = "_task"
_SLICE = "_slice"

SortOrder = Sequence[Column | str]


def estimate_partition_count(df: DataFrame, expansion_factor: Column | int = 1) -> int:
    """Return a partition count that uses all cores and bounds the rows per task.

    ``expansion_factor`` is the number of output rows produced by each input row.
    """
    total_rows = df.agg(F.sum(F.lit(expansion_factor))).first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / ROWS_PER_TASK),
    )


def repartition_with_task_id(
    df: DataFrame, tasks: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` and add a ``TASK`` column. Groupings that include it need no further shuffle."""
    return df.withColumn(TASK, F.pmod(F.hash(*keys), tasks)).repartitionById(
        tasks, TASK
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based rank in ``place``.

    For limits up to 1,000, Spark applies the group limit map-side before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= limit)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    size: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if it is known to be small, based either on Spark's statistics or on
    ``lookup_rows`` (a counted upper bound) and its measured size in bytes. Otherwise, or if the
    session disables automatic broadcast joins, this falls back to :func:`salted_join`.
    """
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    is_small = estimated_bytes(lookup) <= threshold
    if (
        not is_small
        and threshold >= 0
        and lookup_rows is not None
        and lookup_rows <= MAX_BROADCAST_ROWS
    ):
        is_small = _measure_size_bytes(lookup, lookup_rows) <= MAX_BROADCAST_BYTES
    if is_small:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, size)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Used for stream-static joins, which cannot be salted."""
    is_tiny = estimated_bytes(lookup) <= MAX_BROADCAST_BYTES // 32
    return (
        F.broadcast(lookup)
        if is_tiny or _measure_size_bytes(lookup, lookup.count()) <= MAX_BROADCAST_BYTES
        else lookup
    )


def _measure_size_bytes(df: DataFrame, row_count: int) -> int:
    """Return the size of ``df`` in bytes, given its ``row_count``. Only variable-width columns are scanned."""
    fixed_width_types = (NumericType, BooleanType, TimestampType)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    size_bytes = row_count * 8 * (len(df.columns) + 1)
    if row_count and variable_width_cols:
        size_bytes += (
            df.agg(
                F.sum(F.octet_length(F.struct(*variable_width_cols).cast("string")))
            ).first()[0]
            or 0
        )
    return size_bytes


def summary_join(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`lookup_join` to an aggregate expected to be small, such as one row per country.

    The aggregate is counted first; otherwise Spark would assume it is as large as its input and shuffle the facts.
    """
    summary = materialize(summary)
    return lookup_join(facts, summary, keys, how, summary.count())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its fact rows across as many shards as needed.

    Only the lookup rows for that key are replicated to each shard. ``size`` names a lookup column
    with the approximate fact count per key; if omitted, the counts are computed from ``facts``.
    """
    keys = list(keys)
    key_counts = (
        lookup.select(*keys, F.col(size).alias("count"))
        if size
        else facts.groupBy(*keys).count()
    )
    hot_keys = F.broadcast(_find_hot_keys(key_counts, keys, rows_per_shard))
    num_shards = F.coalesce("_shards", F.lit(1))
    # Include the partition ID so that otherwise identical rows do not all get the same salt.
    salt = F.xxhash64(F.spark_partition_id(), *_deterministic_fields(facts.schema))
    shard_id = F.when(num_shards > 1, F.pmod(salt, num_shards)).otherwise(0)
    all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1))
    left = facts.join(hot_keys, keys, "left").select(
        *facts.columns, shard_id.alias(SHARD)
    )
    right = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, all_shard_ids.alias(SHARD)
    )
    return left.join(right, [*keys, SHARD], how).drop(SHARD)


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Return keys whose ``count`` exceeds ``rows_per_shard``, with the required shard count in ``_shards``."""
    return (
        key_counts.where(F.col("count") > rows_per_shard)
        .groupBy(*keys)
        .agg(F.max("count").alias("count"))
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, F.ceil(F.col("count") / rows_per_shard).alias("_shards"))
    )


class KeyPartitionedRows:
    """Rows co-located by ``key`` in bounded-size partitions, so that several steps can reuse one shuffle.

    Only ``hot_keys`` are sharded, using the ``split_by`` column. A grouping or window over ``rows``
    that includes the key and ``SHARD`` needs no further shuffle.
    """

    def __init__(self, df: DataFrame, key: str, split_by: str):
        self._key = key
        self._tasks = estimate_partition_count(df)
        # A hot key always makes its hash bucket oversized, so only keys in those buckets need counting.
        bucketed = df.select(
            key, F.pmod(F.hash(key), 100 * self._tasks).alias("_bucket")
        )
        hot_buckets = F.broadcast(
            _find_hot_keys(
                bucketed.groupBy("_bucket").count(), ["_bucket"], ROWS_PER_SHARD
            )
        )
        key_counts = (
            bucketed.join(hot_buckets, "_bucket", "left_semi").groupBy(key).count()
        )
        self.hot_keys = materialize(_find_hot_keys(key_counts, [key], ROWS_PER_SHARD))
        self.rows = self._sharded(
            df, lambda num_shards: F.pmod(F.hash(split_by), num_shards)
        )

    def left_join(self, facts: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join ``facts`` aggregated from ``self.rows`` to ``lookup``, shuffling only the lookup."""
        replicated = self._sharded(
            lookup, lambda num_shards: F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return facts.join(replicated, [self._key, SHARD], "left").drop(SHARD)

    def _sharded(self, df: DataFrame, shard: Callable[[Column], Column]) -> DataFrame:
        with_shard_counts = df.join(F.broadcast(self.hot_keys), self._key, "left")
        sharded = with_shard_counts.select(
            *df.columns, shard(F.coalesce("_shards", F.lit(1))).alias(SHARD)
        )
        return sharded.repartition(self._tasks, self._key, SHARD)


def _deterministic_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Recursively yield paths of fields whose types are stable across task retries (float sums may not be)."""
    for field in schema:
        path = f"{prefix}`{field.name.replace('`', '``')}`"
        if isinstance(field.dataType, StructType):
            yield from _deterministic_fields(field.dataType, f"{path}.")
        elif isinstance(field.dataType, (IntegralType, StringType, TimestampType)):
            yield path


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, amount: Column, name: str
) -> DataFrame:
    """Add the running sum of ``amount`` per group, excluding the current row. ``order_by`` must have no ties."""
    partition_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    local_sum = F.sum(amount).over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.coalesce("_carry", F.lit(0)) + F.coalesce(local_sum, F.lit(0))
    return _range_partition_with_carry(df, keys, order_by, F.sum, amount).select(
        *df.columns, total.alias(name)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return with_preceding_sum(df, keys, order_by, F.lit(1), name).withColumn(
        name, F.col(name) + 1
    )


def with_preceding_max(
    df: DataFrame, time_col: str, value: str, name: str
) -> DataFrame:
    """Add the maximum ``value`` over all rows with a strictly earlier ``time_col``, or null if there are none."""
    partition_window = Window.partitionBy(_SLICE).orderBy(F.unix_micros(time_col))
    local_max = F.max(value).over(
        partition_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    partitioned = _range_partition_with_carry(df, [], [time_col], F.max, F.col(value))
    return partitioned.select(*df.columns, F.greatest("_carry", local_max).alias(name))


def _range_partition_with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    combine: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Split ``df`` into range partitions of similar size; a large group may span several.

    Adds ``_carry``: ``value`` aggregated with ``combine`` over the group's rows in all preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable when the partitions are read twice.
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint(
        range_partitioned.withColumn(_SLICE, F.spark_partition_id())
    )
    num_partitions = checkpointed.rdd.getNumPartitions()
    if num_partitions <= 1:
        return checkpointed.withColumn("_carry", F.lit(None))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        checkpointed.groupBy(*keys, _SLICE)
        .agg(combine(value).alias("_own"))
        .select(
            *keys, _SLICE, combine(F.col("_own")).over(preceding_window).alias("_carry")
        )
        .where(F.col("_carry").isNotNull())
    )
    # Safe to broadcast: only a partition's first group can have a carry, so there is at most one row per partition.
    with_carry = join_null_safe(
        checkpointed, F.broadcast(carries), [*keys, _SLICE], "left"
    )
    return with_carry.repartitionById(num_partitions, _SLICE)


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    *agg_exprs: Column,
    max_in_memory: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs`` along with the exact median of ``value``.

    Spark's built-in ``median`` holds a group's values in a single task's memory, so it is used only
    for groups of up to ``max_in_memory`` values. Larger groups are ranked across range partitions.
    """
    group_sizes = df.groupBy(*keys).agg(F.count(value).alias("_size"))
    large_groups = materialize(group_sizes.where(F.col("_size") > max_in_memory))
    if large_groups.isEmpty():
        return df.groupBy(*keys).agg(*agg_exprs, F.median(value).alias(name))

    def with_join_key(table: DataFrame) -> DataFrame:
        """Add a null-safe join key: structs compare equal even when matching fields are null."""
        return table.withColumn("_key", F.struct(*keys))

    size_lookup = with_join_key(large_groups).select("_key", "_size")
    with_sizes = lookup_join(
        with_join_key(df),
        size_lookup,
        ["_key"],
        "left",
        large_groups.count(),
        size="_size",
    )
    value_counts = (
        with_sizes.dropna(subset=["_size", value])
        .groupBy(*keys, "_size", value)
        .count()
    )
    preceding_count = F.col("_before")
    count = F.col("count")
    large_medians = (
        with_preceding_sum(value_counts, keys, [value], count, "_before")
        .where(
            F.col("_size").between(2 * preceding_count, 2 * (preceding_count + count))
        )
        .groupBy(*keys)
        .agg(F.avg(value).alias("_median"))
    )
    small_median = F.median(F.when(F.col("_size").isNull(), F.col(value)))
    aggregated = with_sizes.groupBy(*keys).agg(*agg_exprs, small_median.alias(name))
    merged = join_null_safe(aggregated, large_medians, keys, "left")
    return merged.withColumn(name, F.coalesce(name, "_median")).drop("_median")
