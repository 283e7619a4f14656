"""Tests that the data skew helpers return exact results and distribute hot keys across partitions."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from newsvane.operators import skew
from tests.builders import at, collect_rows
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, id int, amount int"
_random = Random(1)
ROWS = [
    (
        _random.choice(["hot"] * 8 + [None, None, "", f"k{n % 40}"]),
        n,
        _random.choice([None, *range(9)]),
    )
    for n in range(900)
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, how):
    facts_df = frame(SCHEMA, ROWS + ROWS[:50])
    lookup_df = frame(
        "key string, label string", [("hot", "H"), ("k1", "K"), ("x", "X"), (None, "N")]
    )
    salted_df = skew.salted_join(facts_df, lookup_df, ["key"], how, rows_per_shard=20)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_salted_join_handles_duplicate_lookup_keys_with_different_sizes(frame):
    facts_df = frame(SCHEMA, ROWS)
    lookup_df = frame(
        "key string, size int", [("hot", 600), ("hot", 90), ("hot", 1), ("k1", None)]
    )
    salted_df = skew.salted_join(
        facts_df, lookup_df, ["key"], size="size", rows_per_shard=20
    )
    assert_same_rows(
        collect_rows(salted_df), collect_rows(facts_df.join(lookup_df, "key"))
    )


def test_salted_join_distributes_hot_key_across_partitions(frame):
    lookup_df = frame("key string, size int", [("hot", 600)])
    joined_df = skew.salted_join(
        frame(SCHEMA, ROWS), lookup_df, ["key"], size="size", rows_per_shard=10
    )
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_lookups_are_broadcast_only_when_known_to_be_small(spark, configured):
    facts_df = spark.range(10**12)
    lookup_df = spark.range(10**11)

    def is_salted(joined_df) -> bool:
        return "_shard" in joined_df._jdf.queryExecution().optimizedPlan().toString()

    with configured({"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert is_salted(skew.lookup_join(facts_df, lookup_df, ["id"]))
        assert is_salted(
            skew.lookup_join(facts_df, lookup_df, ["id"], lookup_rows=10**11)
        )
        assert not is_salted(skew.lookup_join(facts_df, spark.range(10), ["id"]))


def test_row_numbers_are_consecutive_across_partitions(frame):
    key_counts, expected = Counter(), []
    for key, row_id, amount in reversed(ROWS):
        key_counts[key] += 1
        expected.append((key, row_id, amount, key_counts[key]))
    numbered_df = skew.with_row_number(
        frame(SCHEMA, ROWS), ["key"], [F.desc("id")], "place"
    )
    assert_same_rows(collect_rows(numbered_df), expected)
    partition_sizes = Counter(collect_rows(numbered_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < len(ROWS) / 3


def test_preceding_max_excludes_rows_with_same_timestamp(frame):
    rows = [
        (at("10:00") + timedelta(seconds=n // 7), n * 37 % 101 + n) for n in range(200)
    ]
    result_df = skew.with_preceding_max(
        frame("time timestamp, value int", rows), "time", "value", "front"
    )
    expected = [
        (
            time,
            value,
            max(
                (other_value for other_time, other_value in rows if other_time < time),
                default=None,
            ),
        )
        for time, value in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("max_in_memory", [0, 50, 10_000])
def test_median_is_exact_for_large_and_small_groups(frame, max_in_memory):
    rows = [*ROWS, ("valueless", 0, None), ("even", 0, 1), ("even", 1, 4)]
    groups = defaultdict(list)
    for key, _, amount in rows:
        groups[key].extend([] if amount is None else [amount])
    result_df = skew.aggregate_with_median(
        frame(SCHEMA, rows),
        ["key"],
        "amount",
        "median",
        F.count("amount"),
        max_in_memory=max_in_memory,
    )
    expected = [
        (key, len(values), float(statistics.median(values)) if values else None)
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    "varying", ["struct(string(id) AS url, id / 7 AS sentiment)", "id / 7"]
)
def test_salt_varies_for_nested_and_float_only_columns(spark, frame, varying):
    facts_df = spark.range(
        20_000, numPartitions=1 if "url" in varying else 40
    ).selectExpr("'hot' AS key", varying)
    lookup_df = frame("key string, size int", [("hot", 20_000)])
    joined_df = skew.salted_join(
        facts_df.toDF("key", "value"),
        lookup_df,
        ["key"],
        size="size",
        rows_per_shard=100,
    )
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 10_000


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, configured):
    def is_salted(width: int) -> bool:
        urls_df = spark.range(1000).select(
            "id", F.rpad(F.col("id").cast("string"), width, "x").alias("url")
        )
        joined_df = skew.lookup_join(
            spark.range(10**12), urls_df, ["id"], lookup_rows=1000
        )
        return "_shard" in joined_df._jdf.queryExecution().optimizedPlan().toString()

    with configured({"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert (is_salted(100), is_salted(50_000)) == (False, True)
