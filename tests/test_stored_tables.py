"""Tests that output tables tolerate failed and retried writes, and intermediate results use the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from newsvane.session import estimated_bytes, materialize, get_shared_dir, new_work_dir
from newsvane.sources.stored import (
    AppendTable,
    UpsertTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.builders import collect_rows

SCHEMA = "amount int, key string"


def test_append_is_idempotent_per_label(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_rows(table.read()) == []
    for label, row in [("one", (1, "a")), ("two", (2, "b")), ("one", (3, "c"))]:
        table.append(frame(SCHEMA, [row]), label)
    assert sorted(collect_rows(table.read())) == [(1, "a"), (2, "b")]
    assert collect_rows(table.read("two")) == [(2, "b")]


@pytest.mark.parametrize("label", ["../outside", "_hidden", "a/b", "a*", "..", ""])
def test_append_rejects_path_unsafe_labels(spark, frame, tmp_path, label):
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path), SCHEMA).append(frame(SCHEMA, []), label)


def test_failed_write_preserves_previous_snapshot(spark, frame, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(frame(SCHEMA, [(1, "a")]), "first")
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            table.read().withColumn(
                "key", F.raise_error("disk on fire").cast("string")
            ),
            "second",
        )
    assert collect_rows(table.read()) == [(1, "a")]

    for _ in range(2):
        table.replace(table.read().withColumn("amount", F.col("amount") + 1), "second")
    assert collect_rows(table.read()) == [(2, "a")]


def test_writer_prunes_only_its_own_versions(spark, frame, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        frame(SCHEMA, []), "earlier-run"
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, keep=2)
    for label in "abcd":
        table.replace(frame(SCHEMA, [(1, label)]), label)
    assert [name.split("-", 1)[1] for name in table.versions()] == [
        "earlier-run",
        "c",
        "d",
    ]


def test_replace_partitions_overwrites_only_input_partitions(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, partition_by="key")
    for rows in ([(1, "a"), (2, "b"), (3, "b")], [(4, "b"), (5, "c")], []):
        table.replace_partitions(frame(SCHEMA, rows), spread_by=["amount"])
    assert sorted(collect_rows(table.read())) == [(1, "a"), (4, "b"), (5, "c")]


def test_upsert_table_applies_changes_across_compaction(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    changes = [
        [(1, "a", None), (2, "b", None), (3, "c", None)],
        [(None, "a", False), (None, "b", True)],
        [(4, "d", None)],
        [(5, "b", None), (None, "c", True)],
    ]
    for batch_id, rows in [*enumerate(changes), (0, changes[0])]:
        table.upsert(frame(f"{SCHEMA}, deleted boolean", rows), f"change-{batch_id}")
        if batch_id == 2:
            table.compact()
    assert dict(collect_rows(table.read(), "key", "amount")) == {
        "a": None,
        "b": 5,
        "d": 4,
    }
    assert not any("change-0" in path for path in table.read().inputFiles())


def test_upsert_table_prunes_only_versions_superseded_by_compaction(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, keys=["key"], keep=1)
    for count, key in enumerate("abcd", start=1):
        table.upsert(frame(SCHEMA, [(1, key)]), key)
        assert table.read().count() == count
        assert table.has(key)
        if key == "c":
            table.compact()
    compacted_version, delta_version = table.versions()
    assert compacted_version.endswith(".full") and delta_version.endswith("-d")


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert Path(new_work_dir(spark, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(12):
        df = materialize(
            df.join(df.toDF("other"), F.col("id") == F.col("other")).drop("other")
        )
    assert estimated_bytes(df) <= 10**100
    assert df.count() == 3
