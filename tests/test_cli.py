"""Tests for running pipeline stages individually and end to end from the CLI."""

import json

import pytest

from newsvane.cli import QUERIES, main
from newsvane.jobs.publish import NESTED_REPORT_SCHEMA
from newsvane.operators.display import flatten_report
from newsvane.plans.report_sql import ENTITY_REPORT
from newsvane.plans.streams_sql import FEED_TO_REPORT
from tests.builders import collect_rows
from tests.comparison import assert_same_rows, fetch_sql_rows

FEED_ARGS = "--feed {data}/feed_documents.parquet"
WORD_LIST_ARGS = (
    "--stop-words {data}/stop_words.parquet --lexicon {data}/polarity_lexicon.parquet"
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    def run_command(command: str) -> str:
        main(
            [arg.format(data=awkward_dir, out=tmp_path) for arg in command.split()],
            spark,
        )
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def assert_is_the_feeds_report(spark, awkward_dir):
    def check_report(path: str) -> None:
        report_df = flatten_report(spark.read.json(path, NESTED_REPORT_SCHEMA)).drop(
            "score_count"
        )
        assert_same_rows(
            collect_rows(report_df), fetch_sql_rows(FEED_TO_REPORT, awkward_dir)
        )

    return check_report


def test_stages_run_individually(run, assert_is_the_feeds_report):
    counts = json.loads(
        run(f"ingest {FEED_ARGS} --topic-folder {{out}}/topic --folder {{out}}/ingest")
    )
    assert counts["selected"] == counts["published"] + counts["rejected"] > 0
    run(
        f"extract --once {WORD_LIST_ARGS} --topic-folder {{out}}/topic --windows {{out}}/w --folder {{out}}/e"
    )
    assert_is_the_feeds_report(
        run("rollup --once --windows {out}/w --folder {out}/rollup")
    )
    assert "source_files" in run("compact --windows {out}/w --folder {out}/history")


def test_run_all_is_idempotent(run, assert_is_the_feeds_report, tmp_path):
    command = f"run-all {FEED_ARGS} {WORD_LIST_ARGS} --folder {{out}}"
    report_path = run(command)
    assert_is_the_feeds_report(report_path)
    part_files = sorted(tmp_path.rglob("part-*"))
    assert run(command) == report_path
    assert sorted(tmp_path.rglob("part-*")) == part_files


def test_lists_queries_and_writes_query_output(spark, run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    run("query entity_report --data {data} --output {out}/report")
    output_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(
        collect_rows(output_df), fetch_sql_rows(ENTITY_REPORT, awkward_dir)
    )
