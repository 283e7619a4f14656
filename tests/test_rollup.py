"""Tests for the rollup pipeline: mentions, window files, state and the entity report."""

import json
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.jobs import history
from newsvane.jobs.publish import ReportTable
from newsvane.jobs.state import StateStore
from newsvane.operators import rollup, window_lines
from newsvane.settings import RETENTION
from newsvane.sources.tables import read_table
from newsvane.sources.window_files import WindowFiles
from tests.builders import (
    LEXICON,
    STOP_WORDS,
    make_article_json,
    at,
    mention,
    message,
    collect_rows,
    make_window_line,
)
from tests.comparison import assert_same_rows

mentions_strategy = st.lists(
    st.builds(
        mention,
        url=st.sampled_from("abc"),
        clock=st.sampled_from(
            [None, "09:59:59", "10:00", "10:29:59", "10:30", "11:00"]
        ),
        entity=st.sampled_from(["Lima", "LIMA"]),
        region=st.sampled_from(["peru", ""]),
        sentiment=st.none() | st.floats(-1, 1),
    ),
    min_size=5,
    max_size=30,
)


def test_report_counts_distinct_articles_and_weights_them_equally(frame):
    mentions = [
        mention("u0", "10:29:59", "NASA", "united states", -1.0),
        mention("u1", "10:35", "NASA", "united states", 0.5),
        mention("u1", "10:35", "NASA", "united states", 1.0),
        mention("u1", "11:05", "NASA", "united states", 0.0),
        mention("u2", "11:00", "NASA", "united states", -0.25),
        mention("u2", "11:00", "Nasa", "united states", 0.25),
        mention("u3", "10:30", "Recife", "brazil", -0.5),
        mention("u4", "10:10", "Santiago", "chile", 0.75),
    ]
    assert sorted(
        collect_rows(rollup.entity_report(frame(schemas.MENTIONS_SCHEMA, mentions)))
    ) == [
        ("brazil", "Recife", 1, -0.5),
        ("united states", "NASA", 2, 0.125),
        ("united states", "Nasa", 1, 0.25),
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(mentions_strategy)
def test_report_is_unchanged_by_reordered_and_duplicated_input(frame, mentions):
    expected_df = rollup.entity_report(frame(schemas.MENTIONS_SCHEMA, mentions))
    actual_df = rollup.entity_report(frame(schemas.MENTIONS_SCHEMA, mentions[::-1] * 2))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@settings(max_examples=4, deadline=None, database=None)
@given(mentions_strategy, mentions_strategy)
def test_incremental_merge_with_eviction_matches_single_batch(frame, first, second):
    state_df, delta_df = (
        rollup.aggregate_window_url_scores(frame(schemas.MENTIONS_SCHEMA, rows))
        for rows in (first, second)
    )
    merged_df = rollup.merge_state(
        rollup.evict_expired_windows(state_df), delta_df, RETENTION
    )
    assert_same_rows(
        collect_rows(rollup.build_flat_report(rollup.merge_windows(merged_df))),
        collect_rows(
            rollup.entity_report(frame(schemas.MENTIONS_SCHEMA, first + second))
        ),
    )


def test_state_merge_is_idempotent_and_survives_failed_write(spark, frame, tmp_path):
    key = (at("10:00"), "peru", "Lima", "u")
    scores_df = rollup.assign_windows(
        frame(schemas.MENTIONS_SCHEMA, [mention("u", "10:05")])
    )

    def open_store() -> StateStore:
        return StateStore(
            spark, str(tmp_path), initial=frame(schemas.STATE_SCHEMA, [(*key, 1.0, 2)])
        )

    for _ in range(2):
        open_store().merge(scores_df, "first")
    with pytest.raises(Exception, match="lost"):
        open_store().merge(
            scores_df.withColumn("url", F.raise_error("lost").cast("string")), "second"
        )
    assert collect_rows(open_store().read()) == [(*key, 1.5, 3)]


def test_applying_changes_updates_stored_report_idempotently(
    spark, awkward_dir, tmp_path
):
    mentions_df = read_table(spark, awkward_dir, "mentions")
    changes_df = rollup.compute_report_changes(mentions_df)
    assert set(collect_rows(changes_df, "change_type")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    table = ReportTable(spark, str(tmp_path))
    table.load(rollup.build_previous_report(mentions_df))
    for label in ("once", "again"):
        table.apply(changes_df, label)
        assert_same_rows(
            collect_rows(table.read()), collect_rows(rollup.entity_report(mentions_df))
        )


def test_window_files_store_parallel_string_arrays(spark, frame, tmp_path):
    mentions = [
        mention("b---1", "10:05", "Foo-"),
        mention("a", "10:29", "Foo-", sentiment=-1.0),
    ]
    windowed_df = rollup.assign_windows(frame(schemas.MENTIONS_SCHEMA, mentions))
    WindowFiles(spark, str(tmp_path)).append_groups(
        window_lines.window_groups(windowed_df, None), "batch"
    )
    [line] = [
        line
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line) == {
        "window": {
            "start": "2018-08-08T10:00:00.000Z",
            "end": "2018-08-08T10:30:00.000Z",
        },
        "region": "peru",
        "entity": "Foo-",
        "collect_list(sentiment)": ["-1.0", "0.5"],
        "collect_list(url)": ["a", "b---1"],
    }


def test_oversized_group_is_split_across_lines_and_round_trips(spark, frame, tmp_path):
    duplicates = [mention("same", "10:00", sentiment=2**-15)] * 1501
    mentions = (
        duplicates
        + [mention(f"u{n}", "10:00") for n in range(1500)]
        + [mention("u", "10:00", "Cold")]
    )
    windowed_df = rollup.assign_windows(frame(schemas.MENTIONS_SCHEMA, mentions))
    files = WindowFiles(spark, str(tmp_path))
    oversized_df = window_lines.find_oversized_groups(windowed_df, pairs_per_line=300)
    sharded_df = window_lines.window_groups(
        windowed_df, oversized_df, pairs_per_line=300
    )
    files.append_groups(sharded_df.where("NOT is_split"), "cold")
    files.append_groups(sharded_df.where("is_split"), "hot")

    groups_df = window_lines.get_valid_groups(
        window_lines.validate_lines(files.read_lines())
    )
    assert max(collect_rows(groups_df.select(F.size("pairs")))) < (450,)
    scores = collect_rows(
        window_lines.explode_groups(groups_df), "entity", "sentiment", "url"
    )
    assert sorted(scores) == sorted(row[:3] for row in mentions)
    merged = collect_rows(
        window_lines.merge_split_groups(
            files.read_groups("cold"), files.read_groups("hot")
        ),
        "entity",
        "urls",
    )
    assert sorted(merged) == [
        ("Cold", ["u"]),
        ("Lima", sorted(row[2] for row in mentions[:-1])),
    ]


def test_line_numbers_are_preserved_across_file_splits(
    spark, configured, as_if_large, tmp_path
):
    (tmp_path / "long.json").write_text("".join(f"line {n}\n" for n in range(1, 301)))
    (tmp_path / "short.json").write_text("line 1\n")
    with configured({"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_rows(
            WindowFiles(spark, str(tmp_path)).read_lines(), "line_no", "json_line"
        )
    assert len(lines) == 301
    assert all(line == f"line {line_no}" for line_no, line in lines)


def test_compaction_is_idempotent_and_preserves_source_files(spark, tmp_path):
    source_dir = tmp_path / "windows"
    source_dir.mkdir()
    for file_index in range(20):
        (source_dir / f"{file_index}.json").write_text(
            f"{make_window_line()}\ncut off\n{make_window_line()}\n"
        )
    lines_df = WindowFiles(spark, str(source_dir)).read_lines()
    for _ in range(2):
        scores_table, bad_lines_table = history.compact_window_lines(
            lines_df, str(tmp_path / "history")
        )

    assert collect_rows(history.describe_score_history(scores_table.read())) == [
        (at("10:00"), 20, 40, 1, 40, 20.0)
    ]
    [file] = scores_table.read().inputFiles()
    assert Path(file).parent.name == "window_date=2018-08-08"
    assert (
        collect_rows(bad_lines_table.read(), "line_no", "reason")
        == [(2, "not_json")] * 20
    )
    assert len(list(source_dir.iterdir())) == 20


def test_backfill_overwrites_only_input_dates(frame, tmp_path):
    def run_backfill(bodies_by_day: dict[int, str]):
        messages = [
            message(
                day, make_article_json(body=body, timestamp=f"2018-08-0{day} 23:59:59")
            )
            for day, body in bodies_by_day.items()
        ]
        word_lists = frame(schemas.STOP_WORDS_SCHEMA, STOP_WORDS), frame(
            schemas.LEXICON_SCHEMA, LEXICON
        )
        return history.backfill_daily_reports(
            frame(schemas.MESSAGES_SCHEMA, messages), *word_lists, str(tmp_path)
        )

    run_backfill({7: "Lima", 8: "Quito"})
    assert sorted(
        collect_rows(run_backfill({8: "Cusco"}).read(), "report_date", "name")
    ) == [
        (date(2018, 8, 7), "Lima"),
        (date(2018, 8, 8), "Cusco"),
    ]
    assert collect_rows(run_backfill({8: "El"}).read(), "report_date", "name") == [
        (date(2018, 8, 7), "Lima")
    ]


def test_line_validation_ignores_window_end(frame):
    end_fields = ['"end": 1, "end": 2', '"end": {"a": 1, "a": 2}', '"end": null']
    lines_df = frame(
        "json_line string",
        [
            (make_window_line().replace('"start"', f'{end}, "start"'),)
            for end in end_fields
        ],
    )
    assert (
        collect_rows(window_lines.validate_lines(lines_df), "reason", "window_start")
        == [(None, at("10:00"))] * 3
    )
