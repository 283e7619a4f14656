"""Tests for country documents, the rollup inbox, late-data repair, tracing and learned extraction."""

import json
from pathlib import Path

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.cli import main
from newsvane.jobs.country_documents import INDEX_FILE, CountryDocuments
from newsvane.jobs.inbox import WindowInbox
from newsvane.jobs.learned_extraction import LearnedExtractionJob
from newsvane.sources.stored import SnapshotTable
from newsvane.streaming.late_mentions import RepairableHistory
from tests.builders import (
    make_article_json,
    at,
    make_document,
    mention,
    message,
    object_id,
    collect_rows,
    make_window_line,
)
from tests.comparison import assert_same_rows

ARTICLES_SCHEMA = "country string, name string, url string, sentiment double"


def list_files(directory: Path) -> set[str]:
    return {
        str(file.relative_to(directory))
        for file in directory.rglob("*")
        if file.is_file()
    }


def crash(*args):
    raise OSError("crash")


def test_publishes_one_document_per_country_at_stable_path(
    spark, frame, as_if_large, tmp_path
):
    def read_published() -> dict[str, dict]:
        index = json.loads((tmp_path / INDEX_FILE).read_text())
        assert list_files(tmp_path) == {INDEX_FILE, *(entry["path"] for entry in index)}
        assert len({entry["path"].lower() for entry in index}) == len(index)
        return {
            entry["country"]: json.loads((tmp_path / entry["path"]).read_text())
            for entry in index
        }

    documents = CountryDocuments(spark, str(tmp_path))
    edge_case_countries = ["", "Peru", '../"}\n']
    rows = [
        ("peru", f"N{size % 5}{size}", f"u{n}", 0.5)
        for size in range(1, 30)
        for n in range(size // 3 + 1)
    ]
    documents.publish(
        frame(
            ARTICLES_SCHEMA,
            rows + [(country, "X", "u", 1.0) for country in edge_case_countries],
        ),
        7,
    )
    initial_docs = read_published()
    paths = documents.index()
    entities = initial_docs["peru"]["entities"]
    assert (
        {doc["country"] for doc in initial_docs.values()}
        == initial_docs.keys()
        == {"peru", *edge_case_countries}
    )
    assert entities == sorted(
        entities, key=lambda entity: (-entity["value"], entity["name"])
    )
    assert sum(len(entity["url_sentiments"]) for entity in entities) == len(rows)
    summaries = [
        (country, paths[country], 1, 1, 1.0, "X") for country in edge_case_countries
    ]
    assert_same_rows(
        collect_rows(documents.describe()),
        [*summaries, ("peru", paths["peru"], 29, len(rows), 0.5, "N227")],
    )

    documents.publish(frame(ARTICLES_SCHEMA, rows[:1]))
    assert (
        read_published().keys() == {"peru"}
        and documents.index()["peru"] == paths["peru"]
    )
    documents.publish(frame(ARTICLES_SCHEMA, []))
    assert read_published() == {} and documents.describe().isEmpty()


def test_stale_document_from_previous_run_is_emptied_but_not_deleted(spark, tmp_path):
    def run_rollup(file_name: str, line: str) -> dict[str, str]:
        (tmp_path / "in" / file_name).write_text(line)
        paths = {"--windows": "in", "--folder": "job", "--documents": "www"}
        main(
            [
                "rollup",
                "--once",
                *(
                    f"{option}={tmp_path / file_name}"
                    for option, file_name in paths.items()
                ),
            ],
            spark,
        )
        return CountryDocuments(spark, str(tmp_path / "www")).index()

    (tmp_path / "in").mkdir()
    path = run_rollup("1.json", make_window_line())["peru"]
    assert run_rollup(
        "2.json", make_window_line("2018-08-08T12:00:00.000Z", "chile")
    ).keys() == {"chile"}
    assert json.loads((tmp_path / "www" / path).read_text()) == {
        "country": "peru",
        "entities": [],
    }


@pytest.mark.parametrize("failing", ["save", "log", "removal"])
def test_inbox_is_cleared_only_after_commit_and_counts_exactly_once(
    spark, frame, tmp_path, monkeypatch, failing
):
    def deliver(label: str, **files: list[str]) -> None:
        rows = [
            (name, n, line, None)
            for name, lines in files.items()
            for n, line in enumerate(lines, start=1)
        ]
        inbox.deliver(frame(schemas.WINDOW_LINES_SCHEMA, rows), label)

    inbox = WindowInbox(spark, str(tmp_path))
    deliver("first", a=[make_window_line("2018-08-08T09:00:00.000Z")])
    inbox.run_cycles()
    deliver(
        "second",
        b=[make_window_line(scores=["1", "0"], urls=["u", "v"]), "", "{cut"],
        c=[make_window_line()],
    )
    failure_points = {
        "save": (inbox.rollup.state, "merge"),
        "log": (inbox.log, "append"),
        "removal": (inbox, "retire"),
    }
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(*failure_points[failing], crash)
        inbox.run_cycles()
    assert len(list((tmp_path / "inbox").rglob("*.txt"))) == 2

    inbox.run_cycles()
    assert list_files(tmp_path / "inbox") == set()
    assert sorted(collect_rows(inbox.log.read())) == [
        ("a", 1, 1, 0, 1, 1),
        ("b", 2, 1, 2, 2, 3),
        ("c", 2, 1, 0, 1, 3),
    ]
    assert len(inbox.rollup.state.table.versions()) == 1
    assert inbox.rollup.bad_lines.read().count() == 2
    assert collect_rows(inbox.rollup.report.totals()) == [("peru", "Lima", 2, 0.375, 3)]


def test_delivery_from_previous_run_is_counted_once_and_retained(
    spark, frame, tmp_path
):
    WindowInbox(spark, str(tmp_path)).deliver(
        frame(schemas.WINDOW_LINES_SCHEMA, [("a", 1, make_window_line(), None)]), "old"
    )
    inbox = WindowInbox(spark, str(tmp_path))
    inbox.deliver(frame(schemas.WINDOW_LINES_SCHEMA, []), "without-files")
    for _ in range(2):
        inbox.run_cycles()
    assert collect_rows(inbox.log.read()) == [("a", 1, 1, 0, 1, 1)]
    assert inbox.waiting.labels() == ["old"]


def test_late_rows_are_retained_and_history_repair_is_idempotent(
    spark, frame, tmp_path, monkeypatch
):
    job = RepairableHistory(spark, str(tmp_path))
    late_rows = [
        mention("a", "10:29", sentiment=-0.5),
        mention("b", "10:00", sentiment=1.0),
        mention("c", "08:00"),
    ]
    job.apply(
        frame(
            schemas.MENTIONS_SCHEMA,
            [mention("a", "10:00"), mention("z", "10:45"), mention("x", None)],
        ),
        "one",
    )
    batch_df = frame(
        schemas.MENTIONS_SCHEMA,
        [*late_rows, mention("on time", "10:30"), mention("front", "12:00")],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(SnapshotTable, "replace", crash)
        job.apply(batch_df, "two")
    job.apply(batch_df, "two")
    assert_same_rows(collect_rows(job.late.read()), late_rows)
    assert job.corrections().isEmpty()

    for _ in range(2):
        job.repair()
    expected = [
        (at("08:00"), "peru", "Lima", 1, 0, None, 1, 0.5),
        (at("10:00"), "peru", "Lima", 2, 1, 0.5, 2, 0.5),
    ]
    assert sorted(collect_rows(job.corrections())) == expected
    assert collect_rows(job.open.read(), "url") == [("front",)]


def test_trace_records_outcome_of_every_line_and_is_idempotent(
    spark, frame, tmp_path, capsys
):
    with_entities = {"links": [("Lima and Quito", "u")]}
    cases = {
        "too_early": {"time_stamp": at("23:59", "2018-08-07"), "links": None},
        "invalid": {"time_stamp": None},
        "excluded_region": {"feed_region": "canada", **with_entities},
        "no_mentions": {"time_stamp": at("23:00")},
        "window_open": {"time_stamp": at("10:45"), **with_entities},
        "evicted": {"time_stamp": at("09:29:59.999"), **with_entities},
        "reported": {"time_stamp": at("10:00"), **with_entities},
    }
    feed_df = frame(
        schemas.FEED_SCHEMA,
        [make_document(n, **overrides) for n, overrides in enumerate(cases.values())],
    )
    # Append deliberately malformed JSON lines.
    lines = [
        line for (line,) in collect_rows(feed_df.select(F.to_json(F.struct("*"))))
    ] + ['{"object_id":"ff'] * 2
    (tmp_path / "feed.json").write_text("\n".join(lines))
    command = [
        "trace",
        "--feed",
        str(tmp_path / "feed.json"),
        "--feed-format",
        "json",
        "--folder",
        str(tmp_path),
    ]

    main(command, spark)

    outcomes_with_mentions = ("window_open", "evicted", "reported")
    expected = [
        (object_id(n), None, outcome, 2 * (outcome in outcomes_with_mentions))
        for n, outcome in enumerate(cases)
    ]
    trace_df = spark.read.parquet(capsys.readouterr().out.strip())
    actual = collect_rows(trace_df, "object_id", "raw_line", "fate", "mention_count")
    assert_same_rows(actual, expected + [(None, lines[-1], "damaged", 0)] * 2)
    files_before_rerun = list_files(tmp_path)
    main(command, spark)
    assert list_files(tmp_path) == files_before_rerun


def test_learned_extraction_reuses_models_and_publishes_report(spark, frame, tmp_path):
    training_rows = [
        (0, "es", "train", "Today we met Ana de Lima here.", 0.5, [(13, 24)])
    ] * 10
    for name, rows in (("marked", training_rows), ("none", [])):
        frame(schemas.LABELED_SENTENCES_SCHEMA, rows).write.parquet(
            str(tmp_path / name)
        )
    body = "Today we met here. Today we met Eva de\nSousa here."
    frame(
        schemas.MESSAGES_SCHEMA, [message(None, make_article_json(body=body))] * 2
    ).write.parquet(str(tmp_path / "topic"))

    for sentences_dir in ("marked", "none"):
        paths = {"--sentences": sentences_dir, "--messages": "topic", "--folder": "job"}
        main(
            [
                "extract-learned",
                *(f"{option}={tmp_path / name}" for option, name in paths.items()),
            ],
            spark,
        )
        job = LearnedExtractionJob(spark, str(tmp_path / "job"))
        assert (
            collect_rows(job.mentions.read(), "start_offset", "entity")
            == [(32, "Eva de Sousa")] * 2
        )
        assert collect_rows(job.report.totals(), "country", "name", "value") == [
            ("peru", "Eva de Sousa", 1)
        ]
