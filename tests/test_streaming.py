"""Tests for streaming jobs covering multiple batches, restarts, late data and replays."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsvane import schemas
from newsvane.jobs.publish import PublishedReport
from newsvane.operators.window_lines import summarize_groups
from newsvane.operators.word_lists import MAX_INLINE_WORDS
from newsvane.plans import streams as plans
from newsvane.plans.common_sql import (
    PARSED_MESSAGES_CTE,
    WINDOWED_MENTIONS_CTE,
    EXTRACTABLE_FILTER,
)
from newsvane.sources.stored import AppendTable, UpsertTable, SnapshotTable
from newsvane.sources.topics import FileTopic
from newsvane.sources.window_files import WindowFiles
from newsvane.streaming.alerts import BreakingAlerts
from newsvane.streaming.episodes import CoverageEpisodes
from newsvane.streaming.extraction import (
    start_extraction,
    start_model_extraction,
    start_window_file_sink,
)
from newsvane.streaming.headlines import join_mentions_with_headlines
from newsvane.streaming.redeliveries import deduplicate_stream
from newsvane.streaming.rolling_report import RollingReport
from newsvane.streaming.runtime import (
    SMALL_STATE_CONFIG,
    default_settings,
    start_parquet_sink,
)
from newsvane.streaming.sliding_report import SlidingReport
from newsvane.streaming.totals import EntityTotals
from newsvane.streaming.windows import aggregate_coverage_by_window
from tests.builders import (
    LEXICON,
    STOP_WORDS,
    make_arrow_table,
    make_article_json,
    at,
    mention,
    message,
    collect_rows,
    make_window_line,
)
from tests.comparison import fetch_sql_rows


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Append mentions to the source as one batch, then run the job until all available data is processed."""
    source_table = AppendTable(spark, str(tmp_path / "inbox"), schemas.MENTIONS_SCHEMA)
    batch_labels = (f"delivery-{index}" for index in range(100))

    def run(start_query, mentions):
        if mentions:
            source_table.append(
                frame(schemas.MENTIONS_SCHEMA, mentions), next(batch_labels)
            )
        query = start_query(source_table.stream())
        query.awaitTermination()
        return query

    return run


def inject_write_failure(monkeypatch, target, method_name: str, path_suffix: str = ""):
    """Patch a method to raise OSError, simulating a mid-batch crash."""
    original_method = getattr(target, method_name)

    def failing_method(self, *args):
        if getattr(self, "path", "").endswith(path_suffix):
            raise OSError("crash")
        return original_method(self, *args)

    monkeypatch.setattr(target, method_name, failing_method)


def test_window_accepts_late_rows_until_closed(spark, deliver, tmp_path):
    files = WindowFiles(spark, str(tmp_path / "windows"))

    def ingest_and_read_closed_windows(**times_by_url: str) -> list[tuple]:
        mentions = [
            mention(url, event_time) for url, event_time in times_by_url.items()
        ]
        deliver(
            lambda stream: start_window_file_sink(
                stream, files, str(tmp_path / "progress")
            ),
            mentions,
        )
        return sorted(collect_rows(files.read_groups(), "window_start", "pairs.url"))

    first_window = (at("10:00"), ["a", "c"])
    assert ingest_and_read_closed_windows(a="10:05", b="10:44:59") == []
    assert ingest_and_read_closed_windows(c="10:10", d="10:45") == [first_window]
    assert ingest_and_read_closed_windows() == [first_window]
    assert ingest_and_read_closed_windows(e="10:20", f="11:15") == [
        first_window,
        (at("10:30"), ["b", "d"]),
    ]
    assert [folder.name[:10] for folder in (tmp_path / "windows").iterdir()] == [
        "2018-08-08"
    ] * 2


def test_batches_from_new_checkpoint_do_not_collide_with_existing_batches(
    spark, frame, tmp_path
):
    files = WindowFiles(spark, str(tmp_path / "windows"))
    for run in ("first", "second"):
        source_table = AppendTable(spark, str(tmp_path / run), schemas.MENTIONS_SCHEMA)
        source_table.append(
            frame(
                schemas.MENTIONS_SCHEMA,
                [mention(run, "10:00"), mention("open", "11:00")],
            ),
            "all",
        )
        start_window_file_sink(
            source_table.stream(), files, str(tmp_path / f"{run}-progress")
        ).awaitTermination()
    assert sorted(collect_rows(files.read_groups(), "pairs.url")) == [
        (["first"],),
        (["second"],),
    ]


def test_extraction_limits_batch_size_and_recovers_from_crash(
    spark, frame, tmp_path, monkeypatch
):
    topic = FileTopic(spark, str(tmp_path / "topic"), messages_per_file=2)
    batches = [
        # The second payload is deliberately malformed.
        [make_article_json(), b"\xff{"],
        [
            make_article_json(timestamp="2018-08-08 10:45:00"),
            make_article_json(
                body="no name, so no effect on the watermark",
                timestamp="2018-08-08 23:00:00",
            ),
        ],
    ]
    for index, payloads in enumerate(batches):
        messages_df = frame(
            schemas.MESSAGES_SCHEMA, [message(0, payload) for payload in payloads]
        )
        topic.publish(messages_df.coalesce(1), f"batch-{index}")
    files = WindowFiles(spark, str(tmp_path / "windows"))
    word_lists = frame(schemas.STOP_WORDS_SCHEMA, STOP_WORDS), frame(
        schemas.LEXICON_SCHEMA, LEXICON
    )

    def start_query():
        return start_extraction(
            topic.stream(2), *word_lists, files, str(tmp_path / "progress")
        )

    def write_then_crash(groups_df, label, write=files.append_groups):
        write(groups_df, label)
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(files, "append_groups", write_then_crash)
        (failed_query := start_query()).awaitTermination()
    assert [progress.numInputRows for progress in failed_query.recentProgress] == [2, 2]
    start_query().awaitTermination()
    assert collect_rows(summarize_groups(files.read_groups())) == [
        (at("10:00"), "peru", "Lima", 1, 1, 0.75)
    ]


@pytest.mark.parametrize(
    "sizes", ["small small small", "large large large", "small large small"]
)
def test_lexicon_size_does_not_affect_results_or_restarts(
    spark, frame, tmp_path, sizes
):
    stop_words = frame(schemas.STOP_WORDS_SCHEMA, STOP_WORDS)
    small_lexicon = frame(schemas.LEXICON_SCHEMA, LEXICON)
    padding_df = spark.range(MAX_INLINE_WORDS).selectExpr("string(id)", "'en'", "0D")
    topic = FileTopic(spark, str(tmp_path / "topic"), messages_per_file=1)
    files = WindowFiles(spark, str(tmp_path / "out"))
    # The 10:10 message is not dropped as late: it arrives one batch after the watermark reaches its window end.
    for size, minutes in zip(sizes.split(), [["05"], ["45", "10"], ["15"]]):
        for minute in minutes:
            payload = make_article_json(timestamp=f"2018-08-08 10:{minute}:00")
            topic.publish(
                frame(schemas.MESSAGES_SCHEMA, [message(0, payload)]).coalesce(1),
                minute,
            )
        lexicon = small_lexicon.union(padding_df) if size == "large" else small_lexicon
        start_extraction(
            topic.stream(1), stop_words, lexicon, files, str(tmp_path / "progress")
        ).awaitTermination()
    assert collect_rows(summarize_groups(files.read_groups())) == [
        (at("10:00"), "peru", "Lima", 2, 1, 1.5)
    ]


def test_model_extraction_runs_on_streaming_input(spark, frame, tmp_path):
    def load_stub_model(lang: str):
        return lambda bodies: [
            ([(len(body), -1.0)], [(f" {lang} ", 0), ("G20", 0)]) for body in bodies
        ]

    topic = FileTopic(spark, str(tmp_path / "topic"))
    files = WindowFiles(spark, str(tmp_path / "out"))
    payloads = [
        make_article_json(region="brazil"),
        make_article_json(timestamp="2018-08-08 10:45:00"),
    ]
    topic.publish(
        frame(schemas.MESSAGES_SCHEMA, [message(0, payload) for payload in payloads]),
        "batch",
    )
    stop_words = frame(schemas.STOP_WORDS_SCHEMA, STOP_WORDS)
    query = start_model_extraction(
        topic.stream(), stop_words, load_stub_model, files, str(tmp_path / "at")
    )
    query.awaitTermination()
    assert collect_rows(summarize_groups(files.read_groups())) == [
        (at("10:00"), "brazil", "pt", 1, 1, -1.0)
    ]


def test_closed_windows_are_evicted_from_state(spark, deliver, tmp_path):
    def start_query(stream):
        return start_parquet_sink(
            aggregate_coverage_by_window(stream),
            str(tmp_path / "out"),
            str(tmp_path / "progress"),
        )

    with default_settings(spark, SMALL_STATE_CONFIG):
        query = deliver(
            start_query,
            [mention("a", "10:00"), mention("b", "10:01"), mention("c", "11:00")],
        )
        assert (
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
            == 1
        )
        output_files = sorted((tmp_path / "out").iterdir())
        deliver(start_query, [])
    assert sorted((tmp_path / "out").iterdir()) == output_files


def test_rolling_report_recovers_from_crash_without_double_counting(
    spark, frame, tmp_path, monkeypatch
):
    files = WindowFiles(spark, str(tmp_path / "windows"))

    def run_cycle(*lines: str) -> RollingReport:
        if lines:
            files.append_lines(
                frame("json_line string", [(line,) for line in lines]), f"n{len(lines)}"
            )
        job = RollingReport(spark, str(tmp_path / "rollup"))
        job.run_cycle(files)
        return job

    assert run_cycle().report.table.current_path() is not None
    run_cycle(
        make_window_line(),
        "{bad",
        make_window_line("2018-08-08T09:30:00.000Z", region="chile"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        inject_write_failure(patch, PublishedReport, "publish")
        run_cycle(
            make_window_line(
                "2018-08-08T07:30:00.000-03:00", scores=["1.0", "--1"], urls=["u", "v"]
            )
        )

    job = run_cycle()
    assert collect_rows(job.report.totals()) == [("peru", "Lima", 2, -0.125, 3)]
    assert set(collect_rows(job.state.read(), "window_start")) == {
        (at("10:00"),),
        (at("10:30"),),
    }
    assert collect_rows(job.bad_lines.read(), "json_line", "reason") == [
        ("{bad", "not_json")
    ]
    versions = job.state.table.versions()
    assert run_cycle().state.table.versions() == versions


def test_rolling_report_refreshes_while_running(spark, frame, tmp_path):
    files = WindowFiles(spark, str(tmp_path / "windows"))
    job = RollingReport(spark, str(tmp_path / "rollup"))
    query = job.start(files, every=timedelta(milliseconds=200))
    try:
        for expected_count, url in enumerate("ab", start=1):
            files.append_lines(
                frame("json_line string", [(make_window_line(urls=[url]),)]), url
            )
            query.processAllAvailable()
            assert collect_rows(job.report.totals(), "value") == [(expected_count,)]
    finally:
        query.stop()


def test_totals_count_distinct_articles_across_batches_and_crash(
    spark, deliver, tmp_path, monkeypatch
):
    job = EntityTotals(spark, str(tmp_path / "totals"))
    deliver(
        job.start, [mention("a", "10:00", sentiment=None), mention("z", None, "Quito")]
    )

    def write_then_crash(df, label, write=job.table.upsert):
        write(df, label)
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(job.table, "upsert", write_then_crash)
        deliver(
            job.start,
            [mention("a", "09:00", sentiment=1.0), mention("b", None, sentiment=-1.0)],
        )
    deliver(job.start, [])
    deliver(job.start, [mention("a", "09:00", sentiment=0.0)])
    assert sorted(collect_rows(job.read())) == [
        ("peru", "Lima", 4, 2, -0.25, at("10:00")),
        ("peru", "Quito", 1, 1, 0.5, None),
    ]


@pytest.mark.parametrize("forget_after", [None, timedelta(hours=1)])
def test_alert_is_emitted_immediately_and_exactly_once(
    spark, deliver, tmp_path, forget_after
):
    job = BreakingAlerts(spark, str(tmp_path / "alerts"), forget_after=forget_after)
    below_threshold = [
        mention(url, "10:00", "Quito", region)
        for url in "ab"
        for region in ("peru", "chile")
    ]
    deliver(job.start, below_threshold + [mention(url, "10:00") for url in "abcda"])
    assert job.alerts.read().isEmpty()
    deliver(job.start, [mention("a", "10:01", region="chile"), *below_threshold])
    assert collect_rows(job.alerts.read()) == [(at("10:00"), "Lima", 4)]
    deliver(job.start, [mention("e", "10:02"), mention("x", "20:00")])
    deliver(job.start, [mention("c", "10:03", "Quito")])
    late_alerts = [] if forget_after else [(at("10:00"), "Quito", 3)]
    assert sorted(collect_rows(job.alerts.read())) == [
        (at("10:00"), "Lima", 4),
        *late_alerts,
    ]


def test_every_qualifying_window_has_one_alert(spark, data_dir):
    qualifying_windows_sql = f"""
        WITH {WINDOWED_MENTIONS_CTE} SELECT window_start, entity, count(DISTINCT url) AS articles FROM timed
        GROUP BY ALL HAVING articles >= 3 AND count(DISTINCT region) >= 2
    """
    expected = sorted(fetch_sql_rows(qualifying_windows_sql, data_dir))
    alerts = sorted(collect_rows(plans.stream_breaking_alerts(spark, data_dir)))
    assert alerts and [alert[:2] for alert in alerts] == [row[:2] for row in expected]
    assert all(
        3 <= alert[2] <= expected_row[2]
        for alert, expected_row in zip(alerts, expected)
    )


def test_episodes_span_batches_and_evict_state_when_finished(
    spark, deliver, tmp_path, monkeypatch
):
    job = CoverageEpisodes(spark, str(tmp_path / "episodes"))
    deliver(job.start, [mention("a", "10:00"), mention("b", "10:40", sentiment=None)])
    deliver(job.start, [mention("a", "10:30", sentiment=1.0), mention("c", "11:24:59")])
    assert job.finished.read().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        inject_write_failure(patch, SnapshotTable, "replace")
        deliver(job.start, [mention("d", "11:25")])
    deliver(job.start, [])
    deliver(job.start, [mention("too late", "11:10")])
    assert collect_rows(job.finished.read()) == [
        ("peru", "Lima", at("10:00"), at("10:40"), 3, 2, 0.75)
    ]
    assert collect_rows(job.open.read(), "slot", "mention_count") == [(at("11:00"), 2)]
    assert sorted(collect_rows(job.articles.read(), "url")) == [("a",), ("c",), ("d",)]
    assert len(job.articles.labels()) == 2


def test_deduplication_keeps_one_delivery_per_article(spark, data_dir):
    deliveries = fetch_sql_rows(
        f"""
        WITH {PARSED_MESSAGES_CTE} SELECT url, region, event_time, msg_offset, title, body FROM readable
        WHERE {EXTRACTABLE_FILTER} AND event_time IS NOT NULL
        """,
        data_dir,
    )
    deduplicated_rows = collect_rows(plans.stream_drop_redeliveries(spark, data_dir))
    assert set(deduplicated_rows) < set(deliveries)
    assert sorted(row[:3] for row in deduplicated_rows) == sorted(
        {row[:3] for row in deliveries}
    )


@pytest.mark.parametrize(("hot_urls", "copies"), [([], 1), (["u"], 16)])
def test_headline_join_has_inclusive_bounds_and_evicts_state(
    spark, frame, deliver, tmp_path, hot_urls, copies
):
    topic = FileTopic(spark, str(tmp_path / "topic"))

    def start_query(mentions_df):
        joined_df = join_mentions_with_headlines(mentions_df, topic.stream(), hot_urls)
        return start_parquet_sink(
            joined_df, str(tmp_path / "out"), str(tmp_path / "progress")
        )

    def publish_article(event_time: str):
        payload = make_article_json(timestamp=f"2018-08-08 {event_time}:00")
        topic.publish(
            frame(schemas.MESSAGES_SCHEMA, [message(1, payload)]),
            event_time.replace(":", ""),
        )

    with default_settings(spark, SMALL_STATE_CONFIG):
        deliver(
            start_query,
            [
                mention("u", event_time)
                for event_time in ("09:49:59", "09:50", "10:20", "10:20:01")
            ],
        )
        publish_article("10:05")
        publish_article("20:00")
        query = deliver(start_query, [mention("other", "20:00")])
    joined_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "out")), "event_time", "title"
    )
    assert sorted(joined_rows) == [(at("09:50"), "t"), (at("10:20"), "t")]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1 + copies


@pytest.mark.parametrize("day", ["0001-01-02", "1969-12-31", "1970-01-01"])
def test_events_at_or_before_epoch_are_not_dropped_as_late(spark, tmp_path, day):
    times = [at("00:00", day), at("10:00")]
    tables = {
        "mentions": [("Lima", 0.75, "u", "peru", time, at("12:00")) for time in times],
        "news_messages": [
            message(n, make_article_json(timestamp=str(time)[:19]))
            for n, time in enumerate(times)
        ],
        "stop_words": STOP_WORDS,
        "polarity_lexicon": LEXICON,
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            tmp_path / f"{name}.parquet",
        )
    windowed_queries = [
        plans.mention_stream,
        plans.stream_window_article_counts,
        plans.stream_sliding_report,
    ]
    for query in [*windowed_queries, plans.window_stream_restart]:
        assert (times[0],) in collect_rows(query(spark, str(tmp_path)), "window_start")
    assert (times[0],) in collect_rows(
        plans.stream_mentions_with_headlines(spark, str(tmp_path)), "event_time"
    )


def test_totals_update_incrementally_without_reading_or_rewriting_table(
    spark, deliver, tmp_path, monkeypatch
):
    job = EntityTotals(spark, str(tmp_path / "totals"))
    deliver(job.start, [mention(f"u{n}", "10:00", f"E{n % 100}") for n in range(1000)])
    inject_write_failure(monkeypatch, UpsertTable, "read")
    query = deliver(job.start, [mention("u1", "10:00", "E1")])
    assert [
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ] == [1]
    assert (
        spark.read.parquet(f"{job.table.path}/{job.table.versions()[-1]}").count() == 1
    )


def test_open_episode_does_not_read_or_rewrite_earlier_articles(
    spark, frame, tmp_path, monkeypatch
):
    job = CoverageEpisodes(spark, str(tmp_path))
    read_calls = []
    job.apply(
        frame(
            schemas.MENTIONS_SCHEMA, [mention(f"u{n}", "10:00") for n in range(1000)]
        ),
        "large",
    )
    original_read = job.articles.read
    monkeypatch.setattr(
        job.articles,
        "read",
        lambda *labels: read_calls.append(labels) or original_read(*labels),
    )
    job.apply(frame(schemas.MENTIONS_SCHEMA, [mention("new", "10:20")]), "small")
    assert read_calls == [("small",)]
    assert (
        original_read("small").count(),
        collect_rows(job.open.read(), "mention_count"),
    ) == (1, [(1001,)])


def test_deduplication_stores_one_state_row_per_key(spark, deliver, tmp_path):
    def start_query(stream):
        deduplicated_df = deduplicate_stream(stream.repartition(4), ["url"])
        return start_parquet_sink(
            deduplicated_df, str(tmp_path / "out"), str(tmp_path / "progress")
        )

    with default_settings(spark, SMALL_STATE_CONFIG):
        [operator] = deliver(
            start_query, [mention(url, "10:00") for url in "ab" * 500]
        ).lastProgress.stateOperators
    assert operator.numRowsTotal == 2
    assert operator.customMetrics["numDroppedDuplicateRows"] <= 6


def test_sliding_report_stores_open_mentions_once_and_emits_each_window_once(
    spark, deliver, tmp_path, monkeypatch
):
    def make_job():
        return SlidingReport(
            spark, str(tmp_path / "sliding"), timedelta(hours=1), timedelta(minutes=15)
        )

    backlog = [
        mention("old", "07:00"),
        mention("a", "10:00"),
        mention("b", "10:30"),
        mention("untimed", None),
    ]
    deliver(make_job().start, backlog)
    assert sorted(collect_rows(make_job().open.read(), "url")) == [("a",), ("b",)]

    late_rows = [
        mention("too late", "09:29"),
        mention("partly late", "09:30", sentiment=None),
        mention("a", "10:20"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_write_failure(patch, SnapshotTable, "replace")
        deliver(make_job().start, [*late_rows, mention("c", "11:00")])
    deliver(make_job().start, [])
    expected = [
        (at(start), 1, 1, 0.5)
        for start in ("06:15", "06:30", "06:45", "07:00", "09:15")
    ]
    expected += [(at("09:30"), 3, 2, 0.25), (at("09:45"), 3, 2, 0.5)]
    actual = collect_rows(
        make_job().closed.read(),
        "window_start",
        "mention_count",
        "articles",
        "avg_sentiment",
    )
    assert sorted(actual) == expected
    assert sorted(collect_rows(make_job().open.read(), "url")) == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]
