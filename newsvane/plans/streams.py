"""Plans that run the streaming jobs over stored tables until all available input is processed."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.jobs.end_to_end import AllStages
from newsvane.operators.rollup import REPORT_KEY, rename_to_report_columns
from newsvane.operators.window_lines import GROUP, summarize_groups
from newsvane.session import new_work_dir
from newsvane.sources.tables import read_table, stream_table
from newsvane.sources.window_files import WindowFiles
from newsvane.streaming.alerts import BreakingAlerts
from newsvane.streaming.episodes import CoverageEpisodes
from newsvane.streaming.extraction import start_extraction
from newsvane.streaming.headlines import find_hot_urls, join_mentions_with_headlines
from newsvane.streaming.heavy_entities import EntityHeavyHitters
from newsvane.streaming.late_mentions import RepairableHistory
from newsvane.streaming.redeliveries import first_deliveries
from newsvane.streaming.replay import (
    run_until_caught_up,
    replay,
    replay_with_transform,
    split_at_timestamps,
    split_evenly,
    configure_state_store,
)
from newsvane.streaming.rolling_report import RollingReport
from newsvane.streaming.sliding_report import SlidingReport
from newsvane.streaming.totals import EntityTotals
from newsvane.streaming.windows import aggregate_coverage_by_window

RESTART_TIMES = (
    datetime(2018, 8, 8, 2, tzinfo=timezone.utc),
    datetime(2018, 8, 8, 6, tzinfo=timezone.utc),
)

BATCH_ENDS = tuple(
    datetime(2018, 8, 8, hour, tzinfo=timezone.utc) for hour in (4, 7, 9)
)


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, extraction and rollup in sequence and return the published report."""
    report = AllStages(spark, new_work_dir(spark, "all-stages")).run(
        read_table(spark, data_dir, "feed_documents"),
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "polarity_lexicon"),
    )
    return report.totals().drop("score_count")


def mention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions from the topic stream into window files and return per-group totals."""
    work_dir = new_work_dir(spark, "extraction")
    window_files = WindowFiles(spark, f"{work_dir}/windows")
    with configure_state_store(read_table(spark, data_dir, "news_messages")):
        start_extraction(
            stream_table(spark, data_dir, "news_messages", spread=True),
            read_table(spark, data_dir, "stop_words"),
            read_table(spark, data_dir, "polarity_lexicon"),
            window_files,
            f"{work_dir}/checkpoint",
        ).awaitTermination()
    return summarize_groups(window_files.read_groups())


def rollup_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending window files into the saved state and return the published report."""
    work_dir = new_work_dir(spark, "rollup")
    job = RollingReport(
        spark, work_dir, initial_state=read_table(spark, data_dir, "saved_state")
    )
    window_files = WindowFiles(spark, f"{work_dir}/windows")
    window_files.append_lines(
        read_table(spark, data_dir, "window_lines", spread=True), "waiting"
    )
    job.run_cycle(window_files)
    return job.report.totals()


def rolling_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report incrementally as window files arrive, restarting the job between batches."""
    work_dir = new_work_dir(spark, "rolling-report")
    window_files = WindowFiles(spark, f"{work_dir}/windows")
    lines = read_table(spark, data_dir, "window_lines", spread=True)
    for batch_index, batch in enumerate(split_evenly(lines, "written_at")):
        window_files.append_lines(batch, f"delivery-{batch_index}")
        RollingReport(spark, work_dir).run_cycle(window_files)
    return RollingReport(spark, work_dir).report.totals()


def window_stream_restart(
    spark: SparkSession,
    data_dir: str,
    restart_times: Sequence[datetime] = RESTART_TIMES,
) -> DataFrame:
    """Return aggregates for closed 30-minute windows, restarting the mention stream at the given times."""

    def aggregate_mentions(mentions: DataFrame) -> DataFrame:
        url_count = F.col("articles").alias("url_count")
        return aggregate_coverage_by_window(mentions).select(
            *GROUP, "mention_count", url_count, "score_sum"
        )

    batches = split_at_timestamps(
        read_table(spark, data_dir, "mentions"), "arrived_at", restart_times
    )
    return replay_with_transform(
        batches, new_work_dir(spark, "window-groups"), aggregate_mentions
    )


def late_mention_repair(
    spark: SparkSession, data_dir: str, batch_ends: Sequence[datetime] = BATCH_ENDS
) -> DataFrame:
    """Stream mentions into a history table, merge in late arrivals and return the corrections."""
    work_dir = new_work_dir(spark, "repaired-history")
    job = RepairableHistory(spark, work_dir)
    replay(
        split_at_timestamps(
            read_table(spark, data_dir, "mentions"), "arrived_at", batch_ends
        ),
        work_dir,
        job.start,
    )
    job.repair()
    return job.corrections()


def stream_window_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct article counts and mean sentiment per closed 30-minute window, country and entity."""
    counts = aggregate_coverage_by_window(stream_table(spark, data_dir, "mentions"))
    return _run_stream_to_completion(
        counts.select(*GROUP, "articles", "avg_sentiment"), data_dir, "mentions"
    )


def stream_sliding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report over one-hour windows that slide every 15 minutes."""
    job = SlidingReport(
        spark,
        new_work_dir(spark, "sliding"),
        size=timedelta(hours=1),
        slide=timedelta(minutes=15),
    )
    job.start(stream_table(spark, data_dir, "mentions")).awaitTermination()
    return rename_to_report_columns(job.closed.read()).select(
        "window_start",
        "window_end",
        *REPORT_KEY,
        F.col("articles").alias("value"),
        "avg_sentiment",
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's articles, regardless of how often or how late they are redelivered."""

    def deduplicate_articles(messages: DataFrame) -> DataFrame:
        columns = ["url", "region", "event_time", "msg_offset", "title", "body"]
        return first_deliveries(messages).select(*columns)

    batches = split_evenly(read_table(spark, data_dir, "news_messages"), "appended_at")
    return replay_with_transform(
        batches, new_work_dir(spark, "first-deliveries"), deduplicate_articles
    )


def stream_mentions_with_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich mentions with their article's headline and category using a stream-stream join."""
    joined = join_mentions_with_headlines(
        stream_table(spark, data_dir, "mentions"),
        stream_table(spark, data_dir, "news_messages"),
        hot_urls=find_hot_urls(read_table(spark, data_dir, "mentions")),
    )
    return _run_stream_to_completion(joined, data_dir, "mentions", "news_messages")


def stream_coverage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed coverage episodes for each country and entity."""
    job = CoverageEpisodes(spark, new_work_dir(spark, "episodes"))
    job.start(stream_table(spark, data_dir, "mentions")).awaitTermination()
    return job.finished.read()


def stream_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time totals by country and entity, maintained with streaming upserts."""
    work_dir = new_work_dir(spark, "totals")
    job = EntityTotals(spark, work_dir)
    replay(
        _read_mention_batches(spark, data_dir, "url", "event_time", "sentiment"),
        work_dir,
        job.start,
    )
    return job.read()


def stream_breaking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per entity and 30-minute window with at least three articles from two or more countries."""
    work_dir = new_work_dir(spark, "alerts")
    job = BreakingAlerts(spark, work_dir)
    replay(
        _read_mention_batches(spark, data_dir, "url", "event_time"), work_dir, job.start
    )
    return job.alerts.read()


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's heavy-hitter entities from the stream using bounded memory."""
    work_dir = new_work_dir(spark, "heavy-entities")
    job = EntityHeavyHitters(spark, work_dir)
    replay(_read_mention_batches(spark, data_dir), work_dir, job.start)
    return job.read()


def _run_stream_to_completion(
    stream: DataFrame, data_dir: str, *source_tables: str
) -> DataFrame:
    spark = stream.sparkSession
    with configure_state_store(
        *(read_table(spark, data_dir, name) for name in source_tables)
    ):
        return run_until_caught_up(stream, new_work_dir(spark, "stream"))


def _read_mention_batches(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Split all mentions into batches by arrival time, selecting region, entity and ``columns``."""
    batches = split_evenly(read_table(spark, data_dir, "mentions"), "arrived_at")
    return [batch.select("region", "entity", *columns) for batch in batches]
