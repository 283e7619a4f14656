"""Plans for window files, roll-up state and data quality checks on the input mentions."""

from pyspark.sql import DataFrame, SparkSession

from newsvane.jobs import history
from newsvane.jobs.state import StateStore
from newsvane.operators import mention_audit, rollup, window_lines
from newsvane.session import materialize_to_parquet, new_work_dir
from newsvane.sources.tables import read_table
from newsvane.sources.window_files import WindowFiles


def window_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window files from the stored mentions and return the groups written."""
    mentions = rollup.assign_windows(
        read_table(spark, data_dir, "mentions").dropna(subset="sentiment")
    )
    oversized_groups = window_lines.find_oversized_groups(mentions)
    window_files = WindowFiles(spark, new_work_dir(spark, "windows"))
    groups = window_lines.window_groups(mentions, oversized_groups)
    window_files.append_groups(groups.where("NOT is_split"), "backfill")
    if oversized_groups is not None:
        window_files.append_groups(groups.where("is_split"), "backfill-split")
    return window_lines.merge_split_groups(
        window_files.read_groups("backfill"), window_files.read_groups("backfill-split")
    )


def window_url_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the roll-up state from the full history of stored mentions."""
    mentions = read_table(spark, data_dir, "mentions")
    return (
        history.rebuild_state(mentions, new_work_dir(spark, "state"))
        .read()
        .drop("window_date")
    )


def window_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles per window, region and entity, including open windows."""
    mentions = rollup.assign_windows(read_table(spark, data_dir, "mentions"))
    return rollup.count_distinct_articles(mentions, *window_lines.GROUP)


def parse_window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the window files into a typed table with one row per (URL, score) pair."""
    return window_lines.explode_groups(
        window_lines.get_valid_groups(_read_validated_lines(spark, data_dir))
    ).select("file_name", "line_no", "item_no", *window_lines.GROUP, "url", "sentiment")


def window_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their file name, line number and rejection reason."""
    rejected_lines = window_lines.get_rejected_lines(
        _read_validated_lines(spark, data_dir)
    )
    return materialize_to_parquet(
        rejected_lines.select("file_name", "line_no", "reason", "json_line"),
        "line-quarantine",
    )


def compact_window_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the window files into one history table and return its per-window totals."""
    lines = read_table(spark, data_dir, "window_lines", spread=True)
    scores_table, _ = history.compact_window_lines(
        lines, new_work_dir(spark, "compacted")
    )
    return history.describe_score_history(scores_table.read())


def merge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the window files into the saved state and return it with each key's merge outcome."""
    saved_state = read_table(spark, data_dir, "saved_state")
    state_store = StateStore(spark, new_work_dir(spark, "state"), initial=saved_state)
    state_store.merge(parse_window_lines(spark, data_dir), "window-lines")
    return state_store.table.read()


def country_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise retained and evicted data per country, and flag the countries still in the report."""
    return rollup.summarize_retention_by_country(
        read_table(spark, data_dir, "mentions")
    )


def packed_mention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions that fail a round trip through the packed ``entity---score---url`` format."""
    return mention_audit.find_round_trip_failures(
        read_table(spark, data_dir, "mentions")
    )


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions per country that would be dropped under different watermark delays."""
    return mention_audit.lateness_tradeoff(read_table(spark, data_dir, "mentions"))


def future_dated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with an event time after their arrival time, which close windows early."""
    return mention_audit.future_dated_articles(read_table(spark, data_dir, "mentions"))


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_lines.validate_lines(
        read_table(spark, data_dir, "window_lines", spread=True)
    )
