"""Jobs that build date-partitioned history tables. A rerun overwrites only the partitions it covers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.functions.times import utc_date
from newsvane.operators import rollup, window_lines
from newsvane.operators.articles import get_extractable_articles
from newsvane.operators.extraction import extract_mentions
from newsvane.session import cached
from newsvane.sources.stored import PartitionedTable, SnapshotTable

DAILY_REPORTS_SCHEMA = "country string, name string, value bigint, avg_sentiment double"

SCORE_HISTORY_SCHEMA = """
    file_name string, line_no bigint, window_start timestamp, region string, entity string,
    item_no int, url string, sentiment double
"""

BAD_LINES_SCHEMA = "file_name string, line_no bigint, json_line string, reason string"


def backfill_daily_reports(
    messages: DataFrame, stop_words: DataFrame, lexicon: DataFrame, path: str
) -> PartitionedTable:
    """Reprocess all messages into daily reports, for example after the word lists change.

    If a date has articles but no longer yields any mentions, its existing report is removed.
    """
    articles = get_extractable_articles(messages).select(
        utc_date("event_time").alias("report_date"), "region", "url", "lang", "body"
    )
    mentions = rollup.rename_to_report_columns(
        extract_mentions(articles, stop_words, lexicon)
    )
    group_keys = ["report_date", *rollup.REPORT_KEY]
    reports = rollup.coverage(
        rollup.aggregate_url_sentiment(mentions, *group_keys),
        *group_keys,
        count_as="value",
    )
    table = _date_partitioned_table(
        messages.sparkSession, path, DAILY_REPORTS_SCHEMA, "report_date"
    )
    report_dates = [
        day
        for (day,) in articles.select(F.col("report_date").cast("string"))
        .distinct()
        .collect()
    ]
    table.replace_partitions(reports, spread_by=rollup.REPORT_KEY, covered=report_dates)
    return table


def rebuild_state(mentions: DataFrame, path: str) -> PartitionedTable:
    """Store the aggregated scores for every window, from which any past report can be derived."""
    table = _date_partitioned_table(
        mentions.sparkSession, path, schemas.STATE_SCHEMA, "window_date"
    )
    table.replace_partitions(
        _with_window_date(rollup.aggregate_window_url_scores(mentions)),
        spread_by=rollup.STATE_KEY,
    )
    return table


def compact_window_lines(
    lines: DataFrame, output_dir: str
) -> tuple[PartitionedTable, SnapshotTable]:
    """Compact the lines of many small window files into a typed table with a few large files.

    ``lines`` must contain every line for the dates it covers. Return the score history table and
    the table of rejected lines.
    """
    spark = lines.sparkSession
    history_table = _date_partitioned_table(
        spark, f"{output_dir}/scores", SCORE_HISTORY_SCHEMA, "window_date"
    )
    bad_lines_table = SnapshotTable(spark, f"{output_dir}/bad_lines", BAD_LINES_SCHEMA)
    raw_lines = lines.select("file_name", "line_no", "json_line")
    with cached(window_lines.validate_lines(raw_lines)) as validated_lines:
        scores = window_lines.explode_groups(
            window_lines.get_valid_groups(validated_lines)
        )
        history_table.replace_partitions(
            _with_window_date(scores), spread_by=["file_name", "line_no"]
        )
        bad_lines_table.replace(window_lines.get_rejected_lines(validated_lines))
    return history_table, bad_lines_table


def describe_score_history(scores: DataFrame) -> DataFrame:
    """Compute per-window control totals for reconciling a compacted table with its source files."""
    return scores.groupBy("window_start").agg(
        F.count_distinct("file_name").alias("source_files"),
        F.count_if(F.col("item_no") == 0).alias("source_lines"),
        F.count_distinct("region", "entity").alias("entity_groups"),
        F.count("*").alias("score_count"),
        F.sum("sentiment").alias("score_sum"),
    )


def _with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", utc_date("window_start"))


def _date_partitioned_table(
    spark: SparkSession, path: str, schema: str, date_column: str
) -> PartitionedTable:
    return PartitionedTable(
        spark, path, f"{schema}, {date_column} date", partition_by=date_column
    )
