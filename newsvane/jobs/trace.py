"""Reconcile the feed with the report: trace whether each line was reported, or where and why it was dropped."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.functions.times import window_start
from newsvane.jobs.end_to_end import AllStages
from newsvane.operators.articles import dead_letters, get_extractable_articles
from newsvane.operators.extraction import find_entities
from newsvane.operators.feed import get_latest_bookmark, split_malformed
from newsvane.operators.skew import summary_join
from newsvane.session import materialize
from newsvane.settings import FIRST_RUN_SINCE
from newsvane.sources.stored import SnapshotTable

OUTCOMES_SCHEMA = "object_id string, raw_line string, fate string, mention_count bigint"


def trace_documents(
    feed: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    folder: str,
    since: datetime = FIRST_RUN_SINCE,
) -> SnapshotTable:
    """Run the pipeline under ``folder`` and store each line's outcome (``fate``), derived from the stage outputs.

    Excluded lines are recorded per stage under ``left_out``: ``damaged``, ``no_id``, ``too_early`` or
    ``invalid`` for ingest; ``excluded_region``, ``no_mentions`` or ``window_open`` for extraction; and
    ``evicted`` for the rollup. All other lines are ``reported``. A run with no new input writes
    nothing.
    """
    spark = feed.sparkSession
    pipeline = AllStages(spark, folder, since)
    pipeline.run(feed, stop_words, lexicon)
    label = f"{get_latest_bookmark(pipeline.ingest.bookmarks.read())}-{len(pipeline.ingest.rejects.labels())}"
    trace = SnapshotTable(spark, f"{folder}/trace", OUTCOMES_SCHEMA)
    if trace.has(label):
        return trace

    def record_exclusions(stage: str, *dfs: DataFrame) -> DataFrame:
        table = SnapshotTable(spark, f"{folder}/left_out/{stage}", OUTCOMES_SCHEMA)
        table.replace(_union_by_name(*dfs), label)
        return table.read()

    messages = pipeline.topic.read()
    outcome = F.col("fate")
    malformed_rows = pipeline.ingest.rejects.read().where(
        F.col("reason").isin("damaged", "no_id")
    )
    unpublished = split_malformed(feed)[0].join(messages, "object_id", "left_anti")
    unpublished_reason = F.when(
        F.col("time_stamp") < F.lit(since), "too_early"
    ).otherwise("invalid")
    articles = materialize(_get_article_outcomes(pipeline, stop_words))
    outcomes = _union_by_name(
        record_exclusions(
            "ingest",
            malformed_rows.select("raw_line", F.col("reason").alias("fate")),
            unpublished.select("object_id", unpublished_reason.alias("fate")),
        ),
        record_exclusions(
            "extraction",
            dead_letters(messages).select("object_id", F.col("reason").alias("fate")),
            articles.where(outcome.isin("no_mentions", "window_open")),
        ),
        record_exclusions("rollup", articles.where(outcome == "evicted")),
        articles.where(outcome == "reported"),
    )
    trace.replace(outcomes.fillna({"mention_count": 0}), label)
    return trace


def _get_article_outcomes(pipeline: AllStages, stop_words: DataFrame) -> DataFrame:
    def with_window_flag(df: DataFrame, windows: DataFrame, flag_col: str) -> DataFrame:
        window_starts = windows.select(
            "window_start", F.lit(True).alias(flag_col)
        ).distinct()
        return summary_join(df, window_starts, ["window_start"], "left")

    articles = get_extractable_articles(pipeline.topic.read())
    mentions = find_entities(articles.select("object_id", "lang", "body"), stop_words)
    counts = mentions.groupBy("object_id").agg(F.count("*").alias("mention_count"))
    df = articles.select("object_id", window_start("event_time").alias("window_start"))
    df = with_window_flag(
        df.join(counts, "object_id", "left"),
        pipeline.windows.read_groups(),
        "is_closed",
    )
    outcome = (
        F.when(F.col("mention_count").isNull(), "no_mentions")
        .when(F.col("is_kept"), "reported")
        .when(F.col("is_closed"), "evicted")
        .otherwise("window_open")
    )
    return with_window_flag(df, pipeline.rollup.state.read(), "is_kept").select(
        "object_id", outcome.alias("fate"), "mention_count"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
