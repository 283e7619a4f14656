"""Extract scored mentions from article messages and write closed windows to JSON files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane.functions.times import format_interval, utc_date
from newsvane.operators.annotations import (
    ModelLoader,
    align_mentions,
    annotate_with_model,
)
from newsvane.operators.articles import get_extractable_articles
from newsvane.operators.extraction import (
    filter_articles_with_mentions,
    extract_mentions,
)
from newsvane.operators.window_lines import find_oversized_groups, window_groups
from newsvane.session import cached
from newsvane.settings import LATENESS, WINDOW
from newsvane.sources.window_files import WindowFiles
from newsvane.streaming.event_clock import EventTimeShifter
from newsvane.streaming.runtime import start_foreach_batch


def start_extraction(
    messages: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    window_files: WindowFiles,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start extracting mentions using rules and word lists. Invalid messages are skipped without failing.

    Articles with at least one mention are buffered in state and scored in batch when their window
    closes. The lexicon therefore does not affect streaming state or timing: it can be any size, and
    restarting with a new lexicon applies it to all windows that are still open.
    """

    def score_and_write(closed_windows: DataFrame, label: str) -> None:
        with cached(closed_windows):
            if day := _get_latest_day(closed_windows):
                with cached(
                    extract_mentions(closed_windows, stop_words, lexicon)
                ) as mentions:
                    _write_window_groups(mentions, window_files, day, label)

    articles = filter_articles_with_mentions(
        get_extractable_articles(messages), stop_words
    )
    counts = _count_by_closed_window(
        articles, LATENESS, "region", "url", "lang", "body"
    )
    return start_foreach_batch(counts, score_and_write, checkpoint, every)


def start_model_extraction(
    messages: DataFrame,
    stop_words: DataFrame,
    loader: ModelLoader,
    window_files: WindowFiles,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start extracting mentions using the caller's language models for sentences, scores and entities."""
    articles = get_extractable_articles(messages).select(
        F.col("msg_offset").alias("article_id"),
        "event_time",
        "region",
        "url",
        "lang",
        "body",
    )
    mentions = align_mentions(annotate_with_model(articles, loader), stop_words)
    return start_window_file_sink(mentions, window_files, checkpoint, every)


def start_window_file_sink(
    mentions: DataFrame,
    window_files: WindowFiles,
    checkpoint: str,
    every: timedelta | None = None,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Write each window's groups once, when the latest event time is ``lateness`` past its end.

    Open windows are stored as counts per article and score rather than as growing lists, so the
    state for a hot entity is distributed across all partitions.
    """

    def write_closed_windows(closed_windows: DataFrame, label: str) -> None:
        with cached(closed_windows):
            if day := _get_latest_day(closed_windows):
                _write_window_groups(closed_windows, window_files, day, label)

    counts = _count_by_closed_window(
        mentions.dropna(subset="sentiment"),
        lateness,
        "region",
        "entity",
        "url",
        "sentiment",
    )
    return start_foreach_batch(counts, write_closed_windows, checkpoint, every)


def _count_by_closed_window(
    df: DataFrame, lateness: timedelta, *keys: str
) -> DataFrame:
    """Count rows by window and ``keys`` as ``copies``, emitted once the window has closed."""
    shifter = EventTimeShifter()
    return (
        shifter.watermarked(df.select("event_time", *keys), lateness)
        .groupBy(F.window("event_time", format_interval(WINDOW)), *keys)
        .agg(F.count("*").alias("copies"))
        .select(shifter.real("window.start").alias("window_start"), *keys, "copies")
    )


def _get_latest_day(closed_windows: DataFrame) -> str | None:
    """Return the UTC date of the latest window, or ``None`` for an empty batch.

    This evaluates every partition of the batch, which commits the state even if no window has closed.
    """
    return closed_windows.agg(utc_date(F.max("window_start")).cast("string")).first()[0]


def _write_window_groups(
    mentions: DataFrame, window_files: WindowFiles, day: str, label: str
) -> None:
    """Write groups to a directory prefixed with the latest window's date, so old batches can expire by name."""
    window_files.append_groups(
        window_groups(mentions, find_oversized_groups(mentions)), f"{day}-{label}"
    )
