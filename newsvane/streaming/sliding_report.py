"""Sliding-window coverage over the mention stream, storing each mention in state only once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane.functions.times import shift_timestamp
from newsvane.settings import LATENESS
from newsvane.sources.stored import AppendTable, SnapshotTable
from newsvane.streaming.runtime import start_foreach_batch
from newsvane.streaming.windows import aggregate_coverage_by_window

OPEN_MENTIONS_SCHEMA = (
    "event_time timestamp, region string, entity string, url string, sentiment double"
)

CLOSED_WINDOWS_SCHEMA = """
    region string, entity string, mention_count bigint, articles bigint, score_sum double,
    avg_sentiment double, window_start timestamp, window_end timestamp
"""


class SlidingReport:
    """Appends a window's rows to ``closed`` once the latest event time is ``lateness`` past its end.

    Late rows for a closed window are dropped. The state table, ``open``, holds only mentions that
    belong to an open window, so windows that open and close within one batch never enter state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: timedelta,
        slide: timedelta,
        lateness: timedelta = LATENESS,
    ):
        if not timedelta(0) < slide <= size or lateness < timedelta(0):
            raise ValueError(
                "The slide must be positive and at most the size, and the lateness not negative."
            )
        self.open = SnapshotTable(spark, f"{folder}/open", OPEN_MENTIONS_SCHEMA, keep=1)
        self.closed = AppendTable(spark, f"{folder}/closed", CLOSED_WINDOWS_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"
        self._size = size
        self._slide = slide
        self._lateness = lateness

    def start(
        self, mentions_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(mentions_df, self.apply, self._checkpoint, every)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch idempotently, skipping steps already completed for ``label``."""
        if self.open.has(label):
            return
        state_df = self.open.read()
        mentions_df = state_df.unionByName(batch_df.select(*state_df.columns))
        prev_cutoff = self._first_open_window(state_df)
        cutoff = self._first_open_window(mentions_df)
        event_time = F.col("event_time")
        start = F.col("window_start")
        last_closed_end = shift_timestamp(cutoff, self._size - self._slide)
        windows_df = aggregate_coverage_by_window(
            mentions_df.where(event_time < last_closed_end), self._size, self._slide
        )
        self.closed.append(
            windows_df.where(
                (start < cutoff) & (prev_cutoff.isNull() | (start >= prev_cutoff))
            ),
            label,
        )
        self.open.replace(mentions_df.where(event_time >= cutoff), label)

    def _first_open_window(self, mentions_df: DataFrame) -> Column:
        """Return the start of the earliest open window, or null if no mention has an event time.

        The latest mention always stays in state, so the result never decreases between batches.
        """
        max_event_us = mentions_df.agg(F.unix_micros(F.max("event_time"))).first()[0]
        if max_event_us is None:
            return F.lit(None).cast("timestamp")
        slide_us = self._slide // timedelta.resolution
        close_delay_us = (self._size + self._lateness) // timedelta.resolution
        return F.timestamp_micros(
            F.lit(((max_event_us - close_delay_us) // slide_us + 1) * slide_us)
        )
