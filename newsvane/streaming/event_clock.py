"""Watermarking that preserves event times at or before the Unix epoch."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.times import format_interval, shift_timestamp
from newsvane.settings import WINDOW

_EVENT_TIME_OFFSET = timedelta(days=730_485)


@dataclass(frozen=True)
class EventTimeShifter:
    """Shifts event time forward 2,000 years, rounded down to a multiple of ``step`` to keep windows aligned.

    Spark's watermark starts at the Unix epoch, so rows at or before it would be dropped as late,
    and the epoch is a common default date. The shift moves every date from year 1 on past the epoch.
    Streaming progress reports also show shifted times.
    """

    step: timedelta = WINDOW

    def watermarked(self, df: DataFrame, lateness: timedelta) -> DataFrame:
        """Drop rows with a null ``event_time``, shift the column forward and apply a watermark."""
        events = df.where(F.col("event_time").isNotNull())
        shifted_events = events.withColumn(
            "event_time", shift_timestamp("event_time", self._lead)
        )
        return shifted_events.withWatermark("event_time", format_interval(lateness))

    def real(self, shifted_time: Column | str) -> Column:
        return shift_timestamp(shifted_time, -self._lead)

    @property
    def _lead(self) -> timedelta:
        return _EVENT_TIME_OFFSET // self.step * self.step
