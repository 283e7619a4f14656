"""Time expressions. All of them work in UTC, whatever the session's time zone is."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.settings import WINDOW

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_whole_seconds(duration: timedelta) -> int:
    return duration // timedelta(seconds=1)


def format_interval(duration: timedelta) -> str:
    """The duration as windows, watermarks and triggers want it."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def shift_timestamp(time: Column | str, by: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + by // timedelta(microseconds=1))


def window_start(time: Column | str, size: timedelta = WINDOW) -> Column:
    """The start of the epoch-aligned window ``[start, start + size)`` that holds ``time``."""
    second = F.unix_seconds(time)
    return F.timestamp_seconds(second - F.pmod(second, to_whole_seconds(size)))


def utc_date(time: Column | str) -> Column:
    return _to_utc_ntz(time).cast("date")


def format_event_time(time: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with the fraction cut off, as article messages carry it."""
    return _to_utc_ntz(time).cast("string")


def parse_event_time(text: Column) -> Column:
    """The inverse of :func:`format_event_time`; null for any other form or an impossible time."""
    instant = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), instant)


def format_window_edge(time: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.000Z``, as window files carry a window's start and end."""
    return F.concat(F.translate(format_event_time(time), " ", "T"), F.lit(".000Z"))


def parse_window_start(text: Column) -> Column:
    """The instant of ``yyyy-MM-ddTHH:mm:ss.SSS`` plus ``Z`` or an offset; otherwise null."""
    form = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\.\d\d\d(?:Z|[+-]\d\d:\d\d)\z"
    return F.when(text.rlike(form), text.try_cast("timestamp"))


def object_id_to_epoch_seconds(object_id: Column | str) -> Column:
    """The epoch second at which a document was stored: the first eight hex digits of its id."""
    return F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint")


def _to_utc_ntz(time: Column | str) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch)
