"""Builders for small test inputs. All names, texts and URLs are synthetic."""

import json
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STOP_WORDS = [
    ("en", "the"),
    ("en", "it"),
    ("es", "el"),
    ("pt", "não"),
    ("es", "la casa"),
]
LEXICON = [
    ("good", "en", 0.75),
    ("bad", "en", -0.75),
    ("sad", "en", -0.25),
    ("plain", "en", 0.0),
    ("ótimo", "pt", 1.0),
    ("malo", "es", -0.5),
]


def at(clock: str, day: str = "2018-08-08") -> datetime:
    return datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = df.select(*(columns or ["*"])).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def object_id(counter: int, stored_at: datetime = at("10:00")) -> str:
    return f"{int(stored_at.timestamp()):08x}{counter:016x}"


def make_document(counter: int, **overrides) -> tuple:
    defaults = {
        "object_id": object_id(counter),
        "time_stamp": at("10:05:00.750"),
        "feed_region": "brazil",
        "raw_category": None,
        "title": None,
        "summary": None,
        "links": [("b", "u")],
    }
    return tuple((defaults | overrides).values())


def make_article_json(**overrides) -> bytes:
    defaults = {
        "body": "Lima had a good day.",
        "title": "t",
        "summary": "s",
        "region": "peru",
        "timestamp": "2018-08-08 10:05:00",
        "rawCategory": "world",
        "url": "u",
    }
    return json.dumps(defaults | overrides).encode()


def message(
    offset: int, value: bytes | None, appended_at: datetime = at("10:06")
) -> tuple:
    return (offset, "news", b"raw", value, appended_at)


def mention(
    url: str,
    clock: str | None,
    entity: str = "Lima",
    region: str = "peru",
    sentiment: float | None = 0.5,
) -> tuple:
    return (entity, sentiment, url, region, at(clock) if clock else None, at("12:00"))


def make_window_line(
    start="2018-08-08T10:00:00.000Z",
    region="peru",
    entity="Lima",
    scores=("0.5",),
    urls=("u",),
) -> str:
    return json.dumps(
        {
            "window": {"start": start},
            "region": region,
            "entity": entity,
            "collect_list(sentiment)": scores,
            "collect_list(url)": urls,
        }
    )
