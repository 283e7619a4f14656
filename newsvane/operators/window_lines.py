"""The JSON Lines format used to pass closed windows from extraction to the rollup.

Each line holds one window, region and entity with two parallel arrays: the i-th score belongs to
the i-th URL. All leaf values are strings.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.arrays import bind, evaluate_once
from newsvane.functions.json_text import json_string, json_strings, parse_json_object
from newsvane.functions.text import parse_score
from newsvane.functions.times import (
    format_window_edge,
    parse_window_start,
    shift_timestamp,
)
from newsvane.operators.skew import lookup_join
from newsvane.session import cached, materialize
from newsvane.settings import WINDOW

GROUP = ("window_start", "region", "entity")
PAIRS_PER_LINE = 20_000

# JSON keys of the two parallel arrays.
SCORES_KEY = "collect_list(sentiment)"
URLS_KEY = "collect_list(url)"

LINE_SCHEMA = f"""
    window struct<start: string, end: string>, region string, entity string,
    `{SCORES_KEY}` array<string>, `{URLS_KEY}` array<string>
"""

_PAIRS_TYPE = "array<struct<url: string, sentiment: double>>"

# Variant columns preserve the JSON type, so numbers are not silently coerced to strings.
_RAW_LINE_SCHEMA = f"""
    window struct<start: variant>, region variant, entity variant, `{SCORES_KEY}` variant, `{URLS_KEY}` variant
"""


def find_oversized_groups(
    mentions: DataFrame, pairs_per_line: int = PAIRS_PER_LINE
) -> DataFrame | None:
    """Return groups exceeding ``pairs_per_line`` mentions with their ``size``, or ``None`` if there are none."""
    group_sizes = mentions.groupBy(*GROUP).agg(
        F.sum(_copy_count(mentions)).alias("size")
    )
    with cached(group_sizes.where(F.col("size") > pairs_per_line)) as oversized:
        return materialize(oversized) if oversized.count() else None


def window_groups(
    mentions: DataFrame,
    oversized: DataFrame | None,
    pairs_per_line: int = PAIRS_PER_LINE,
) -> DataFrame:
    """Collect mentions into sorted (URL, score) ``pairs`` per window, region and entity.

    ``mentions`` must have a ``window_start`` column; an optional ``copies`` column gives the number
    of mentions each row represents. Groups from :func:`find_oversized_groups` are split into rows of
    about ``pairs_per_line`` pairs, built in separate tasks and flagged with ``is_split``. The rollup
    merges a group's lines, so splitting does not affect results.
    """
    df = mentions.select(
        *GROUP,
        F.struct("url", "sentiment").alias("pair"),
        _copy_count(mentions).alias("copies"),
    )
    unsplit_cols = {"is_split": F.lit(False), "line": F.lit(0)}
    if oversized is None:
        df = df.withColumns(unsplit_cols)
    else:
        with_sizes = lookup_join(
            df, oversized, GROUP, "left", oversized.count(), "size"
        )
        split = _assign_lines(
            with_sizes.where(F.col("size").isNotNull()), pairs_per_line
        ).withColumn("is_split", F.lit(True))
        df = (
            with_sizes.where(F.col("size").isNull())
            .withColumns(unsplit_cols)
            .unionByName(split, allowMissingColumns=True)
        )
    pairs = F.flatten(
        F.collect_list(F.array_repeat("pair", F.col("copies").cast("int")))
    )
    return df.groupBy(*GROUP, "is_split", "line").agg(
        F.sort_array(pairs).alias("pairs")
    )


def _copy_count(mentions: DataFrame) -> Column:
    return F.col("copies") if "copies" in mentions.columns else F.lit(1)


def _assign_lines(df: DataFrame, pairs_per_line: int) -> DataFrame:
    """Assign each row a ``line`` by hash. One pair's copies may fill several lines, so they are chunked first."""
    chunk_size = max(pairs_per_line // 100, 1)
    copies = F.col("copies")
    chunk_start = F.col("first_copy")
    return (
        df.groupBy(*GROUP, "size", "pair")
        .agg(F.sum(copies).alias("copies"))
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk_size)))
        )
        .withColumn(
            "line",
            F.pmod(
                F.xxhash64("pair", chunk_start), F.ceil(F.col("size") / pairs_per_line)
            ),
        )
        .withColumn("copies", F.least(copies - chunk_start + 1, F.lit(chunk_size)))
    )


def encode_groups(groups: DataFrame) -> DataFrame:
    """Convert groups to ``LINE_SCHEMA``, ready to be written as JSON."""
    window_bounds = F.struct(
        format_window_edge("window_start").alias("start"),
        format_window_edge(shift_timestamp("window_start", WINDOW)).alias("end"),
    )
    return groups.select(
        window_bounds.alias("window"),
        "region",
        "entity",
        F.col("pairs.sentiment").cast("array<string>").alias(SCORES_KEY),
        F.col("pairs.url").alias(URLS_KEY),
    )


def decode_groups(encoded: DataFrame) -> DataFrame:
    """Decode the output of :func:`encode_groups`. Use :func:`validate_lines` for untrusted input."""
    pairs = (
        F.arrays_zip(f"`{URLS_KEY}`", f"`{SCORES_KEY}`")
        .cast(_PAIRS_TYPE)
        .alias("pairs")
    )
    start = parse_window_start(F.col("window.start")).alias("window_start")
    return encoded.select(start, "region", "entity", pairs)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``json_line`` into group columns and add a rejection ``reason``, which is null for valid lines."""
    validated = bind(
        parse_json_object(F.col("json_line"), _RAW_LINE_SCHEMA), _validate_line
    )
    return lines.withColumn("checked", evaluate_once(validated)).select(
        *lines.columns, "checked.*"
    )


def _validate_line(line: Column) -> Column:
    def validate_fields(fields: Column) -> Column:
        required = (
            fields.start,
            fields.region,
            fields.entity,
            fields.urls,
            fields.scores,
        )
        reason = (
            F.when(line.isNull(), "not_json")
            .when(reduce(or_, map(F.isnull, required)), "missing_field")
            .when(fields.window_start.isNull(), "bad_start")
            .when(
                (F.size(fields.urls) != F.size(fields.scores))
                | (F.size(fields.urls) == 0),
                "unpaired",
            )
            .when(
                F.exists(fields.urls, F.isnull) | F.exists(fields.scores, F.isnull),
                "bad_item",
            )
        )
        pairs = F.arrays_zip(fields.urls, fields.scores)
        return F.struct(
            *(fields[name].alias(name) for name in GROUP),
            pairs.cast(_PAIRS_TYPE).alias("pairs"),
            reason.alias("reason"),
        )

    def parse_fields(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            parse_window_start(start).alias("window_start"),
            json_string(line.region).alias("region"),
            json_string(line.entity).alias("entity"),
            json_strings(line[URLS_KEY]).alias("urls"),
            F.transform(json_strings(line[SCORES_KEY]), parse_score).alias("scores"),
        )

    return bind(bind(json_string(line.window.start), parse_fields), validate_fields)


def get_valid_groups(validated: DataFrame) -> DataFrame:
    """Return the parsed groups of the lines that passed :func:`validate_lines`."""
    return validated.where(F.col("reason").isNull()).drop("reason", "json_line")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed :func:`validate_lines`, with their rejection ``reason``."""
    return validated.where(F.col("reason").isNotNull()).drop(*GROUP, "pairs")


def explode_groups(groups: DataFrame) -> DataFrame:
    """Explode ``pairs`` into one row per pair, with ``item_no``, ``url`` and ``sentiment`` columns."""
    other_cols = [name for name in groups.columns if name != "pairs"]
    return groups.select(
        *other_cols, F.posexplode("pairs").alias("item_no", "pair")
    ).select(*other_cols, "item_no", "pair.url", "pair.sentiment")


def summarize_groups(groups: DataFrame) -> DataFrame:
    """Compute each group's mention count, distinct URL count and total score across all of its rows."""
    return (
        explode_groups(groups.select(*GROUP, "pairs"))
        .groupBy(*GROUP)
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("url").alias("url_count"),
            F.coalesce(F.sum("sentiment"), F.lit(0.0)).alias("score_sum"),
        )
    )


def merge_split_groups(unsplit: DataFrame, split: DataFrame) -> DataFrame:
    """Return one row per group with parallel URL and sentiment arrays. Only ``split`` groups are shuffled."""
    pairs = F.sort_array(F.flatten(F.collect_list("pairs")))
    return unsplit.unionByName(split.groupBy(*GROUP).agg(pairs.alias("pairs"))).select(
        "window_start",
        shift_timestamp("window_start", WINDOW).alias("window_end"),
        "region",
        "entity",
        F.col("pairs.url").alias("urls"),
        F.col("pairs.sentiment").alias("sentiments"),
    )
