"""Approximate aggregations using mergeable sketches whose size does not grow with the mention count."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions.times import window_start
from newsvane.operators.rollup import assign_windows
from newsvane.operators.skew import top_n_per_group

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB, far less at low cardinality.
REGISTER_BITS = 14

# The row with a null entity holds the region's total mention count and its maximum undercount.
FREQUENCY_SUMMARY_SCHEMA = (
    "region string, entity string, mention_count bigint, undercount bigint"
)


def estimate_entity_reach(mentions: DataFrame) -> DataFrame:
    """Compute the exact mention count and approximate distinct article count per region and entity."""
    return mentions.groupBy("region", "entity").agg(
        F.count("*").alias("mention_count"),
        _estimate_distinct_count(_hll_sketch("url"), F.count("*")).alias("articles"),
    )


def reach_summaries(mentions: DataFrame) -> DataFrame:
    """Return one row per window and region with HyperLogLog sketches of its URLs and entities."""
    return (
        assign_windows(mentions)
        .groupBy("window_start", "region")
        .agg(
            F.count("*").alias("mention_count"),
            _hll_sketch("url").alias("url_sketch"),
            _hll_sketch("entity").alias("entity_sketch"),
        )
    )


def roll_up_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct articles and entities by region and hour, by region and day, and by day."""

    def build_period_key(grain: str, region: Column, duration: timedelta) -> Column:
        period_start = window_start("window_start", duration).alias("period_start")
        return F.struct(
            F.lit(grain).alias("grain"), region.alias("region"), period_start
        )

    period_keys = F.array(
        build_period_key("region_hour", F.col("region"), timedelta(hours=1)),
        build_period_key("region_day", F.col("region"), timedelta(days=1)),
        build_period_key("day", F.lit(None).cast("string"), timedelta(days=1)),
    )
    mention_count = F.sum("mention_count")
    return (
        summaries.select(
            F.inline(period_keys), "mention_count", "url_sketch", "entity_sketch"
        )
        .groupBy("grain", "region", "period_start")
        .agg(
            mention_count.alias("mention_count"),
            _estimate_distinct_count(
                F.hll_union_agg("url_sketch"), mention_count
            ).alias("articles"),
            _estimate_distinct_count(
                F.hll_union_agg("entity_sketch"), mention_count
            ).alias("entities"),
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch skips empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS)


def _estimate_distinct_count(sketch: Column, row_count: Column) -> Column:
    return F.least(F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)), row_count)


def estimate_sentiment_quantiles(
    mentions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each entity's p10, p50 and p90 sentiment to within a relative rank error of ``rank_error``."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "sentiment", list(probabilities.values()), round(1 / rank_error)
    )
    return (
        mentions.where(F.col("sentiment").isNotNull())
        .groupBy("entity")
        .agg(
            F.count("*").alias("score_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def update_frequencies(
    summary: DataFrame, mentions: DataFrame, num_counters: int = 999
) -> DataFrame:
    """Merge mentions into a Misra-Gries summary of at most ``num_counters`` entities per region.

    Counts are summed, then each is decremented by the region's count at rank ``num_counters + 1``
    (Agarwal et al., "Mergeable Summaries", 2012). Regardless of arrival order, the undercount is
    at most the region's total mentions divided by ``num_counters + 1``.
    """
    batch_counts = mentions.groupingSets(
        [["region", "entity"], ["region"]], "region", "entity"
    ).agg(F.count("*").alias("mention_count"), F.lit(0).alias("undercount"))
    merged = (
        summary.unionByName(batch_counts)
        .groupBy("region", "entity")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            F.sum("undercount").alias("undercount"),
        )
    )
    count = F.col("mention_count")
    is_total = F.col("entity").isNull()
    top_counts = top_n_per_group(
        merged.where(~is_total), ["region"], [count.desc()], num_counters + 1
    )
    decrement = F.max(F.when(F.col("place") > num_counters, count).otherwise(0))
    return (
        top_counts.unionByName(merged.where(is_total), allowMissingColumns=True)
        .withColumn("cut", decrement.over(Window.partitionBy("region")))
        .select(
            "region",
            "entity",
            F.when(is_total, count)
            .otherwise(count - F.col("cut"))
            .alias("mention_count"),
            F.when(is_total, F.col("undercount") + F.col("cut"))
            .otherwise(0)
            .alias("undercount"),
        )
        .where(count > 0)
    )


def heavy_entities(summary: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return candidate heavy hitters, which may have at least ``1 / share_denominator`` of their region's mentions.

    There are no false negatives as long as the summary has at least ``share_denominator`` counters.
    """
    region_totals = summary.where(F.col("entity").isNull()).select(
        "region", F.col("mention_count").alias("region_mentions"), "undercount"
    )
    return (
        summary.where(F.col("entity").isNotNull())
        .drop("undercount")
        .join(region_totals, "region")
        .where(
            (F.col("mention_count") + F.col("undercount")) * share_denominator
            >= F.col("region_mentions")
        )
        .drop("undercount")
    )
