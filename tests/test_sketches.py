"""Tests that sketch estimates stay within their error bounds."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from newsvane.operators import sketches
from newsvane.plans import analytics, streams
from newsvane.streaming.heavy_entities import EntityHeavyHitters
from tests.builders import collect_rows
from tests.comparison import fetch_sql_rows


def assert_within_bounds(reported: list[tuple], exact_counts: Counter) -> None:
    region_totals = Counter(region for region, _ in exact_counts.elements())
    estimates = {(region, entity): metrics for region, entity, *metrics in reported}
    assert len(estimates) == len(reported)
    assert estimates.keys() >= {
        key
        for key, count in exact_counts.items()
        if count * 200 >= region_totals[key[0]]
    }
    for key, (estimate, total) in estimates.items():
        assert total == region_totals[key[0]]
        assert exact_counts[key] * 250 >= total
        assert abs(estimate - exact_counts[key]) * 1000 <= total


def test_reach_approximates_exact_distinct_count(spark, data_dir):
    exact_sql = "SELECT region, entity, count(*), count(DISTINCT url) FROM mentions GROUP BY ALL"
    estimates = sorted(collect_rows(analytics.approx_entity_reach(spark, data_dir)))
    for estimate, expected in zip(
        estimates, sorted(fetch_sql_rows(exact_sql, data_dir)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert 1 <= estimate[3] <= expected[2]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_reach_is_accurate_at_high_cardinality(spark):
    mentions_df = spark.range(600_000).select(
        F.lit("peru").alias("region"),
        F.lit("Lima").alias("entity"),
        F.hex(F.expr("id div 2")).alias("url"),
    )
    assert collect_rows(sketches.estimate_entity_reach(mentions_df), "articles") == [
        (pytest.approx(300_000, rel=0.03),)
    ]


def test_sketch_rollup_approximates_exact_counts_at_each_grain(spark, data_dir):
    aggregates_sql = (
        "count(*), count(DISTINCT url), count(DISTINCT entity) FROM timed GROUP BY ALL"
    )
    exact_sql = f"""
        WITH timed AS (FROM mentions WHERE event_time IS NOT NULL)
        SELECT 'region_hour', region, date_trunc('hour', event_time), {aggregates_sql} UNION ALL
        SELECT 'region_day', region, date_trunc('day', event_time), {aggregates_sql} UNION ALL
        SELECT 'day', NULL, date_trunc('day', event_time), {aggregates_sql}
    """
    exact_counts = {row[:3]: row[3:] for row in fetch_sql_rows(exact_sql, data_dir)}
    for row in collect_rows(analytics.approx_reach_rollup(spark, data_dir)):
        mention_count, *distinct_counts = exact_counts.pop(row[:3])
        assert row[3] == mention_count
        assert row[4:] == pytest.approx(distinct_counts, rel=0.05, abs=3)
    assert not exact_counts


def test_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    scores_sql = "SELECT entity, list(sentiment) FROM mentions WHERE sentiment IS NOT NULL GROUP BY ALL"
    scores_by_entity = dict(fetch_sql_rows(scores_sql, data_dir))
    for entity, count, *quantiles in collect_rows(
        analytics.approx_sentiment_quantiles(spark, data_dir)
    ):
        scores = scores_by_entity.pop(entity)
        assert count == len(scores)
        assert quantiles == sorted(quantiles)
        for percentile, quantile in zip((10, 50, 90), quantiles):
            assert quantile in scores
            assert (
                100 * sum(score < quantile for score in scores)
                <= (percentile + 1) * count
            )
            assert (
                100 * sum(score <= quantile for score in scores)
                >= (percentile - 1) * count
            )
    assert not scores_by_entity


def test_streaming_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        fetch_sql_rows("SELECT region, entity FROM mentions", data_dir)
    )
    assert_within_bounds(
        collect_rows(streams.approx_heavy_entities(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_state_is_bounded_at_high_cardinality(spark, frame, tmp_path):
    boundary_counts = {
        "Top": 5000,
        "At half a percent": 100,
        "Between": 90,
        "Too rare": 79,
    }
    entities = list(Counter(boundary_counts).elements())
    entities += [f"Tail {n % 4000}" for n in range(20_000 - len(entities))]
    Random(6).shuffle(entities)
    job = EntityHeavyHitters(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 3):
        batch = [("peru", entity) for entity in entities[batch_id::4]]
        job.apply(frame("region string, entity string", batch), f"batch-{batch_id}")
        assert job.summary.read().count() <= 1000
    assert max(collect_rows(job.summary.read(), "undercount")) > (0,)
    assert_within_bounds(
        collect_rows(job.read()), Counter(("peru", entity) for entity in entities)
    )
