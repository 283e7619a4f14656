"""Tests for physical plan properties that affect performance at scale."""

import pytest

from newsvane.cli import QUERIES
from newsvane.operators import extraction, feed
from newsvane.operators.annotations import align_mentions
from newsvane.operators.articles import get_extractable_articles
from newsvane.operators.window_lines import (
    get_valid_groups,
    validate_lines,
    explode_groups,
)
from newsvane.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_pending_documents_filter_is_pushed_down(plan_of, table):
    documents_df = table("feed_documents")
    assert "GreaterThan(object_id,5b6a)" in plan_of(
        feed.filter_pending_documents(documents_df, "5b6a")
    )
    assert "GreaterThanOrEqual(time_stamp," in plan_of(
        feed.filter_pending_documents(documents_df, None)
    )


def test_retention_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["entity_report"](spark, awkward_dir))
    assert "GreaterThanOrEqual(event_time,ScalarSubquery" in plan
    assert "arrived_at" not in plan


def test_feed_join_prunes_nested_body_field(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["category_entity_report"](spark, awkward_dir))
    assert "links:array<struct<final_url:string>>" in plan
    assert "body" not in plan


def test_extraction_parses_json_once_without_shuffle_or_python_udfs(plan_of, table):
    mentions_df = extraction.extract_mentions(
        get_extractable_articles(table("news_messages")),
        table("stop_words"),
        table("polarity_lexicon"),
    )
    scores_df = explode_groups(get_valid_groups(validate_lines(table("window_lines"))))
    for plan in (plan_of(mentions_df), plan_of(scores_df)):
        assert plan.count("from_json(") == 1
        assert ") Exchange" not in plan
        assert "Python" not in plan


def test_alignment_sorts_once_without_shuffle(plan_of, table):
    plan = plan_of(align_mentions(table("model_annotations"), table("stop_words")))
    assert plan.count("sort_array(") == 1
    assert ") Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["top_entities", "trending_entities", "sample_entity_articles"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "WindowGroupLimit" in plan
    assert ", Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "bookmark_gap_documents",
        "country_agenda_similarity",
        "country_retention",
        "entity_timeline",
    ],
)
def test_range_grid_and_pairwise_queries_avoid_cross_joins(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan
