"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from newsvane.cli import QUERIES
from tests.comparison import assert_same_table, run_sql


def _get_sql_statement(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_sql_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert actual.num_rows > 0
    assert_same_table(actual, run_sql(_get_sql_statement(name), data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "category_entity_report",
        "entity_cooccurrence",
        "entity_extreme_headlines",
        "future_dated_articles",
        "lateness_tradeoff",
        "outlet_slant",
        "publish_nested_report",
        "story_components",
        "stream_coverage_episodes",
        "unpublished_documents",
        "window_groups",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_large, name
):
    actual = QUERIES[name](spark, awkward_dir).toArrow()
    assert_same_table(actual, run_sql(_get_sql_statement(name), awkward_dir))
