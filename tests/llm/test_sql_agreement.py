import pytest

from newsvane.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["embedding groups", "repeated passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_table(
        query(spark, sample_dir).toArrow(), run_sql(statement, sample_dir)
    )
