"""Tests that queries expressible in SQL match their reference statements run in DuckDB."""

import duckdb
import pytest

from erario.llm import queries, statements
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.deduplicated_lines,
            statements.LINE_DEDUP_SQL,
            id="deduplicated_lines",
        ),
        pytest.param(
            queries.near_duplicates, statements.NEAR_DEDUP_SQL, id="near_duplicates"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        expected = conn.sql(statement)
        result = query(spark, corpus_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
