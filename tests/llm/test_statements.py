"""Check that the exact queries return the same rows as their reference SQL run in DuckDB."""

import duckdb
import pytest

from ordermill.llm import queries, statements
from tests.support import assert_same_rows, snapshot_folder


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["repeated_passages", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, query, statement):
    folder = snapshot_folder("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    assert_same_rows(
        query(spark, folder).toArrow(), connection.sql(statement).to_arrow_table()
    )
