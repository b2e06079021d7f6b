"""Tests that corpus queries with a SQL equivalent match DuckDB on the columns the SQL returns."""

import duckdb
import pytest

from regionflow.llm import queries
from regionflow.llm.statements import sql_for
from tests.support import assert_frames_equal

QUERIES_WITH_SQL = ["exact_dedup", "jaccard_join", "lm_scoring", "quality_rules"]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample.path}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql_for(name)).to_arrow_table()
    assert_frames_equal(
        getattr(queries, name)(spark, sample.path).select(expected.column_names),
        expected,
    )
