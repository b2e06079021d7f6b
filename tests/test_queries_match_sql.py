"""Test each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from regionflow.queries import named_queries, sql_for, sql_names
from tests.support import assert_frames_equal

QUERIES_WITH_SQL = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name in sorted(sql_names() & named_queries().keys())
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(data, query, name):
    assert_frames_equal(query.result, data.sql(sql_for(name)))
