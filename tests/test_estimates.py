"""Tests that sketch-based estimates stay within their error bounds."""

import math

import pytest

from regionflow.plans.ad_sketches import estimate_totals
from regionflow.queries import sql_for
from tests.support import rows

EXACT_COUNTS_SQL = """
    SELECT state, date_trunc('week', day)::DATE AS week, count(*),
           count(DISTINCT nullif(url, '')), count(DISTINCT nullif(company, ''))
    FROM ({postings}) WHERE state IS NOT NULL
    GROUP BY CUBE (state, week) HAVING count(*) > 0
"""

SORTED_PAY_SQL = """
    SELECT location, list(pay ORDER BY pay)
    FROM ({postings}) WHERE location IS NOT NULL AND pay IS NOT NULL
    GROUP BY location
"""


@pytest.mark.query("approx_distinct_ads")
def test_distinct_counts_from_query_and_stored_sketches_are_within_tolerance(
    spark, data, query
):
    estimated = rows(query.result)
    exact = rows(data.sql(EXACT_COUNTS_SQL.format(postings=sql_for("dated_postings"))))
    from_sketches = rows(
        estimate_totals(spark.read.parquet(f"{query.out_dir}/weekly_sketches"))
    )

    for actual in (estimated, from_sketches):
        assert [row[:3] for row in actual] == [row[:3] for row in exact]
        for row, exact_row in zip(actual, exact, strict=True):
            for estimate, count in zip(row[3:], exact_row[3:], strict=True):
                assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@pytest.mark.query("approx_salary_quantiles")
def test_pay_quantile_rank_error_is_within_one_percent(data, query):
    estimated = rows(query.result)
    sorted_pay = dict(
        rows(data.sql(SORTED_PAY_SQL.format(postings=sql_for("dated_postings"))))
    )
    assert [row[:2] for row in estimated] == [
        (loc, len(pay)) for loc, pay in sorted_pay.items()
    ]
    for location, count, *quantiles in estimated:
        for prob, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = math.floor((prob - 0.01) * count)
            max_rank = math.ceil((prob + 0.01) * count)
            assert value in sorted_pay[location][max(min_rank - 1, 0) : max_rank]
