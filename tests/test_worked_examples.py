"""Test analytics on small examples with hand-computed results."""

import json
from datetime import datetime

import pytest

from regionflow.analytics.commuting import job_access
from regionflow.analytics.fetch_quality import search_coverage
from regionflow.analytics.trends import ad_survival
from tests.support import create_input_df, rows


def test_coverage_includes_searches_that_fail_or_omit_result_count(spark):
    def make_page(run_id, state, page_number, status=200, **body_fields):
        body = json.dumps({"results": [{}, {}], **body_fields})
        return {
            "run_id": run_id,
            "state": state,
            "page": page_number,
            "status": status,
            "body": body,
        }

    pages = [
        *[make_page(1, "A", page_number, count=10) for page_number in (1, 2)],
        make_page(2, "A", 1, count=5),
        make_page(2, "A", 2, status=429),
        make_page(3, "A", 1),
        make_page(4, "A", 2, count=99),
        make_page(1, "B", 1, status=503, count=99),
    ]
    assert rows(
        search_coverage(create_input_df(spark, "api_pages", pages), max_pages=2)
    ) == [
        ("B", 1, 1, 0, 0, 0, 0, None),
        ("A", 4, 1, 1, 8, 6, 3, 6 / 15),
    ]


def test_ad_survival_does_not_count_sector_change_or_censoring_as_closure(spark):
    sightings_by_url = {
        "edited": [(1, "IT"), (9, "Sales"), (10, None)],
        "ended": [(1, "Sales"), (2, "Sales")],
        "open": [(8, "Sales"), (10, "Sales")],
    }
    postings = [
        {
            "url": url,
            "category": sector,
            "fetched_at": datetime(2026, 4, day),
            "sighting_id": day,
        }
        for url, ad_sightings in sightings_by_url.items()
        for day, sector in ad_sightings
    ]
    expected_survival = pytest.approx(2 / 3)
    assert rows(ad_survival(create_input_df(spark, "job_postings", postings))) == [
        ("Sales", 2, 3, 1, expected_survival),
        ("Sales", 3, 2, 0, expected_survival),
        ("Sales", 10, 1, 0, expected_survival),
    ]


def test_commuting_range_is_symmetric_but_not_transitive(spark):
    # Towns 2 and 4 are exactly 25 km apart, with 3 between. Town 1 shares their name but lacks map_x.
    locations = [
        ("X", None, 0),
        ("X", -7, 0),
        (None, 0, 10),
        ("X", 8, 20),
        (None, 1e308, -1e308),
    ]
    towns = [
        {"town_id": town_id, "location": location, "map_x": x, "map_y": y}
        for town_id, (location, x, y) in enumerate(locations, 1)
    ]
    moves = [
        {"dest_town_id": town, "persons": persons, "reason_for_migration": "work"}
        for town, persons in ((2, 1), (3, 2), (3, -9), (4, 50))
    ]
    access = job_access(
        create_input_df(spark, "towns", towns),
        create_input_df(spark, "job_postings", [{"location": "X", "title": ""}] * 6),
        create_input_df(spark, "migration_records", moves),
    )
    assert rows(access) == [
        (2, 2, 6, 3, 1.5),
        (3, 3, 6, 53, 1.5),
        (4, 2, 0, 52, 0.0),
        (5, 1, 0, 0, 0.0),
    ]
