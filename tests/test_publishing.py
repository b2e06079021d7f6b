"""Test report rendering and dashboard publishing against a Python reference implementation."""

from operator import itemgetter

import pytest

from regionflow.plans.publish import publish_dashboards
from regionflow.queries.defaults import RUN_TIME
from regionflow.sources.tables import Tables
from tests import brute_force
from tests.support import records, rows


def get_readable_reports(data) -> list[dict]:
    """Return parseable saved reports, oldest first, with the parsed body under ``report``."""
    saved_reports = sorted(
        data.records("report_files"), key=itemgetter("saved_at", "report_id")
    )
    parsed = [
        {**row, "report": brute_force.parse_json_object(row["body"])}
        for row in saved_reports
    ]
    return [row for row in parsed if row["report"] is not None]


@pytest.mark.query("render_data_blocks")
def test_rendered_blocks_match_saved_reports(data, query):
    blocks = records(query.result)
    reports_by_id = {row["report_id"]: row for row in get_readable_reports(data)}
    assert sorted(row["report_id"] for row in blocks) == sorted(reports_by_id)
    for row in blocks:
        report, saved_at = (
            reports_by_id[row["report_id"]][key] for key in ("report", "saved_at")
        )
        assert brute_force.normalize_json_payloads(row["block"]) == brute_force.block(
            report, saved_at
        )
        assert row["stamp"] == brute_force.stamp(saved_at)
        assert row["badge_date"] == row["stamp"].split(",")[0]
        assert "<" not in row["block"]


@pytest.mark.query("read_report_flows")
def test_malformed_reports_are_quarantined_unchanged(spark, data, query):
    saved_reports = sorted(data.records("report_files"), key=itemgetter("report_id"))
    malformed = [
        row
        for row in saved_reports
        if brute_force.parse_json_object(row["body"]) is None
    ]
    quarantine_df = spark.read.parquet(f"{query.out_dir}/unreadable_reports")
    assert records(quarantine_df.orderBy("report_id")) == malformed


@pytest.mark.query("publish_dashboards")
def test_publishes_latest_valid_report_per_site(spark, data, query):
    result = records(query.result)

    latest_by_site = {row["site_id"]: row for row in get_readable_reports(data)}
    pages = {page["page_id"]: page for page in data.records("dashboard_pages")}
    assert sorted(row["page_id"] for row in result) == sorted(pages)
    expected_last_updated = set()
    for row in result:
        page = pages[row["page_id"]]
        saved_report = latest_by_site.get(page["site_id"])
        if saved_report is None or page["html"] is None:
            assert row == dict.fromkeys(row) | page | {"action": "skipped"}
            continue
        action, html = brute_force.expected_publish_result(
            page["html"], saved_report["report"], RUN_TIME
        )
        assert row | {
            "html": brute_force.normalize_json_payloads(row["html"])
        } == page | {
            "report_id": saved_report["report_id"],
            "action": action,
            "last_updated": "01 May 2026, 02:00 IST",
            "routes": len(
                brute_force.as_list(saved_report["report"].get("migration_flows"))
            ),
            "hotspot_total": sum(brute_force.hotspots(saved_report["report"]).values()),
            "html": html,
        }
        expected_last_updated.add(
            (row["site_id"], row["report_id"], row["last_updated"])
        )

    assert rows(spark.read.parquet(f"{query.out_dir}/last_updated")) == sorted(
        expected_last_updated
    )
    malformed_count = len(data.records("report_files")) - len(
        get_readable_reports(data)
    )
    assert (
        spark.read.parquet(f"{query.out_dir}/unreadable_reports").count()
        == malformed_count
    )


def test_publishing_is_idempotent(spark, awkward, out_dir):
    tables = Tables(spark, awkward.path)
    reports = tables["report_files"]
    pages = tables["dashboard_pages"]
    first_df = publish_dashboards(reports, pages, f"{out_dir}/1", RUN_TIME).select(
        *pages.columns
    )
    second_df = publish_dashboards(reports, first_df, f"{out_dir}/2", RUN_TIME).select(
        *pages.columns
    )
    assert rows(second_df) == rows(first_df)
