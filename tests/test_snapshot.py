"""Test the flow table, the report and their output files against hand-computed results."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from regionflow.analytics import dashboard
from regionflow.operators import flows, reports
from regionflow.operators.frames import rename_columns
from regionflow.plans import snapshot
from regionflow.plans.site import publish_site
from regionflow.schemas import FLOWS, MissingColumnsError
from regionflow.sources.csv_files import read_flows_csv, write_flows_csv
from regionflow.sources.report_files import read_report
from tests.support import (
    with_scan_counter,
    read_csv_records,
    create_input_df,
    records,
    rows,
)

AS_OF = datetime(2026, 4, 30, 20, 30)

POSTINGS = [
    ("B", "x", "IT"),
    ("B", "", "IT"),
    ("B", None, "Retail"),
    ("A", "y", None),
    ("Z", None, "IT"),
    (None, "z", "IT"),
]
MOVES = [
    ("A", "B", "Work", 600_000),
    ("A", "B", "BUSINESS", 400_000),
    ("B", "A", "employment", 999_999),
    ("A", "C", "Work/Employment", 300_000),
    ("A", "A", "work", 300_000),
    ("C", "b", "work", 299_999),
    ("C", "B", "work", None),
    ("A", "B", " work", 1),
    ("A", "B", "Marriage", 2),
    ("A", "B", None, 4),
    (None, "B", "work", 8),
]
EXPECTED_FLOWS = [
    ("A", "B", 1_000_000, 2, 1, 333333.33, "high"),
    ("B", "A", 999_999, 1, 2, 499999.5, "medium"),
    ("A", "A", 300_000, 1, 1, 150000.0, "medium"),
    ("A", "C", 300_000, 0, 1, 300000.0, "medium"),
    ("C", "b", 299_999, 0, 0, 299999.0, "low"),
    ("C", "B", 0, 2, 0, 0.0, "low"),
]


@pytest.fixture
def postings(spark):
    columns = ("state", "title", "category")
    return create_input_df(
        spark,
        "job_postings",
        [dict(zip(columns, row, strict=True)) for row in POSTINGS],
    )


@pytest.fixture
def all_moves(spark):
    columns = (
        "state_of_last_residence",
        "state_of_enumeration",
        "reason_for_migration",
        "persons",
    )
    return create_input_df(
        spark,
        "migration_records",
        [dict(zip(columns, row, strict=True)) for row in MOVES],
    )


@pytest.fixture
def moves(all_moves):
    return flows.filter_reasons(all_moves)


def test_flow_table_values_and_sort_order(postings, moves):
    flows_df = flows.sort_flows(flows.build_flows(postings, moves))
    assert [tuple(row) for row in flows_df.collect()] == EXPECTED_FLOWS


def test_filter_reasons_keeps_all_rows_without_reason_column(all_moves):
    assert flows.filter_reasons(all_moves.drop("reason_for_migration")).count() == len(
        MOVES
    )


def test_state_hotspot_and_summary_counts_handle_nulls_differently(postings, moves):
    counts = reports.openings_by_state_category(postings)
    assert rows(flows.openings_by_state(postings)) == [("A", 1), ("B", 2), ("Z", 0)]
    assert rows(reports.job_hotspots(counts)) == [("B", 3), ("Z", 1)]
    assert rows(reports.summarize(flows.route_totals(moves), postings)) == [
        (6, 6, 2_899_998, 4)
    ]


def test_sector_counts_are_ordered_by_count_then_name(postings):
    counts = reports.sort_category_counts(reports.openings_by_state_category(postings))
    assert counts.collect() == [("B", "IT", 2), ("B", "Retail", 1), ("Z", "IT", 1)]


def test_rename_columns_swaps_origin_and_destination(moves):
    routes = flows.route_totals(moves).where("migrants = 999999")
    swapped = rename_columns(routes, {"origin": "destination", "destination": "origin"})
    assert records(swapped) == [
        {"origin": "A", "destination": "B", "migrants": 999_999}
    ]


def test_dashboard_filters(postings, moves):
    flows_df = flows.build_flows(postings, moves)
    assert rows(dashboard.flows_by_volume(flows_df, ["medium"], 300_001)) == [
        EXPECTED_FLOWS[1]
    ]
    density = dashboard.job_density(
        reports.openings_by_state_category(postings), ["Retail"]
    )
    assert rows(density) == [("B", None, 1, 1.0), ("B", "Retail", 1, 1.0)]


def test_refresh_overwrites_previous_snapshot(postings, moves, out_dir):
    snapshot.refresh_snapshot(
        postings.union(postings), moves.limit(1), out_dir, datetime.min
    )
    snapshot.refresh_snapshot(postings, moves, out_dir, AS_OF)

    assert len(read_csv_records(f"{out_dir}/postings")) == len(POSTINGS)
    expected = [dict(zip(FLOWS.names, flow, strict=True)) for flow in EXPECTED_FLOWS]
    expected_csv_rows = [
        {name: str(value) for name, value in flow.items()} for flow in expected
    ]
    assert read_csv_records(f"{out_dir}/flows") == expected_csv_rows

    [report_file] = Path(out_dir, "report").rglob("*.json")
    assert report_file.read_text().startswith('{\n  "generated_at"')
    assert json.loads(report_file.read_text()) == {
        "generated_at": "2026-04-30T20:30:00.000000",
        "summary": {
            "total_job_openings": 6,
            "total_migration_routes": 6,
            "total_migrants": 2_899_998,
            "states_covered": 4,
        },
        "migration_flows": expected,
        "job_openings_by_state": [
            {"state": "B", "category": "IT", "count": 2},
            {"state": "B", "category": "Retail", "count": 1},
            {"state": "Z", "category": "IT", "count": 1},
        ],
    }


@pytest.mark.parametrize("column", ["url", "state", "persons"])
def test_missing_column_raises_before_writing(postings, moves, out_dir, column):
    with pytest.raises(MissingColumnsError, match=column):
        snapshot.refresh_snapshot(
            postings.drop(column), moves.drop(column), out_dir, AS_OF
        )
    assert not Path(out_dir).exists()


def test_flows_csv_round_trip(spark, awkward, out_dir):
    postings, moves = (
        create_input_df(spark, name, awkward.records(name))
        for name in ("job_postings", "migration_records")
    )
    flows_df = flows.build_flows(postings, moves)
    write_flows_csv(flows_df, out_dir)
    assert rows(read_flows_csv(spark, out_dir)) == rows(flows_df)


def test_export_flows_writes_sorted_rows(postings, moves, out_dir):
    snapshot.export_flows(postings, moves, out_dir)
    written = [tuple(row.values()) for row in read_csv_records(f"{out_dir}/flows")]
    assert written == [tuple(map(str, flow)) for flow in EXPECTED_FLOWS]


def test_export_report_scans_postings_once(postings, moves, out_dir):
    instrumented_df, get_scan_count = with_scan_counter(postings)
    assert (
        snapshot.export_report(instrumented_df, moves, out_dir, AS_OF).count()
        == 4 + 6 + 3
    )
    assert get_scan_count() == 1


def test_nest_records_returns_sorted_array(postings):
    counts = reports.openings_by_state_category(postings)
    [[nested]] = reports.nest_records(counts, "job_openings_by_state").collect()
    assert nested == [("B", "IT", 2), ("B", "Retail", 1), ("Z", "IT", 1)]


def test_large_report_is_written_as_single_file_and_published(
    spark, postings, tmp_path
):
    route_count = 450 * 450
    out_dir = str(tmp_path / "out")
    moves = spark.range(route_count).selectExpr(
        "string(id DIV 450) AS state_of_last_residence",
        "string(id % 450) AS state_of_enumeration",
        "id AS persons",
    )
    entries = snapshot.export_report(postings, moves, out_dir, AS_OF)
    correctly_ranked_df = entries.where(
        f"section = 'migration_flows' AND position + amount = {route_count - 1}"
    )
    assert correctly_ranked_df.count() == route_count

    [report_file] = Path(out_dir, "report").rglob("*.json")
    report_flows = json.loads(report_file.read_text())["migration_flows"]
    assert [flow["migrants"] for flow in report_flows] == list(
        reversed(range(route_count))
    )
    (tmp_path / "index.html").write_text("<script></script>")
    publish_site(spark, str(tmp_path / "index.html"), out_dir, AS_OF)
    assert (
        Path(out_dir, "site", "index.html").read_text().count('"origin"') == route_count
    )


def test_read_report_accepts_integral_floats_and_rejects_truncated_json(
    spark, tmp_path
):
    file = tmp_path / "report.json"
    raw_flow = {"dest_job_openings": 12.0, "origin_job_openings": 0.0}
    file.write_text(json.dumps({"migration_flows": [raw_flow]}))
    [flow] = read_report(spark, str(file)).first().migration_flows
    assert (flow.dest_job_openings, flow.origin_job_openings) == (12, 0)
    # The JSON is intentionally truncated.
    file.write_text('{"migration_flows": [')
    with pytest.raises(Exception, match="not a JSON object"):
        read_report(spark, str(file)).collect()


def test_missing_report_sections_default_to_empty(spark, tmp_path):
    file = tmp_path / "report.json"
    file.write_text('{"summary": {"total_migrants": 3}}')
    [report] = records(read_report(spark, str(file)))
    assert report["summary"]["total_migrants"] == 3
    assert report["migration_flows"] == report["job_openings_by_state"] == []
