"""Test the multi-run refresh, its output files and publishing from those files."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from regionflow.plans.refresh import (
    RunInputs,
    refresh_runs,
    run_postings,
    summarize_run_sources,
)
from regionflow.queries import sql_for
from regionflow.schemas import POSTINGS, SUMMARY
from regionflow.sources.fallback import MissingSourceError
from regionflow.sources.run_outputs import RunOutputs
from regionflow.sources.tables import Tables
from tests import brute_force
from tests.support import read_csv_records, get_physical_plan, records, rows


def query_rows_by_run(data, query_name: str) -> dict[int, list[dict]]:
    rows_by_run = defaultdict(list)
    for record in records(data.sql(sql_for(query_name))):
        rows_by_run[record.pop("run_id")].append(record)
    return rows_by_run


def expected_reports(data) -> dict[int, dict]:
    """Return the expected report for each successful run, keyed by run ID."""
    flows = query_rows_by_run(data, "daily_refresh")
    postings = query_rows_by_run(data, "run_postings")
    sources = query_rows_by_run(data, "run_source_choice")
    return {
        run["run_id"]: expected_report(
            run, flows[run["run_id"]], postings[run["run_id"]]
        )
        for run in data.records("refresh_runs")
        if sources[run["run_id"]][0]["census_source"] != "rejected"
    }


def expected_report(run: dict, flows: list[dict], postings: list[dict]) -> dict:
    group_keys = [(posting["state"], posting["category"]) for posting in postings]
    counts = Counter(key for key in group_keys if None not in key)
    return {
        "generated_at": run["started_at"].isoformat(timespec="microseconds"),
        "summary": {
            "total_job_openings": len(postings),
            "total_migration_routes": len(flows),
            "total_migrants": sum(flow["migrants"] for flow in flows),
            "states_covered": len({flow["destination"] for flow in flows}),
        },
        "migration_flows": sorted(
            flows,
            key=lambda flow: (-flow["migrants"], flow["origin"], flow["destination"]),
        ),
        "job_openings_by_state": [
            {"state": state, "category": category, "count": counts[state, category]}
            for state, category in sorted(counts, key=lambda key: (-counts[key], key))
        ],
    }


@pytest.mark.query("refresh_and_publish")
def test_workflow_publishes_latest_successful_run_per_site(data, query):
    result = records(query.result)

    reports = expected_reports(data)
    runs = sorted(
        data.records("refresh_runs"), key=lambda run: (run["started_at"], run["run_id"])
    )
    latest_by_site = {run["site_id"]: run for run in runs if run["run_id"] in reports}
    pages = {page["page_id"]: page for page in data.records("dashboard_pages")}
    assert sorted(row["page_id"] for row in result) == sorted(pages)
    for row in result:
        page = pages[row.pop("page_id")]
        run = latest_by_site.get(page["site_id"])
        if run is None or page["html"] is None:
            assert row == dict.fromkeys(row) | {
                "action": "skipped",
                "html": page["html"],
            }
            continue
        report = reports[run["run_id"]]
        started_at = run["started_at"]
        actual = row["action"], brute_force.normalize_json_payloads(row["html"])
        assert actual == brute_force.expected_publish_result(
            page["html"], report, started_at
        )
        assert (row["run_id"], row["last_updated"]) == (
            run["run_id"],
            brute_force.stamp(started_at),
        )
        assert {name: row[name] for name in SUMMARY.names} == report["summary"]


def test_rerun_replaces_outputs_without_duplicates(spark, awkward, out_dir):
    inputs = RunInputs.read(Tables(spark, awkward.path))
    outputs = RunOutputs(out_dir)
    # Every run succeeds without census files, so runs that later fail have stale outputs to remove.
    refresh_runs(replace(inputs, census_files=inputs.census_files.limit(0)), outputs)
    # Rerunning one half of the runs must not modify the outputs of the other half.
    for predicate in ("run_id % 2 = 0", "run_id % 2 = 1"):
        refresh_runs(replace(inputs, runs=inputs.runs.where(predicate)), outputs)

    reports = expected_reports(awkward)
    written = [
        (run_id, json.loads(body)) for run_id, body in rows(outputs.read_reports(spark))
    ]
    assert written == sorted(reports.items())
    for run_id in reports:
        [report_file] = Path(out_dir, "reports", f"run_id={run_id}").glob("part-*")
        assert report_file.read_text().startswith('{\n  "generated_at"')

    flow_rows = [
        tuple(row.values())[:4] for row in read_csv_records(f"{out_dir}/flows")
    ]
    assert flow_rows == [
        (str(run_id), flow["origin"], flow["destination"], str(flow["migrants"]))
        for run_id in sorted(reports)
        for flow in reports[run_id]["migration_flows"]
    ]
    posting_counts = Counter(
        int(row["run_id"]) for row in read_csv_records(f"{out_dir}/postings")
    )
    assert posting_counts == {
        run: len(postings)
        for run, postings in query_rows_by_run(awkward, "run_postings").items()
    }

    validation_by_file = dict(
        rows(awkward.sql(sql_for("census_file_validation")).select([0, 1]))
    )
    failed_runs = [
        run for run in awkward.records("refresh_runs") if run["run_id"] not in reports
    ]
    failures_df = spark.read.parquet(f"{out_dir}/failed_runs").select(
        "run_id", "reason"
    )
    assert (
        rows(failures_df)
        == [(run["run_id"], validation_by_file[run["file_id"]]) for run in failed_runs]
        != []
    )


def test_outputs_can_be_partitioned_by_run(spark, awkward, out_dir):
    inputs = RunInputs.read(Tables(spark, awkward.path))
    outputs = RunOutputs(out_dir, True)
    refresh_runs(replace(inputs, census_files=inputs.census_files.limit(0)), outputs)
    refresh_runs(inputs, outputs)

    reports = expected_reports(awkward)
    route_count = sum(len(report["migration_flows"]) for report in reports.values())
    assert len(read_csv_records(f"{out_dir}/flows")) == route_count
    assert {
        run: json.loads(body) for run, body in rows(outputs.read_reports(spark))
    } == reports
    for run_id, report in reports.items():
        postings, flows = (
            read_csv_records(Path(out_dir, name, f"run_id={run_id}"))
            for name in ("postings", "flows")
        )
        assert len(postings) == report["summary"]["total_job_openings"]
        assert all(list(row) == POSTINGS.names for row in postings)
        expected_migrants = [flow["migrants"] for flow in report["migration_flows"]]
        assert [int(row["migrants"]) for row in flows] == expected_migrants


def test_run_filter_is_pushed_down_before_json_parsing(spark, awkward):
    inputs = RunInputs.read(Tables(spark, awkward.path))
    single_run_df = inputs.runs.where("has_credentials").orderBy("run_id").limit(1)
    postings = run_postings(replace(inputs, runs=single_run_df, fallback_postings=None))
    assert re.search(r"(?s)parseJson.*LeftSemi.*FileScan", get_physical_plan(postings))
    assert "LessThanOrEqual(run_id" in get_physical_plan(postings, "formatted")


@pytest.mark.parametrize("fallback", ["fallback_postings", "fallback_routes"])
def test_missing_source_without_fallback_raises(spark, awkward, fallback):
    inputs = replace(RunInputs.read(Tables(spark, awkward.path)), **{fallback: None})
    with pytest.raises(MissingSourceError):
        summarize_run_sources(inputs)


def test_unused_fallbacks_are_optional(spark, awkward):
    inputs = RunInputs.read(Tables(spark, awkward.path))
    runs = inputs.runs.where("has_credentials AND file_id < 99")
    source_summary = summarize_run_sources(
        RunInputs(runs, inputs.pages, inputs.census_files)
    )
    assert source_summary.count() == runs.count() > 0
