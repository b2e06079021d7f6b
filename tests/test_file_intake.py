"""Tests for census and report file ingestion. All files, valid or malformed, are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from regionflow.plans.site_history import ReportArchive, backfill_site_history
from regionflow.streaming.census import CensusIngestion
from tests.awkward import HEADER
from tests.support import SimulatedJobFailure, create_input_df, rows, stop_at_commit


def test_census_files_are_ingested_exactly_once_or_fully_rejected(
    spark, tmp_path, out_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest(files: dict[str, str]) -> list[tuple]:
        for name, content in files.items():
            (input_dir / name).write_text(content)
        return rows(
            CensusIngestion(spark, out_dir, str(input_dir))
            .catch_up()
            .orderBy("file_id")
        )

    valid_csv = f"{HEADER}\nA,B,5\nA,B,-2\nNA,B,100\nB,B,"
    with stop_at_commit(3), pytest.raises(StreamingQueryException, match="Stop"):
        ingest(
            {
                "1.csv": valid_csv,
                "2.csv": f"{HEADER}\nA,B,1\nA,C,4,750",
                "notes.csv": "no upload",
            }
        )
    ingest({"01.csv": valid_csv, "3.csv": valid_csv, "4.csv": HEADER})
    assert ingest({"5.csv": ""}) == [
        (2, "malformed", None, None, None),
        (5, "empty", None, None, None),
        (1, "ok", 4, 2, 3),
        (3, "ok", 4, 2, 3),
        (4, "ok", 0, 0, 0),
    ]
    ingestion = CensusIngestion(spark, out_dir, str(input_dir))
    assert rows(ingestion.moves().groupBy("file_id").count()) == [(1, 4), (3, 4)]
    assert rows(ingestion.quarantined().drop("content")) == [
        (2, "malformed"),
        (5, "empty"),
    ]


def test_late_arriving_report_corrects_history_without_duplicates(
    spark, tmp_path, out_dir
):
    index, reports_dir = [], tmp_path / "saved"
    reports_dir.mkdir()

    def save_report(report_id: int, day: int, openings: int | None) -> None:
        flows = [{"migrants": 7, "dest_job_openings": 0.0}, {"migrants": 2.0}]
        report = {
            "migration_flows": flows,
            "job_openings_by_state": [{"count": openings}],
        }
        (reports_dir / f"{report_id}.json").write_text(
            json.dumps(report) if openings else ""
        )
        index.append(
            {"report_id": report_id, "site_id": 1, "saved_at": datetime(2026, 4, day)}
        )

    def backfill() -> list[tuple]:
        history = backfill_site_history(
            create_input_df(spark, "report_files", index), str(reports_dir), out_dir
        )
        assert rows(history["routes", "migrants", "unserved_migrants"].distinct()) == [
            (2, 9, 7)
        ]
        return sorted(
            rows(
                history.selectExpr(
                    "day(day)", "report_id", "age_days", "openings_change"
                )
            )
        )

    for report in ((1, 1, 10), (2, 4, 15), (3, 5, None)):
        save_report(*report)
    with stop_at_commit(3), pytest.raises(SimulatedJobFailure):
        backfill()
    assert backfill() == [(1, 1, 0, None), (2, 1, 1, 0), (3, 1, 2, 0), (4, 2, 0, 5)]
    save_report(4, 2, 30)
    assert backfill() == [(1, 1, 0, None), (2, 4, 0, 20), (3, 4, 1, 0), (4, 2, 0, -15)]

    archive = ReportArchive(spark, out_dir)
    assert (archive.flows.read().count(), archive.sector_counts.read().count()) == (
        6,
        3,
    )
    assert rows(
        spark.read.parquet(f"{out_dir}/unreadable_reports").select("report_id")
    ) == [(3,)]
