"""Test that streaming tables converge to the batch result despite out-of-order data and failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from regionflow.queries import run_query, sql_for
from regionflow.sources.tables import Tables
from regionflow.streaming.reports import LatestReports
from tests import brute_force
from tests.support import DataSet, assert_frames_equal, records, stop_at_commit

# Streaming query name -> (input tables, number of table commits per micro-batch).
STREAMS = {
    "stream_ad_spells": (["job_postings"], 1),
    "stream_daily_openings": (["job_postings"], 1),
    "stream_flow_pressure": (["job_postings", "migration_records"], 2),
    "stream_latest_report": (["report_files"], 2),
    "stream_page_ingest": (["api_pages"], 1),
    "stream_run_health": (["refresh_runs", "api_pages"], 3),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, awkward, tmp_path, out_dir, name
):
    input_tables, commit_count = STREAMS[name]
    rows_by_table = {table: awkward.records(table) for table in input_tables}
    for table_rows in rows_by_table.values():
        random.Random(3).shuffle(table_rows)
    landing = DataSet(tmp_path / "landing")

    def write_input_batch(batch_index):
        for table, table_rows in rows_by_table.items():
            landing.land(table, table_rows[batch_index::3])

    def run_stream():
        return run_query(name, spark, landing.path, out_dir)

    # Fail the first micro-batch after its final commit and the second just before its final commit.
    write_input_batch(0)
    with stop_at_commit(commit_count, after=True), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run_stream()
    write_input_batch(1)
    with stop_at_commit(commit_count), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run_stream()
    write_input_batch(2)
    assert_frames_equal(run_stream(), awkward.sql(sql_for(name)))


def test_running_stream_ingests_new_files_and_quarantines_malformed_reports(
    spark, awkward, tmp_path, out_dir
):
    saved_reports = awkward.records("report_files")
    landing = DataSet(tmp_path / "landing")
    table = LatestReports(spark, out_dir)
    landing.land("report_files", saved_reports[40:])
    reports = Tables(spark, landing.path).stream("report_files")
    stream = table.start(reports, every="100 milliseconds")
    try:
        stream.processAllAvailable()
        landing.land("report_files", saved_reports[:40])
        stream.processAllAvailable()
    finally:
        stream.stop()

    assert_frames_equal(table.read(), awkward.sql(sql_for("stream_latest_report")))
    malformed = [
        row
        for row in saved_reports
        if brute_force.parse_json_object(row["body"]) is None
    ]
    assert records(table.quarantined().orderBy("report_id")) == malformed
