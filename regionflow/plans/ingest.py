"""Ingestion jobs that clean raw inputs and quarantine invalid data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.analytics.census_quality import check_records, summarize_checks
from regionflow.operators.census import (
    census_moves,
    census_verdicts,
    rejected_files,
    stored_census_lines,
)
from regionflow.operators.frames import prefilter_by_range
from regionflow.operators.postings import (
    explode_results,
    failed_pages,
    flatten_postings,
    filter_kept_pages,
    planned_searches,
    parse_responses,
)
from regionflow.sources.board import Board, scan_pages
from regionflow.sources.csv_files import write_postings_csv
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize, release


def fetch_job_pages(
    runs: DataFrame, states: DataFrame, board: Board, out_dir: str
) -> DataFrame:
    """Run all planned searches, write the results to ``responses`` and return the request log."""
    responses = scan_pages(
        planned_searches(runs, states), board, f"{out_dir}/responses"
    )
    return responses.select("run_id", "state", "page", "status", "outcome", "listings")


def ingest_postings(pages: DataFrame, out_dir: str) -> DataFrame:
    """Parse raw responses, writing ``postings`` as CSV and ``failed_pages`` as a table."""
    responses = materialize(
        parse_responses(pages, with_results=True).drop("body", "matches")
    )
    write_table(failed_pages(responses), f"{out_dir}/failed_pages")
    postings = materialize(
        flatten_postings(explode_results(filter_kept_pages(responses)))
    )
    release(responses)
    write_postings_csv(postings, f"{out_dir}/postings", by=["run_id"])
    return postings


def load_census(files: DataFrame, out_dir: str) -> DataFrame:
    """Return the work migration records from valid census files.

    Invalid files are written to ``rejected_files`` with their rejection reason and content so they
    can be fixed. The files are scanned once; only the range of rejected ids is re-read for content.
    """
    lines = stored_census_lines(files)
    reasons = materialize(rejected_files(census_verdicts(lines)))
    rejected = prefilter_by_range(files, reasons, "file_id").join(reasons, "file_id")
    return census_moves(lines, write_table(rejected, f"{out_dir}/rejected_files"))


def validate_census_records(
    records: DataFrame, states: DataFrame, towns: DataFrame, out_dir: str
) -> DataFrame:
    """Partition records into ``result=passed`` and ``result=quarantined`` and return the counts.

    A single job writes both partitions, so together they always contain every record.
    """
    result = F.when(F.col("failed_checks") == "", "passed").otherwise("quarantined")
    checked = check_records(records, states, towns).withColumn("result", result)
    stored = write_table(checked, f"{out_dir}/records", partition_by="result")
    return summarize_checks(stored.drop("result"))
