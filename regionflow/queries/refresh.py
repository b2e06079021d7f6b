"""Queries for the daily refresh pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.operators import flows, postings
from regionflow.operators.census import census_lines, census_verdicts
from regionflow.plans import ingest, refresh, snapshot
from regionflow.plans.refresh import RunInputs, refresh_runs, summarize_run_sources
from regionflow.queries.defaults import RUN_TIME
from regionflow.sources.board import RecordedBoard
from regionflow.sources.csv_files import read_postings_csv, write_postings_csv
from regionflow.sources.run_outputs import RunOutputs
from regionflow.sources.tables import Tables
from regionflow.workspace import new_temp_path


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh every run from its raw or fallback inputs and return the flows of successful runs.

    Runs without credentials use the fallback postings, and runs without a census file use the
    fallback routes. An invalid census file fails only the runs that reference it. Each run writes
    its postings and flows as CSV, plus a JSON report that is the input to publishing.
    """
    inputs = RunInputs.read(Tables(spark, data_dir))
    return refresh_runs(inputs, RunOutputs(out_dir or new_temp_path(spark, "refresh")))


def fetch_job_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Paginate the recorded job board for every run and state, and return the requests made.

    Each search requests up to five pages and stops after the first whose ``outcome`` is not ``ok``.
    Every response is stored, so downstream analyses never call the board and a restart does not
    repeat requests.
    """
    tables = Tables(spark, data_dir)
    board = RecordedBoard(tables["api_pages"])
    out_dir = out_dir or new_temp_path(spark, "fetch")
    return ingest.fetch_job_pages(
        tables["refresh_runs"], tables["search_states"], board, out_dir
    )


def fetch_and_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch from the recorded board, refresh every run and return each run's outcome.

    The two stages share only the stored responses, so an interrupted job resumes without refetching.
    A run with an invalid census file still fetches, and has a ``failure`` instead of a summary.
    """
    tables = Tables(spark, data_dir)
    outputs = RunOutputs(out_dir or new_temp_path(spark, "fetch-and-refresh"))
    inputs = RunInputs.read(tables)
    board = RecordedBoard(tables["api_pages"])
    return refresh.fetch_and_refresh(inputs, tables["search_states"], board, outputs)


def cut_off_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw board responses that precede their search's first failed page.

    Responses can arrive duplicated, out of order or after a failure. This keeps only the pages that
    a client paginating sequentially would have seen.
    """
    pages = Tables(spark, data_dir).documents("api_pages")
    return postings.cut_off_pages(pages, with_results=False)


def ingest_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten raw board responses into postings, up to each search's first failed page.

    Returns one row per listed ad, attributed to the searched state. Missing keys get their default,
    while explicit nulls and values of the wrong type become null. Failed pages are reported and do
    not fail the job.
    """
    pages = Tables(spark, data_dir).documents("api_pages")
    return ingest.ingest_postings(pages, out_dir or new_temp_path(spark, "ingest"))


def load_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded census files into typed work moves and quarantine invalid files.

    Each file is parsed using its own header. A file without a reason column is assumed to contain
    only work moves. One invalid person count rejects the whole file, to avoid silent undercounting.
    """
    files = Tables(spark, data_dir).documents("census_files")
    return ingest.load_census(files, out_dir or new_temp_path(spark, "census"))


def census_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each census file's normalised header and validation result.

    ``verdict`` is the first match among ``empty``, ``malformed``, ``duplicate_header``,
    ``missing_column``, ``bad_persons`` and ``ok``. It tells the uploader what to fix before a run
    fails on the file.
    """
    return census_verdicts(
        census_lines(Tables(spark, data_dir).documents("census_files"))
    )


def run_source_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run uses live or fallback data, with its input counts.

    Reports themselves do not indicate whether they were built from fallback data. A run with a
    rejected census file has no move count.
    """
    return summarize_run_sources(RunInputs.read(Tables(spark, data_dir)))


def listings_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per run and requested state, including empty and capped searches.

    Zero means the search had no results or failed on its first page. ``at_cap`` flags states with
    more jobs than the pagination limit allows.
    """
    tables = Tables(spark, data_dir)
    searches = postings.planned_searches(
        tables["refresh_runs"], tables["search_states"]
    )
    return postings.listings_per_region(searches, tables.documents("api_pages"))


def openings_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings with a non-null title per state, which the flow table uses as job supply.

    Empty titles and duplicate postings are included.
    """
    return flows.openings_by_state(Tables(spark, data_dir)["job_postings"])


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum work migrants by origin and destination state.

    Intra-state moves also form a route. Negative counts are corrections and are summed as is.
    """
    return flows.work_routes(Tables(spark, data_dir)["migration_records"])


def build_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute work migrants, openings at both ends, pressure and volume band per state route.

    This is the dashboard's main table. Pressure is migrants / (destination openings + 1). Postings
    never add or remove a route.
    """
    return snapshot.export_flows(
        *_load_postings_and_moves(spark, data_dir),
        out_dir or new_temp_path(spark, "flows"),
    )


def export_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's JSON report and return the entries read back from it.

    The report contains a summary, flows sorted by migrants descending, and sector counts in
    descending order. Reading it back shows what a dashboard would actually receive.
    """
    out_dir = out_dir or new_temp_path(spark, "report")
    return snapshot.export_report(
        *_load_postings_and_moves(spark, data_dir), out_dir, RUN_TIME
    )


def snapshot_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the postings, flows and report files and return a per-state reconciliation.

    The three files should be consistent. ``report_openings`` is lower than ``postings`` only by the
    number of postings without a category.
    """
    out_dir = out_dir or new_temp_path(spark, "snapshot")
    snapshot.refresh_snapshot(
        *_load_postings_and_moves(spark, data_dir), out_dir, RUN_TIME
    )
    return snapshot.reconcile_snapshot(spark, out_dir)


def postings_csv_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw postings as standard CSV and return the rows read back from it.

    The round trip preserves all text, including quotes, line breaks and surrounding spaces. The
    only exception is the empty string, which CSV cannot distinguish from null.
    """
    path = f"{out_dir or new_temp_path(spark, 'snapshot')}/postings"
    write_postings_csv(Tables(spark, data_dir)["job_postings"], path)
    return read_postings_csv(spark, path)


def _load_postings_and_moves(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load all postings and all work moves."""
    tables = Tables(spark, data_dir)
    return tables["job_postings"], flows.filter_reasons(tables["migration_records"])
