"""Daily batch refresh for multiple sites.

A *run* reads postings from its own job board responses if it has credentials, and migration records
from its census file if it has one. Fallback data is used only when a source is missing, never when
it is empty or invalid: a rejected census file fails exactly the runs that use it.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.operators import census
from regionflow.operators.flows import route_totals, score_routes
from regionflow.operators.frames import (
    prefilter_by_range,
    cross_join_axis,
    repartition_by,
    union_by_name,
    with_constant_columns,
)
from regionflow.operators.postings import (
    FAILURES,
    load_postings,
    planned_searches,
    search_yields,
    union_postings,
)
from regionflow.operators.reports import Supply, build_run_reports
from regionflow.operators.saved_reports import headline_numbers, with_sections
from regionflow.operators.skew import lookup, salted_join
from regionflow.schemas import POSTINGS, TABLES
from regionflow.session import run_concurrently
from regionflow.sources.board import Board, scan_pages
from regionflow.sources.fallback import MissingSourceError
from regionflow.sources.run_outputs import RunOutputs
from regionflow.sources.tables import Tables
from regionflow.workspace import materialize

# The ``census_key`` for runs without a census file. Other runs use their file id as a string.
_FALLBACK_KEY = "fallback"


@dataclass(frozen=True)
class RunInputs:
    """The runs and their input tables. A fallback may be omitted if no run needs it."""

    runs: DataFrame
    pages: DataFrame
    census_files: DataFrame
    fallback_postings: DataFrame | None = None
    fallback_routes: DataFrame | None = None

    @classmethod
    def read(cls, tables: Tables) -> "RunInputs":
        """Read the inputs from a directory of tables."""
        return cls(
            runs=tables["refresh_runs"],
            pages=tables.documents("api_pages"),
            census_files=tables["census_files"],
            fallback_postings=tables.optional("fallback_postings"),
            fallback_routes=tables.optional("fallback_routes"),
        )


def refresh_runs(inputs: RunInputs, outputs: RunOutputs) -> DataFrame:
    """Load postings and census data, build and write each run's outputs, and return the flows.

    Failed runs produce no flows or report. Only the outputs of the given runs are overwritten,
    so reruns and restarts never duplicate or lose data.
    """
    spark = inputs.runs.sparkSession
    (runs, moves), postings = run_concurrently(
        spark,
        lambda: _resolve_sources(inputs),
        lambda: materialize(run_postings(inputs)),
    )
    succeeded = runs.where(~F.col("failed"))
    supply = Supply.of(postings, by=["run_id"])

    # Many runs share a census source, so aggregate each source once and then join it to its runs.
    source_routes = route_totals(moves, by=["census_key"])
    run_census_keys = succeeded.select("run_id", "census_key")
    routes = salted_join(run_census_keys, source_routes, "census_key", salt_by="run_id")
    flows = materialize(
        score_routes(routes.drop("census_key"), supply.by_state(), by=["run_id"])
    )

    failures = runs.where("failed").selectExpr(
        "run_id", "site_id", "file_id", "verdict AS reason"
    )
    run_concurrently(
        spark,
        lambda: outputs.write_reports(
            inputs.runs, build_run_reports(succeeded, flows, supply)
        ),
        lambda: outputs.write_postings(inputs.runs, postings),
        lambda: outputs.write_flows(inputs.runs, flows),
        lambda: outputs.write_failures(inputs.runs, failures),
    )
    return flows


def fetch_and_refresh(
    inputs: RunInputs, states: DataFrame, board: Board, outputs: RunOutputs
) -> DataFrame:
    """Fetch and store responses from ``board``, refresh the runs and return one summary per run.

    The stored ``responses`` replace the pages in ``inputs``. Each row contains the run's request
    metrics, its census file's ``failure`` reason if any, and the summary of its written report.
    """
    runs = inputs.runs
    spark = inputs.runs.sparkSession
    responses = scan_pages(
        planned_searches(runs, states), board, f"{outputs.folder}/responses"
    )
    refresh_runs(
        replace(inputs, pages=responses.select(*TABLES["api_pages"].names)), outputs
    )

    run_responses = prefilter_by_range(responses, runs, "run_id")
    request_metrics = run_responses.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("outcome").isin(*FAILURES)).alias("failed_requests"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    failures = outputs.read_failures(spark).select(
        "run_id", F.col("reason").alias("failure")
    )
    reports = with_sections(outputs.read_reports(spark, near=runs), ["summary"])
    return (
        runs.select("run_id")
        .join(request_metrics, "run_id", "left")
        .fillna(0, ["requests", "failed_requests"])
        .join(failures, "run_id", "left")
        .join(
            reports.select("run_id", *headline_numbers("report.summary")),
            "run_id",
            "left",
        )
    )


def run_postings(inputs: RunInputs) -> DataFrame:
    """Return each run's live postings, or the fallback postings if it has no credentials."""
    live = load_postings(_pages_for_searching_runs(inputs)).select(
        "run_id", *POSTINGS.names
    )
    if inputs.fallback_postings is None:
        return live
    fallback_runs = repartition_by(
        inputs.runs.where(~F.col("has_credentials")).select("run_id"), "run_id"
    )
    fallback = inputs.fallback_postings.select(*POSTINGS.names)
    return union_postings(live, cross_join_axis(fallback_runs, fallback))


def summarize_run_sources(inputs: RunInputs) -> DataFrame:
    """Return each run's data sources and input counts, which its report does not include."""
    runs, moves = _resolve_sources(inputs)
    searches = search_yields(_pages_for_searching_runs(inputs))
    listing_counts = searches.groupBy("run_id").agg(F.sum("listings").alias("listed"))
    census_totals = moves.groupBy("census_key").agg(
        F.count("*").alias("moves"), total("persons").alias("persons")
    )
    fallback_count = (
        0 if inputs.fallback_postings is None else inputs.fallback_postings.count()
    )

    is_live = F.col("has_credentials")
    is_failed = F.col("failed")
    census_source = F.when(F.isnull("verdict"), "fallback").when(is_failed, "rejected")
    return lookup(
        runs.join(listing_counts, "run_id", "left"), census_totals, ["census_key"]
    ).select(
        "run_id",
        F.when(is_live, "live").otherwise("fallback").alias("postings_source"),
        F.when(is_live, F.zeroifnull("listed"))
        .otherwise(fallback_count)
        .alias("postings"),
        census_source.otherwise("file").alias("census_source"),
        F.when(~is_failed, F.zeroifnull("moves")).alias("moves"),
        F.when(~is_failed, F.zeroifnull("persons")).alias("persons"),
    )


def _resolve_sources(inputs: RunInputs) -> tuple[DataFrame, DataFrame]:
    """Return runs with their file's ``verdict``, and work migrations, both with ``census_key``."""
    file_ids = inputs.runs.select("file_id").distinct()
    lines = census.stored_census_lines(
        inputs.census_files.join(file_ids, "file_id", "left_semi")
    )
    verdicts = materialize(census.census_verdicts(lines))

    file_key = F.col("file_id").cast("string")
    has_file = F.isnotnull("verdict")
    runs = lookup(
        inputs.runs, verdicts.select("file_id", "verdict"), ["file_id"]
    ).withColumns(
        {
            "census_key": F.when(has_file, file_key).otherwise(_FALLBACK_KEY),
            "failed": has_file & (F.col("verdict") != "ok"),
        }
    )
    moves = census.census_moves(lines, census.rejected_files(verdicts))
    moves = moves.withColumn("census_key", file_key)

    if inputs.fallback_postings is None:
        _raise_if_source_missing(
            runs.where(~F.col("has_credentials")), "board credentials"
        )
    if inputs.fallback_routes is None:
        _raise_if_source_missing(runs.where(~has_file), "census file")
        return runs, moves
    fallback = with_constant_columns(
        census.seed_routes(inputs.fallback_routes), census_key=_FALLBACK_KEY
    )
    return runs, union_by_name(moves, fallback)


def _raise_if_source_missing(runs_without_source: DataFrame, source: str) -> None:
    if run := runs_without_source.first():
        raise MissingSourceError(
            f"run {run.run_id} has no {source} and there is no fallback"
        )


def _pages_for_searching_runs(inputs: RunInputs) -> DataFrame:
    """Filter responses to runs with credentials before any response body is parsed."""
    live_runs = inputs.runs.where("has_credentials").select("run_id")
    candidate_pages = prefilter_by_range(inputs.pages, live_runs, "run_id")
    return lookup(candidate_pages, live_runs, ["run_id"], "left_semi")
