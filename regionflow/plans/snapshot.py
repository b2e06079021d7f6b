"""Full-refresh jobs that recompute and overwrite one dashboard's outputs from an entire archive.

The output directory contains ``postings`` and ``flows`` as CSV and ``report`` as JSON.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regionflow.functions.basics import total
from regionflow.operators.flows import (
    build_flows,
    route_totals,
    score_routes,
    sort_flows,
)
from regionflow.operators.frames import union_by_name
from regionflow.operators.reports import Report, Supply, build_report, report_entries
from regionflow.schemas import POSTINGS, REQUIRED_MOVE_COLUMNS, require_columns
from regionflow.sources.csv_files import (
    read_flows_csv,
    read_postings_csv,
    write_flows_csv,
    write_postings_csv,
)
from regionflow.sources.report_files import read_written_report, write_report
from regionflow.workspace import materialize


def export_flows(postings: DataFrame, moves: DataFrame, out_dir: str) -> DataFrame:
    """Write the flow table as CSV and return it sorted by migrant count, descending."""
    flows = materialize(build_flows(postings, moves))
    write_flows_csv(flows, f"{out_dir}/flows")
    return sort_flows(flows)


def export_report(
    postings: DataFrame, moves: DataFrame, out_dir: str, as_of: datetime
) -> DataFrame:
    """Write the JSON report, read it back and return its entries."""
    write_report(_build_snapshot_report(postings, moves, as_of), f"{out_dir}/report")
    return report_entries(
        read_written_report(postings.sparkSession, f"{out_dir}/report")
    )


def refresh_snapshot(
    postings: DataFrame, moves: DataFrame, out_dir: str, as_of: datetime
) -> None:
    """Overwrite all three outputs. Nothing is written if a required input column is missing."""
    require_columns(postings, POSTINGS.names, "postings")
    report = _build_snapshot_report(postings, moves, as_of)
    write_postings_csv(postings, f"{out_dir}/postings")
    write_flows_csv(report.lists["migration_flows"], f"{out_dir}/flows")
    write_report(report, f"{out_dir}/report")


def reconcile_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return per-state totals from the three written outputs, excluding null and empty states."""
    report = read_written_report(spark, f"{out_dir}/report")
    combined = union_by_name(
        read_postings_csv(spark, f"{out_dir}/postings").selectExpr(
            "state", "1L AS postings"
        ),
        read_flows_csv(spark, f"{out_dir}/flows").selectExpr(
            "destination AS state", "1L AS routes_in", "migrants AS migrants_in"
        ),
        report.lists["job_openings_by_state"].selectExpr(
            "state", "count AS report_openings"
        ),
    )
    measures = [total(name).alias(name) for name in combined.columns if name != "state"]
    return combined.where("state <> ''").groupBy("state").agg(*measures)


def _build_snapshot_report(
    postings: DataFrame, moves: DataFrame, as_of: datetime
) -> Report:
    """Build the report in a single pass over each input."""
    require_columns(moves, REQUIRED_MOVE_COLUMNS, "migration records")
    supply = Supply.of(postings)
    flows = materialize(score_routes(route_totals(moves), supply.by_state()))
    return build_report(flows, supply, as_of)
