"""Queries that read saved reports, publish them to dashboard pages and audit both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.analytics import report_audit
from regionflow.functions import markup
from regionflow.functions.clock import badge_date
from regionflow.operators import saved_reports
from regionflow.operators.publishing import render_blocks
from regionflow.plans import publish
from regionflow.plans.refresh import RunInputs
from regionflow.queries.defaults import PROBE_SCRIPT, RUN_TIME
from regionflow.schemas import SUMMARY
from regionflow.sources.run_outputs import RunOutputs
from regionflow.sources.tables import Tables, write_table
from regionflow.workspace import new_temp_path


def publish_dashboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each site's latest readable report to all its pages and update their badge dates.

    Returns one row per page. ``action`` indicates where the data block was written, or is
    ``skipped`` if the report or HTML is missing. Publishing is idempotent.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "publish")
    pages = publish.publish_dashboards(
        tables.documents("report_files"), tables["dashboard_pages"], out_dir, RUN_TIME
    )
    result_cols = ["report_id", "action", "last_updated", "routes", "hotspot_total"]
    return pages.select("page_id", "site_id", *result_cols, "html")


def refresh_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh every run, then publish each site's latest successful run to its pages.

    This is the end-to-end scheduled workflow. The two stages share only the written reports, and
    each page is timestamped with the start time of the run it shows.
    """
    tables = Tables(spark, data_dir)
    outputs = RunOutputs(out_dir or new_temp_path(spark, "workflow"))
    pages = publish.refresh_and_publish(
        RunInputs.read(tables), tables["dashboard_pages"], outputs
    )
    return pages.select(
        "page_id", "run_id", "action", "last_updated", *SUMMARY.names, "html"
    )


def read_report_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the flows in saved reports into typed rows and quarantine unreadable reports.

    Nothing is recomputed. A value of the wrong type becomes null without invalidating its row.
    """
    flows, unreadable_reports = saved_reports.report_flows(
        _load_reports(spark, data_dir)
    )
    write_table(
        unreadable_reports,
        f"{out_dir or new_temp_path(spark, 'reports')}/unreadable_reports",
    )
    return flows


def report_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total openings per state for each saved report.

    These totals feed a page's heat map. Entries without a valid state are grouped under the empty
    string.
    """
    return saved_reports.report_hotspots(_load_reports(spark, data_dir))


def render_data_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each saved report as an embeddable script block, timestamped with ``saved_at``.

    The block defines the summary, flows and hotspots as JSON constants. Names are escaped so that
    they cannot close the script tag.
    """
    blocks = render_blocks(_load_reports(spark, data_dir), as_of="saved_at")
    return blocks.select("report_id", "stamp", "badge_date", "block")


def page_block_upsert(
    spark: SparkSession, data_dir: str, script: str = PROBE_SCRIPT
) -> DataFrame:
    """Upsert a script into every page, between its markers or else at the preferred anchor.

    ``action`` identifies pages that publishing could not update: ``unclosed`` for an unclosed
    marker and ``none`` when no anchor is found.
    """
    layout = markup.DEFAULT_LAYOUT
    block = F.lit("\n".join([layout.start_marker, script, layout.end_marker]))
    return Tables(spark, data_dir)["dashboard_pages"].select(
        "page_id",
        markup.upsert_action("html").alias("action"),
        markup.upsert_block("html", block).alias("html"),
    )


def page_badge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every initial or dated freshness badge on each page to the refresh date.

    ``badges`` is the number of replacements, so 0 means the page shows no freshness badge.
    """
    return Tables(spark, data_dir)["dashboard_pages"].select(
        "page_id",
        markup.count_badges("html").alias("badges"),
        markup.refresh_badge("html", badge_date(RUN_TIME)).alias("html"),
    )


def report_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved report's summary against its flows.

    Route, migrant and destination counts are recomputed from the listed flows. ``verdict`` is
    ``unreadable``, ``incomplete``, ``mismatch`` or ``ok``.
    """
    return report_audit.consistency_audit(_load_reports(spark, data_dir))


def report_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes added, removed or changed in volume between a site's consecutive reports.

    Unreadable reports are skipped, and duplicate routes within a report are summed. Many changes at
    once suggest that the data source changed.
    """
    return report_audit.route_changes(_load_reports(spark, data_dir))


def stale_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between each page's freshness badge and its site's latest report.

    ``status`` is ``no_report``, ``undated``, ``stale`` or ``current``. A stale page means that the
    refresh succeeded but publishing did not.
    """
    tables = Tables(spark, data_dir)
    return report_audit.stale_pages(
        tables["dashboard_pages"], tables.documents("report_files")
    )


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a site's refresh produced no valid report.

    Only gaps between two successful days are included. ``damaged_reports`` distinguishes a job that
    ran and failed from one that did not run.
    """
    return report_audit.refresh_gaps(_load_reports(spark, data_dir))


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).documents("report_files")
