"""Audits of saved reports and the pages that display them."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionflow.functions.basics import array_sum
from regionflow.functions.clock import local_day
from regionflow.functions.json_values import is_json_object, json_text, json_whole
from regionflow.functions.markup import DEFAULT_LAYOUT, PageLayout, latest_badge_date
from regionflow.operators.saved_reports import REPORT_ORDER, with_sections
from regionflow.operators.skew import OrderedGroups, lookup

# Maps each metric that can be recomputed from the flows to its key in the report summary.
_SUMMARY_FIELDS = {
    "routes": "total_migration_routes",
    "migrants": "total_migrants",
    "states": "states_covered",
}


def consistency_audit(reports: DataFrame) -> DataFrame:
    """Validate each report's summary against metrics recomputed from its flows."""
    reported_columns = [
        json_whole("report.summary", f"$.{key}").alias(f"stated_{name}")
        for name, key in _SUMMARY_FIELDS.items()
    ]
    destinations = F.array_compact(F.array_distinct("flows.destination"))
    metrics = _with_flows(
        with_sections(reports, ["summary", "migration_flows"])
    ).select(
        "report_id",
        *reported_columns,
        F.array_size("flows").cast("bigint").alias("routes"),
        array_sum("flows.migrants").alias("migrants"),
        F.array_size(destinations).cast("bigint").alias("states"),
    )
    is_incomplete = reduce(
        or_, [F.isnull(f"stated_{name}") for name in _SUMMARY_FIELDS]
    )
    has_mismatch = reduce(
        or_, [F.col(f"stated_{name}") != F.col(name) for name in _SUMMARY_FIELDS]
    )
    verdict = (
        F.when(F.isnull("routes"), "unreadable")
        .when(is_incomplete, "incomplete")
        .when(has_mismatch, "mismatch")
        .otherwise("ok")
    )
    return metrics.select("report_id", verdict.alias("verdict"), *metrics.columns[1:])


def route_changes(reports: DataFrame) -> DataFrame:
    """Return routes added, removed or resized between a site's consecutive parseable reports."""
    parsed = _with_flows(
        with_sections(reports, ["migration_flows"]).where("report IS NOT NULL")
    )
    snapshots = parsed.select("site_id", *REPORT_ORDER, "flows")
    history = OrderedGroups.of(snapshots, ["site_id"], REPORT_ORDER, sized_by=reports)
    pairs = history.with_previous("previous", F.struct("report_id", "flows")).rows
    unpivoted = pairs.where("previous IS NOT NULL").selectExpr(
        "report_id",
        "site_id",
        "previous.report_id AS previous_report_id",
        "stack(2, false, previous.flows, true, flows) AS (is_new, flows)",
    )
    keys = ["report_id", "origin", "destination", "site_id", "previous_report_id"]
    routes = (
        unpivoted.selectExpr("* EXCEPT (flows)", "inline(flows)")
        .where("origin IS NOT NULL AND destination IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("sum(migrants) FILTER (WHERE NOT is_new)").alias("old_migrants"),
            F.expr("sum(migrants) FILTER (WHERE is_new)").alias("new_migrants"),
        )
    )
    change = "if(old_migrants IS NULL, 'added', if(new_migrants IS NULL, 'removed', 'resized'))"
    return routes.where("old_migrants IS DISTINCT FROM new_migrants").selectExpr(
        *keys, f"{change} AS change", "old_migrants", "new_migrants"
    )


def stale_pages(
    pages: DataFrame, reports: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute how many days each page's badge date lags its site's latest parseable report."""
    report_dates = (
        reports.where(is_json_object("body"))
        .groupBy("site_id")
        .agg(F.max(local_day("saved_at")).alias("report_date"))
    )
    badge_date = latest_badge_date("html", layout).alias("badge_date")
    badges = pages.select("page_id", "site_id", badge_date)
    status = """
        CASE WHEN report_date IS NULL THEN 'no_report' WHEN badge_date IS NULL THEN 'undated'
             WHEN days_behind > 0 THEN 'stale' ELSE 'current' END
    """
    return (
        lookup(badges, report_dates, ["site_id"])
        .withColumn("days_behind", F.datediff("report_date", "badge_date"))
        .withColumn("status", F.expr(status))
    )


def refresh_gaps(reports: DataFrame) -> DataFrame:
    """Find the date ranges between refreshes in which a site saved no parseable report."""
    daily = reports.groupBy("site_id", local_day("saved_at").alias("day")).agg(
        F.bool_or(is_json_object("body")).alias("refreshed"),
        F.count("*").alias("reports"),
    )
    # With one row per site and day, each window partition is bounded by the number of days.
    site_window = Window.partitionBy("site_id").orderBy("day")
    refreshes = (
        daily.withColumn(
            "damaged", F.sum(F.expr("if(refreshed, 0, reports)")).over(site_window)
        )
        .where("refreshed")
        .withColumn("before", F.lag(F.struct("day", "damaged")).over(site_window))
    )
    return refreshes.selectExpr(
        "site_id",
        "date_add(before.day, 1) AS first_missed",
        "date_sub(day, 1) AS last_missed",
        "datediff(day, before.day) - 1 AS missed_days",
        "damaged - before.damaged AS damaged_reports",
    ).where("missed_days > 0")


def _with_flows(parsed: DataFrame) -> DataFrame:
    """Add a ``flows`` array of (origin, destination, migrants); null for unparseable reports."""
    flows = F.transform(
        F.coalesce("report.migration_flows", F.array()),
        lambda flow: F.struct(
            json_text(flow, "$.origin").alias("origin"),
            json_text(flow, "$.destination").alias("destination"),
            F.coalesce(json_whole(flow, "$.migrants"), F.lit(0)).alias("migrants"),
        ),
    )
    return parsed.withColumn("flows", F.when(F.isnotnull("report"), flows))
