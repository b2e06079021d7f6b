"""Incremental batch and streaming queries. Reuse an ``out_dir`` to resume from its tables."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.plans.ads_table import upsert_ads, write_ad_history
from regionflow.plans.flow_history import backfill_flows
from regionflow.plans.town_routes import merge_deliveries
from regionflow.sources.tables import Tables
from regionflow.streaming.board import RunHealth, SearchProgress
from regionflow.streaming.postings import AdSpells, DailyOpenings, FlowPressure
from regionflow.streaming.reports import LatestReports
from regionflow.workspace import new_temp_path


def ads_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert postings into the current ads table in arrival order.

    Each ad keeps its latest observation, so a late-arriving older row never overwrites a newer one.
    The result is unaffected by batch boundaries or replays.
    """
    return upsert_ads(
        Tables(spark, data_dir)["job_postings"], out_dir or new_temp_path(spark, "ads")
    )


def ad_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each ad's title, sector and pay.

    Reverting to earlier values creates a new version. The current version has a null ``valid_to``.
    """
    postings = Tables(spark, data_dir)["job_postings"]
    return write_ad_history(postings, out_dir or new_temp_path(spark, "ad-history"))


def daily_flows_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill a snapshot of the flow table for every day with postings.

    Each snapshot combines all census deliveries up to that day with only that day's postings.
    Existing snapshots are recomputed only if affected by late-arriving postings or deliveries.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "flow-history")
    return backfill_flows(tables["job_postings"], tables["migration_records"], out_dir)


def town_routes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each census delivery into the town route totals exactly once.

    Deliveries are additive, so applying one twice would permanently inflate the totals.
    ``last_change`` is the number of migrants added by a route's latest delivery.
    """
    records = Tables(spark, data_dir)["migration_records"]
    return merge_deliveries(records, out_dir or new_temp_path(spark, "town-routes"))


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each search's retained pages and counts from an unordered stream of board responses.

    A search is ``waiting`` while its next page may still arrive, and otherwise ``stopped`` or
    ``capped``.
    """
    table = SearchProgress(spark, out_dir or new_temp_path(spark, "searches"))
    return table.catch_up(Tables(spark, data_dir).stream("api_pages"))


def stream_run_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each run's health over its first hour from the run and response streams.

    A run with credentials is ``silent`` if it has no requests, ``failing`` if at least 10% of them
    fail, and otherwise ``healthy``.
    """
    tables = Tables(spark, data_dir)
    table = RunHealth(spark, out_dir or new_temp_path(spark, "run-health"))
    return table.catch_up(tables.stream("refresh_runs"), tables.stream("api_pages"))


def stream_daily_openings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count daily openings per state and sector from a stream with late and duplicate postings.

    Observations are deduplicated and counted on their fetch date. ``late_openings`` counts those
    that took over an hour to arrive.
    """
    table = DailyOpenings(spark, out_dir or new_temp_path(spark, "daily-openings"))
    return table.catch_up(Tables(spark, data_dir).stream("job_postings"))


def stream_ad_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the postings stream into continuous listing periods (spells) for each ad.

    A gap of more than 72 hours starts a new spell. A late-arriving observation may extend a spell
    or merge two.
    """
    table = AdSpells(spark, out_dir or new_temp_path(spark, "ad-spells"))
    return table.catch_up(Tables(spark, data_dir).stream("job_postings"))


def stream_flow_pressure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the flow table from streams of postings and census records.

    Once both streams are fully consumed, the result matches the batch flow table regardless of
    arrival order.
    """
    tables = Tables(spark, data_dir)
    table = FlowPressure(spark, out_dir or new_temp_path(spark, "live-flows"))
    return table.catch_up(
        tables.stream("job_postings"), tables.stream("migration_records")
    )


def stream_latest_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each site's KPIs and refresh timestamp from a stream of saved reports.

    Values come from the site's latest readable report. Older or unreadable reports that arrive
    later do not change them.
    """
    table = LatestReports(spark, out_dir or new_temp_path(spark, "latest-reports"))
    return table.catch_up(Tables(spark, data_dir).stream("report_files"))
