"""Per-site summary metrics, updated incrementally as reports arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.clock import refresh_stamp
from regionflow.operators.saved_reports import (
    REPORT_ORDER,
    headline_numbers,
    with_sections,
)
from regionflow.schemas import SUMMARY, TABLES
from regionflow.sources.keyed_table import KeyedTable, id_ranges
from regionflow.streaming.live_table import LiveTable


class LatestReports(LiveTable):
    """One row per site, from its latest valid report. Unparseable reports are quarantined."""

    @cached_property
    def _sites(self) -> KeyedTable:
        latest_schema = (
            f"struct<saved_at timestamp_ntz, report_id bigint, {SUMMARY.toDDL()}>"
        )
        return self._open(
            "sites",
            f"site_id bigint, reports bigint, latest {latest_schema}",
            ["site_id"],
        )

    @cached_property
    def _quarantine(self) -> KeyedTable:
        schema = TABLES["report_files"].toDDL()
        cluster_key = id_ranges("report_id")
        return self._open(
            "unreadable_reports", schema, ["report_id"], cluster_by=cluster_key
        )

    def changes(self, reports: DataFrame) -> DataFrame:
        is_valid = F.isnotnull("report")
        summary = F.struct(*REPORT_ORDER, *headline_numbers("report.summary"))
        return (
            with_sections(reports, ["summary"])
            .withColumn("latest", F.when(is_valid, summary))
            .withColumn("body", F.when(~is_valid, F.col("body")))
            .drop("report")
        )

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        reports = self._stage(changes)
        is_valid = F.isnotnull("latest")
        self._quarantine.upsert(batch_id, reports.where(~is_valid).drop("latest"))
        site_updates = reports.where(is_valid).select(
            "site_id", F.lit(1).alias("reports"), "latest"
        )
        self._sites.merge(batch_id, site_updates, _merge_sites)

    def read(self) -> DataFrame:
        return self._sites.read().select(
            "site_id",
            "latest.report_id",
            "reports",
            refresh_stamp("latest.saved_at").alias("last_updated"),
            *[f"latest.{name}" for name in SUMMARY.names],
        )

    def quarantined(self) -> DataFrame:
        """Return the full records of the reports that could not be parsed."""
        return self._quarantine.read()


def _merge_sites(sites: DataFrame) -> DataFrame:
    """Merge rows per site. ``latest`` leads with the sort keys, so its max is the newest report."""
    return sites.groupBy("site_id").agg(
        F.sum("reports").alias("reports"), F.max("latest").alias("latest")
    )
