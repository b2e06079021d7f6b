"""Load saved report files into typed history tables and backfill daily metrics for each site."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionflow.functions.basics import array_sum
from regionflow.functions.clock import local_day
from regionflow.operators.saved_reports import REPORT_ORDER, parse_reports
from regionflow.schemas import CATEGORY_COUNTS, FLOWS, SUMMARY
from regionflow.sources.keyed_table import KeyedTable, id_ranges
from regionflow.sources.numbered_files import read_numbered_files
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize, release

_INDEX_COLUMNS = ("report_id", "site_id", "saved_at")
_METRIC_COLUMNS = ("routes", "migrants", "unserved_migrants", "openings")


class ReportArchive:
    """The ``summaries``, ``flows`` and ``sector_counts`` tables for all imported reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(name: str, columns_ddl: str, *extra_keys: str) -> KeyedTable:
            schema = f"report_id bigint, {columns_ddl}"
            keys = ["report_id", *extra_keys]
            return KeyedTable(
                spark, f"{folder}/{name}", schema, keys, id_ranges("report_id")
            )

        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*SUMMARY.names, *_METRIC_COLUMNS)
        )
        metadata_ddl = "site_id bigint, saved_at timestamp_ntz, generated_at string"
        self.summaries = open_table("summaries", f"{metadata_ddl}, {metrics_ddl}")
        self.flows = open_table("flows", f"position int, {FLOWS.toDDL()}", "position")
        counts_ddl = f"position int, {CATEGORY_COUNTS.toDDL()}"
        self.sector_counts = open_table("sector_counts", counts_ddl, "position")

    def add(self, reports: DataFrame) -> None:
        """Upsert parsed reports by key, so re-adding a report creates no duplicates.

        Summaries are written last, so a summary row means that the report is fully stored.
        """

        def explode_section(section: str) -> DataFrame:
            exploded = reports.select(
                "report_id", F.posexplode(section).alias("position", "entry")
            )
            return exploded.select("report_id", "position", "entry.*")

        for table, df in (
            (self.flows, explode_section("migration_flows")),
            (self.sector_counts, explode_section("job_openings_by_state")),
            (
                self.summaries,
                reports.select(
                    *_INDEX_COLUMNS, "generated_at", "summary.*", *_report_metrics()
                ),
            ),
        ):
            table.upsert(str(len(table.batches)), df)


def backfill_site_history(
    index: DataFrame, reports_dir: str, out_dir: str
) -> DataFrame:
    """Import ``<report_id>.json`` files not yet in the archive and return the ``daily`` table.

    ``index`` provides each report's ``site_id`` and ``saved_at``. Reports whose file is missing or
    not a JSON object are listed in ``unreadable_reports`` and retried on the next run. The daily
    table is rebuilt from one summary row per report, so late reports correct all affected days.
    """
    archive = ReportArchive(index.sparkSession, out_dir)
    index = index.select(*_INDEX_COLUMNS)
    pending = materialize(
        index.join(archive.summaries.read(), "report_id", "left_anti")
    )
    bodies = read_numbered_files(pending.select("report_id"), reports_dir, ".json")
    raw_reports = pending.join(bodies.withColumnRenamed("text", "body"), "report_id")
    reports = materialize(parse_reports(raw_reports))
    write_table(
        reports.where("NOT readable").select(*_INDEX_COLUMNS),
        f"{out_dir}/unreadable_reports",
    )
    archive.add(reports.where("readable"))
    release(pending, reports)
    return write_table(daily_metrics(archive.summaries.read()), f"{out_dir}/daily")


def daily_metrics(summaries: DataFrame) -> DataFrame:
    """Forward-fill each site's latest metrics for every day from its first report to its last."""
    latest = F.max(F.struct(*REPORT_ORDER, *_METRIC_COLUMNS)).alias("latest")
    # Aggregate to one row per site and day so the number of days bounds each window partition.
    daily = summaries.groupBy("site_id", local_day("saved_at").alias("saved_on")).agg(
        latest
    )
    window = Window.partitionBy("site_id").orderBy("saved_on")
    openings = F.col("latest.openings")
    intervals = daily.withColumns(
        {
            "oldest": F.zeroifnull(
                F.datediff(F.lead("saved_on").over(window), "saved_on") - 1
            ),
            "change": openings - F.lag(openings).over(window),
        }
    )
    return intervals.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), "oldest"))
    ).select(
        "site_id",
        F.date_add("saved_on", "age_days").alias("day"),
        "latest.report_id",
        "age_days",
        *[f"latest.{name}" for name in _METRIC_COLUMNS],
        F.when(F.col("age_days") == 0, F.col("change"))
        .otherwise(0)
        .alias("openings_change"),
    )


def _report_metrics() -> list[Column]:
    """Build the dashboard metric columns from a report's arrays."""
    flows = F.col("migration_flows")
    unserved = F.filter(flows, lambda flow: flow["dest_job_openings"] == 0)
    arrays = (
        flows["migrants"],
        unserved["migrants"],
        F.col("job_openings_by_state")["count"],
    )
    values = F.size(flows).cast("bigint"), *[
        array_sum(F.array_compact(arr)) for arr in arrays
    ]
    return [
        value.alias(name) for name, value in zip(_METRIC_COLUMNS, values, strict=True)
    ]
