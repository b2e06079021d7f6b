"""Parse saved reports, whose JSON ``body`` may be malformed or incomplete.

A report is *readable* if its body is a JSON object. A list that is absent, null or not an array is
treated as empty, and a value of the wrong type is read as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from regionflow.functions.basics import ColumnOrName
from regionflow.functions.json_values import (
    json_number,
    json_text,
    json_whole,
    parse_object,
)
from regionflow.operators.frames import evaluate_once
from regionflow.operators.reports import LIST_SECTIONS, job_hotspots
from regionflow.schemas import CATEGORY_COUNTS, FLOWS, REPORT, SUMMARY
from regionflow.workspace import materialize

# Sort keys for a site's reports.
REPORT_ORDER = ("saved_at", "report_id")

_READERS = {StringType(): json_text, LongType(): json_whole, DoubleType(): json_number}


def with_sections(reports: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Add ``report``, a struct of the named sections as variants; null if unreadable."""
    fields = [
        f"{name} {'array<variant>' if name in LIST_SECTIONS else 'variant'}"
        for name in sections
    ]
    return evaluate_once(reports, report=parse_object("body", ", ".join(fields)))


def typed_fields(value: ColumnOrName, schema: StructType) -> list[Column]:
    """Extract each field of ``schema`` from the matching key in a JSON value."""
    return [
        _READERS[field.dataType](value, f"$.{field.name}").alias(field.name)
        for field in schema
    ]


def headline_numbers(summary: ColumnOrName) -> list[Column]:
    """Extract the dashboard's four summary metrics, defaulting to 0 if missing or invalid."""
    return [
        F.coalesce(json_whole(summary, f"$.{name}"), F.lit(0)).alias(name)
        for name in SUMMARY.names
    ]


def parse_reports(reports: DataFrame) -> DataFrame:
    """Replace each ``body`` with a ``readable`` flag and the report's typed sections."""

    def parse_entries(section: str) -> Column:
        schema = REPORT[section].dataType.elementType
        typed = F.transform(
            f"report.{section}", lambda item: F.struct(*typed_fields(item, schema))
        )
        return F.coalesce(typed, F.array()).alias(section)

    return with_sections(reports, REPORT.names).select(
        *[name for name in reports.columns if name != "body"],
        F.isnotnull("report").alias("readable"),
        json_text("report.generated_at").alias("generated_at"),
        F.struct(*typed_fields("report.summary", SUMMARY)).alias("summary"),
        *map(parse_entries, LIST_SECTIONS),
    )


def latest_per_site(reports: DataFrame) -> DataFrame:
    """Return the latest report for each site.

    Partial aggregation means each task shuffles only one row per site, regardless of skew.
    """
    value_columns = [name for name in reports.columns if name != "site_id"]
    latest = F.max_by(F.struct(*value_columns), F.struct(*REPORT_ORDER)).alias("latest")
    return reports.groupBy("site_id").agg(latest).select("site_id", "latest.*")


def report_flows(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed flow rows from the readable reports, and the unreadable reports unchanged.

    Nothing is recomputed, and each body is parsed once for both outputs.
    """
    sections = with_sections(reports, ["generated_at", "migration_flows"])
    is_unreadable = F.isnull("report")
    exploded = materialize(
        sections.withColumns(
            {
                "readable": ~is_unreadable,
                "body": F.when(is_unreadable, F.col("body")),
                "generated_at": json_text("report.generated_at"),
            }
        )
        .select(
            "*", F.posexplode_outer("report.migration_flows").alias("position", "flow")
        )
        .select("*", *typed_fields("flow", FLOWS))
        .drop("report", "flow")
    )
    flows = exploded.where("position IS NOT NULL")
    return (
        flows.select("report_id", "position", "site_id", "generated_at", *FLOWS.names),
        exploded.where(~F.col("readable")).select(*reports.columns),
    )


def report_hotspots(reports: DataFrame) -> DataFrame:
    """Sum each readable report's category counts into ``total_openings`` per state."""
    entries = with_sections(reports, ["job_openings_by_state"]).select(
        "report_id", F.explode("report.job_openings_by_state").alias("entry")
    )
    counts = entries.select("report_id", *typed_fields("entry", CATEGORY_COUNTS))
    return job_hotspots(counts, by=["report_id"])
