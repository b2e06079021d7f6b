"""Read and write reports of any size as pretty-printed JSON documents.

A document is written as ordered text fragments, one per list entry, so no row ever holds an entire
list. Entries are indented deeper than anything else, which lets tasks split a large document and
read it in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionflow.filesystem import concatenate, find_paths
from regionflow.operators.frames import repartition_by, union_by_name
from regionflow.operators.reports import LIST_SECTIONS, Report, list_order
from regionflow.operators.saved_reports import parse_reports
from regionflow.operators.skew import OrderedGroups
from regionflow.schemas import REPORT
from regionflow.workspace import materialize, release, scratch_folder

REPORT_FILE = "report.json"

_ENTRY_LINE_PREFIX = "\n    "
_PRETTY_JSON_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}
_SORT_COLUMNS = ("section", "amount", "label", "detail")


def write_report(report: Report, folder: str) -> None:
    """Overwrite ``report.json`` in ``folder`` with a single report for the entire archive.

    Tasks sort and write the fragments, then the part files are concatenated with a streaming copy.
    """
    fragments = materialize(_build_json_fragments(report, by=()))
    spark = fragments.sparkSession
    sort_key = F.struct(*_SORT_COLUMNS)
    last_keys = (
        fragments.groupBy("section")
        .agg(F.max(sort_key).alias("last"))
        .agg(F.collect_list("last"))
    )
    lines = fragments.orderBy(*_SORT_COLUMNS).select(
        _append_comma(F.array_contains(last_keys.scalar(), sort_key))
    )
    with scratch_folder(spark) as temp_dir:
        lines.write.mode("append").text(temp_dir, compression="none")
        concatenate(
            spark, find_paths(spark, f"{temp_dir}/part-*"), f"{folder}/{REPORT_FILE}"
        )
    release(fragments)


def serialize_run_reports(reports: Report) -> DataFrame:
    """Serialize reports to ``run_id`` and ``text`` rows, partitioned by run, in document order."""
    next_section = F.lead("section").over(
        Window.partitionBy("run_id").orderBy(*_SORT_COLUMNS)
    )
    fragments = repartition_by(_build_json_fragments(reports, by=["run_id"]), "run_id")
    lines = fragments.withColumn(
        "text", _append_comma(next_section != F.col("section"))
    )
    return lines.sortWithinPartitions("run_id", *_SORT_COLUMNS).select("run_id", "text")


def read_written_report(spark: SparkSession, folder: str) -> Report:
    """Read :func:`write_report` output in parallel, adding a zero-based ``position`` to entries."""
    # Every chunk except the last ends with an entry. The first starts with the report header.
    chunks = materialize(
        spark.read.text(
            f"{folder}/{REPORT_FILE}", lineSep=_ENTRY_LINE_PREFIX + "}"
        ).select(
            "value",
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    parse_options = {"mode": "FAILFAST"}
    header_json = F.concat(F.substring_index("value", "\n  }", 1), F.lit("}}"))
    headers = chunks.where(F.col("value").startswith("{")).select(
        F.from_json(header_json, REPORT, parse_options)
    )
    entry_json = F.concat(
        F.lit("{"), F.substring_index("value", _ENTRY_LINE_PREFIX + "{", -1), F.lit("}")
    )

    lists = {}
    for section, (amount_field, *_) in LIST_SECTIONS.items():
        section_chunks = chunks.where(
            F.col("value").contains(f'{_ENTRY_LINE_PREFIX}  "{amount_field}"')
        )
        ordered = OrderedGroups.of(
            section_chunks.withColumn("list", F.lit(0)), ["list"], ["split", "number"]
        )
        lists[section] = (
            ordered.with_running_total("place", F.lit(1))
            .rows.withColumn(
                "entry", F.from_json(entry_json, _entry_schema(section), parse_options)
            )
            .select((F.col("place") - 1).cast("int").alias("position"), "entry.*")
        )
    return Report(
        headers.toDF("head").select("head.generated_at", "head.summary"), lists
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse each JSON file at ``path`` into a typed row, regardless of its producer or formatting.

    Integers may be written as decimals (``12.0``), and missing lists are treated as empty. A file
    that is not a JSON object raises an error.
    """
    reports = parse_reports(read_report_bodies(spark, path))
    parse_error = F.raise_error(
        F.lit(f"{path} holds a report that is not a JSON object")
    )
    return reports.where(F.when(F.col("readable"), True).otherwise(parse_error)).drop(
        "readable"
    )


def read_report_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read the unparsed ``body`` of each file at ``path``."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))


def _entry_schema(section: str) -> StructType:
    return REPORT[section].dataType.elementType


def _build_json_fragments(report: Report, by: Sequence[str]) -> DataFrame:
    """Build ``text`` fragments. Odd sections hold list entries, even ones the surrounding JSON."""
    first_section, second_section = LIST_SECTIONS
    header_json = F.to_json(F.struct("generated_at", "summary"), _PRETTY_JSON_OPTIONS)
    envelope = F.array(
        F.concat(
            F.substring_index(header_json, "\n}", 1),
            F.lit(f',\n  "{first_section}" : ['),
        ),
        F.lit(f'  ],\n  "{second_section}" : ['),
        F.lit("  ]\n}"),
    )
    envelope_df = report.heads.select(
        *by, F.posexplode(envelope).alias("section", "text")
    )
    fragments = [envelope_df.withColumn("section", 2 * F.col("section"))]
    for index, section in enumerate(LIST_SECTIONS):
        entry_json = F.to_json(
            F.struct(*_entry_schema(section).names), _PRETTY_JSON_OPTIONS
        )
        text = F.concat(
            F.lit(_ENTRY_LINE_PREFIX[1:]),
            F.replace(entry_json, F.lit("\n"), F.lit(_ENTRY_LINE_PREFIX)),
        )
        sort_exprs = F.lit(2 * index + 1), *list_order(section)
        fragments.append(
            report.lists[section]
            .select(*by, *sort_exprs, text)
            .toDF(*by, *_SORT_COLUMNS, "text")
        )
    return union_by_name(*fragments)


def _append_comma(is_last_in_section: Column) -> Column:
    needs_comma = (F.col("section") % 2 == 1) & ~is_last_in_section
    return F.concat("text", F.when(needs_comma, ",").otherwise("")).alias("text")
