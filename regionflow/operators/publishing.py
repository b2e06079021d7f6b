"""Refresh dashboard pages from saved reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import array_sum
from regionflow.functions.clock import Time, refresh_labels
from regionflow.functions.json_values import json_text, json_whole, parse_object
from regionflow.functions.markup import (
    DEFAULT_LAYOUT,
    PageLayout,
    refresh_badge,
    render_data_block,
    upsert_action,
    upsert_block,
)
from regionflow.operators.frames import evaluate_once
from regionflow.operators.saved_reports import headline_numbers
from regionflow.operators.skew import salted_join

_SECTIONS = (
    "summary variant, migration_flows variant, job_openings_by_state array<variant>"
)


def with_hotspot_map(df: DataFrame, counts: Column) -> DataFrame:
    """Sum the (state, count) array ``counts`` by state into a ``hotspots`` map with sorted keys.

    A report's counts are already in one row, so they are aggregated there to avoid a shuffle.
    Sorting the array makes each state's entries contiguous.
    """

    def get_group_end(entry: Column, index: Column) -> Column:
        next_entry = F.get("counts", index + 1)
        return F.when(~entry["state"].eqNullSafe(next_entry["state"]), index + 1)

    def sum_state_counts(end: Column, index: Column) -> Column:
        positions = F.sequence(F.coalesce(F.get("ends", index - 1), F.lit(0)), end - 1)
        state_counts = F.transform(
            positions, lambda position: F.get("counts", position)["count"]
        )
        return F.struct(F.get("counts", end - 1)["state"], array_sum(state_counts))

    return (
        df.transform(evaluate_once, counts=F.sort_array(counts))
        .transform(
            evaluate_once, ends=F.array_compact(F.transform("counts", get_group_end))
        )
        .withColumn(
            "hotspots", F.map_from_entries(F.transform("ends", sum_state_counts))
        )
        .drop("counts", "ends")
    )


def json_payloads(reports: DataFrame) -> DataFrame:
    """Return the readable reports, with ``body`` replaced by the dashboard's JSON payloads.

    ``summary_json`` and ``flows_json`` hold the report's sections, preserving their order and any
    extra keys; ``hotspots_json`` totals its openings per state. ``routes``, ``hotspot_total``
    and the four summary metrics describe the payloads' contents.
    """
    passthrough_columns = [name for name in reports.columns if name != "body"]
    parsed = evaluate_once(reports, report=parse_object("body", _SECTIONS))
    counts = F.transform(
        F.coalesce("report.job_openings_by_state", F.array()), _parse_state_count
    )
    sections = with_hotspot_map(parsed.where("report IS NOT NULL"), counts).select(
        "*",
        F.json_tuple("body", "summary", "migration_flows").alias(
            "summary", "migration_flows"
        ),
    )
    flows = F.try_variant_get("report.migration_flows", "$", "array<struct<>>")
    return sections.select(
        *passthrough_columns,
        _section_json("summary", default="{}").alias("summary_json"),
        _section_json("migration_flows", default="[]").alias("flows_json"),
        F.to_json("hotspots").alias("hotspots_json"),
        F.zeroifnull(F.array_size(flows)).cast("bigint").alias("routes"),
        array_sum(F.map_values("hotspots")).alias("hotspot_total"),
        *headline_numbers("report.summary"),
    )


def render_blocks(
    reports: DataFrame, as_of: Time, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Render :func:`json_payloads` into a ``block``, adding its ``stamp`` and ``badge_date``."""
    payload_columns = ("summary_json", "flows_json", "hotspots_json")
    return (
        json_payloads(reports)
        .withColumns(refresh_labels(as_of))
        .withColumn("block", render_data_block(*payload_columns, "stamp", layout))
        .drop(*payload_columns)
    )


def refresh_pages(
    pages: DataFrame, blocks: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Upsert each site's data block into its pages and update their badge dates.

    ``blocks`` has at most one :func:`render_blocks` row per ``site_id``; its columns are added to
    the pages along with the ``action`` taken. A page with no block or no HTML is ``skipped``.
    """
    contents = F.struct(*blocks.drop("site_id").columns).alias("contents")
    joined = (
        salted_join(
            pages, blocks.select("site_id", contents), "site_id", "page_id", "left"
        )
        .withColumn("contents", F.when(F.isnotnull("html"), F.col("contents")))
        .select(*pages.columns, "contents.*")
    )
    html = F.col("html")
    has_block = F.isnotnull("block")
    action = F.when(has_block, upsert_action(html, layout)).otherwise("skipped")
    html_with_badge = F.when(
        has_block, refresh_badge(html, "badge_date", layout)
    ).otherwise(html)
    html_with_block = F.when(has_block, upsert_block(html, "block", layout)).otherwise(
        html
    )
    # Refresh badges first: the block never contains a badge and is often most of the page.
    return (
        joined.withColumns({"action": action, "html": html_with_badge})
        .withColumn("html", html_with_block)
        .drop("block")
    )


def _parse_state_count(entry: Column) -> Column:
    return F.struct(
        F.coalesce(json_text(entry, "$.state"), F.lit("")).alias("state"),
        F.coalesce(json_whole(entry, "$.count"), F.lit(0)).alias("count"),
    )


def _section_json(name: str, default: str) -> Column:
    """Return a report section as JSON text, or ``default`` if it is missing.

    ``json_tuple`` preserves key order, unlike a variant, but it unquotes strings, so those are
    serialized from the variant instead.
    """
    parsed = F.col(f"report.{name}")
    quoted = F.when(json_text(parsed).isNotNull(), F.to_json(parsed))
    return F.coalesce(quoted, F.col(name), F.lit(default))
