"""Build the dashboard report: a summary, sorted flows and sorted category counts.

The report's three job opening counts differ by design. The summary counts every posting, the
flows count those with a title, and the category counts include those with a category.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import descending_sort_key, total
from regionflow.functions.clock import Time, iso_stamp
from regionflow.operators.frames import union_by_name
from regionflow.operators.skew import lookup
from regionflow.schemas import SUMMARY, require_columns
from regionflow.workspace import materialize

# Maps each list section to its sort columns: a measure, then two tie-breakers.
LIST_SECTIONS = {
    "migration_flows": ("migrants", "origin", "destination"),
    "job_openings_by_state": ("count", "state", "category"),
}


@dataclass(frozen=True)
class Report:
    """Reports as flat tables: header rows (``generated_at``, ``summary``) and list entries."""

    heads: DataFrame
    lists: Mapping[str, DataFrame]


@dataclass(frozen=True)
class Supply:
    """Postings pre-aggregated in one pass, keeping null keys so all three counts can be derived."""

    cells: DataFrame
    by: Sequence[str]

    @classmethod
    def of(cls, postings: DataFrame, by: Sequence[str] = ()) -> "Supply":
        """Count ``postings`` per state and category within each ``by`` group."""
        require_columns(postings, ("state", "category", "title"), "postings")
        counts = F.count("*").alias("count"), F.count("title").alias("titled")
        return cls(
            materialize(postings.groupBy(*by, "state", "category").agg(*counts)), by
        )

    def headline(self) -> DataFrame:
        """Return the total posting count, equivalent to :func:`total_openings`."""
        return self.cells.groupBy(*self.by).agg(
            total("count").alias("total_job_openings")
        )

    def by_state(self) -> DataFrame:
        """Return the flow table's ``job_openings``: the count of titled postings per state."""
        state_groups = self.cells.where("state IS NOT NULL").groupBy(*self.by, "state")
        return state_groups.agg(F.sum("titled").alias("job_openings"))

    def by_state_and_category(self) -> DataFrame:
        """Return the same counts as :func:`openings_by_state_category`."""
        return self.cells.where("state IS NOT NULL AND category IS NOT NULL").drop(
            "titled"
        )


def openings_by_state_category(
    postings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count postings per state and category, including those without a title."""
    valid_postings = postings.where("state IS NOT NULL AND category IS NOT NULL")
    return valid_postings.groupBy(*by, "state", "category").count()


def sort_category_counts(counts: DataFrame) -> DataFrame:
    """Sort by count descending, breaking ties by state, then category."""
    return counts.orderBy(*list_order("job_openings_by_state"))


def job_hotspots(category_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum categories into ``total_openings`` per state; a null state becomes an empty string."""
    state = F.coalesce("state", F.lit("")).alias("state")
    return category_counts.groupBy(*by, state).agg(
        total("count").alias("total_openings")
    )


def total_openings() -> Column:
    """Return an aggregate that counts all postings, including those with null fields."""
    return F.count("*").alias("total_job_openings")


def total_routes() -> Column:
    """Return an aggregate that counts the routes in a flow table."""
    return F.count("*").alias("total_migration_routes")


def total_migrants() -> Column:
    """Return an aggregate that sums the migrants in a flow table."""
    return total("migrants").alias("total_migrants")


def states_covered() -> Column:
    """Return an aggregate that counts distinct destinations; origin-only states are excluded."""
    return F.count_distinct("destination").alias("states_covered")


def summarize(
    flows: DataFrame, postings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the four summary metrics. Without ``by``, return one row even for empty input."""
    return _summary(postings.groupBy(*by).agg(total_openings()), flows, by)


def nest_records(entries: DataFrame, section: str, by: Sequence[str] = ()) -> DataFrame:
    """Collect each ``by`` group's entries into a sorted array column named ``section``.

    Intended for passing short lists as column values. It is not used to write report files.
    """
    record = F.struct(*[name for name in entries.columns if name not in by]).alias(
        "record"
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*list_order(section), record))
    )
    return entries.groupBy(*by).agg(sorted_entries["record"].alias(section))


def build_report(flows: DataFrame, supply: Supply, as_of: Time) -> Report:
    """Build the report for a whole archive. ``flows`` is read more than once."""
    return _assemble_report(
        _summary(supply.headline(), flows, ()), as_of, flows, supply
    )


def build_run_reports(runs: DataFrame, flows: DataFrame, supply: Supply) -> Report:
    """Build one report per run from its flows, using its start time as ``generated_at``."""
    by = ["run_id"]
    summaries = runs.join(_summary(supply.headline(), flows, by), by, "left")
    run_supply = Supply(lookup(supply.cells, runs.select(*by), by, "left_semi"), by)
    return _assemble_report(
        summaries.fillna(0, SUMMARY.names), "started_at", flows, run_supply
    )


def report_entries(report: Report) -> DataFrame:
    """Flatten a single report into one row per summary metric and list entry.

    List entries must already have a ``position``. Each output row has a ``label``, an optional
    ``detail`` and an ``amount``.
    """
    metrics = F.map_from_arrays(F.lit(SUMMARY.names), F.array("summary.*"))
    summary = report.heads.select(
        F.posexplode(metrics).alias("position", "label", "amount")
    )
    sections = [summary.withColumn("section", F.lit("summary"))]
    for section, columns in LIST_SECTIONS.items():
        entries = report.lists[section].select(F.lit(section), "position", *columns)
        sections.append(
            entries.toDF("section", "position", "amount", "label", "detail")
        )
    generated_at = report.heads.select("generated_at").scalar().alias("generated_at")
    return union_by_name(*sections).select(
        "section", "position", "label", "detail", "amount", generated_at
    )


def list_order(section: str) -> list[Column]:
    """Return the sort keys for a list section, to be applied in ascending order."""
    measure, *tie_breakers = LIST_SECTIONS[section]
    return [descending_sort_key(measure), *map(F.col, tie_breakers)]


def _summary(openings: DataFrame, flows: DataFrame, by: Sequence[str]) -> DataFrame:
    flow_metrics = flows.groupBy(*by).agg(
        total_routes(), total_migrants(), states_covered()
    )
    sums = [total(name).alias(name) for name in SUMMARY.names]
    return union_by_name(openings, flow_metrics).groupBy(*by).agg(*sums)


def _assemble_report(
    summaries: DataFrame, as_of: Time, flows: DataFrame, supply: Supply
) -> Report:
    header = iso_stamp(as_of).alias("generated_at"), F.struct(*SUMMARY.names).alias(
        "summary"
    )
    lists = {
        "migration_flows": flows,
        "job_openings_by_state": supply.by_state_and_category(),
    }
    return Report(summaries.select(*supply.by, *header), lists)
