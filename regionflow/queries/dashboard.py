"""Queries for the dashboard tabs."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.analytics import dashboard
from regionflow.operators import reports
from regionflow.operators.flows import work_routes
from regionflow.sources.tables import Tables


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four overview KPIs: openings, routes, migrants and destination states.

    Always returns exactly one row. Every posting counts as an opening, even with missing fields.
    """
    tables = Tables(spark, data_dir)
    return reports.summarize(
        work_routes(tables["migration_records"]), tables["job_postings"]
    )


def job_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return openings per state for the overview, summed across sectors.

    Postings without a category are excluded, as they are on the heat map.
    """
    return reports.job_hotspots(_sector_counts(spark, data_dir))


def openings_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting counts per state and sector in descending order.

    The report supplies this list to the heat map. Postings without a title are included.
    """
    return reports.sort_category_counts(_sector_counts(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest work routes, with the job supply at their destinations.

    Ties are broken by origin, then destination.
    """
    tables = Tables(spark, data_dir)
    largest_routes = dashboard.top_routes(work_routes(tables["migration_records"]))
    return dashboard.with_destination_pressure(largest_routes, tables["job_postings"])


def arc_map_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high- and medium-volume routes with origin and destination coordinates.

    An arc is ``drawable`` if it connects two different states that both have coordinates. Other
    arcs are retained so that totals still reconcile.
    """
    tables = Tables(spark, data_dir)
    return dashboard.map_arcs(
        work_routes(tables["migration_records"]), tables["search_states"]
    )


def chord_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work migration flows among the top twelve states.

    States are ranked by total inbound and outbound migrants. Intrastate moves are excluded.
    """
    return dashboard.chord_flows(
        work_routes(Tables(spark, data_dir)["migration_records"])
    )


def job_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's count and share of openings, per sector and overall.

    A null ``category`` represents all sectors. State shares sum to 1 within each category.
    """
    return dashboard.job_density(_sector_counts(spark, data_dir))


def job_heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings per grid cell and sector, at cell sizes of 25, 100 and 400 km.

    Postings are geocoded by exact match of location to town name. Postings that match no town on
    the map are excluded.
    """
    tables = Tables(spark, data_dir)
    return dashboard.heatmap_grid(tables["job_postings"], tables["towns"])


def _sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.openings_by_state_category(Tables(spark, data_dir)["job_postings"])
