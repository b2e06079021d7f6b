"""Datasets for the dashboard tabs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import descending_sort_key
from regionflow.functions.measures import map_point, migration_pressure, volume_category
from regionflow.operators.flows import (
    fill_missing_openings,
    openings_by_state,
    with_destination_openings,
)
from regionflow.operators.frames import top_k_with_rank
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize


def top_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes or flows by migrants, ranked in ``place``; break ties by name."""
    return top_k_with_rank(
        routes, k, [descending_sort_key("migrants"), "origin", "destination"], "place"
    )


def with_destination_pressure(routes: DataFrame, postings: DataFrame) -> DataFrame:
    """Add destination job openings and migrants per opening to each route."""
    enriched = fill_missing_openings(
        with_destination_openings(routes, openings_by_state(postings))
    )
    pressure = migration_pressure("migrants", "dest_job_openings")
    return enriched.withColumn("migration_pressure", pressure)


def flows_by_volume(
    flows: DataFrame,
    bands: Sequence[str] | None = None,
    min_migrants: int | None = None,
) -> DataFrame:
    """Filter flows by volume ``bands`` and inclusive ``min_migrants``; both are optional."""
    if bands is not None:
        flows = flows.where(F.col("volume_category").isin(*bands))
    return (
        flows
        if min_migrants is None
        else flows.where(F.col("migrants") >= min_migrants)
    )


def map_arcs(
    routes: DataFrame, states: DataFrame, bands: Sequence[str] = ("high", "medium")
) -> DataFrame:
    """Return the routes in ``bands`` with endpoint coordinates.

    A route is ``drawable`` if it connects two different states that both have coordinates.
    """
    arcs = flows_by_volume(
        routes.withColumn("volume_category", volume_category("migrants")), bands
    )
    for endpoint, prefix in (("origin", "origin"), ("destination", "dest")):
        points = states.select("state", "map_x", "map_y").toDF(
            endpoint, f"{prefix}_x", f"{prefix}_y"
        )
        arcs = lookup(arcs, points, [endpoint])
    has_coordinates = F.expr("origin_x + origin_y + dest_x + dest_y").isNotNull()
    return arcs.withColumn(
        "drawable", has_coordinates & (F.col("origin") != F.col("destination"))
    )


def chord_flows(routes: DataFrame, n: int = 12) -> DataFrame:
    """Return routes between the top ``n`` states by inflow plus outflow, with endpoint ranks."""
    interstate = routes.where("origin <> destination").select(
        "origin", "destination", "migrants"
    )
    chords = materialize(interstate)
    traffic = (
        chords.select(
            F.explode(F.array("origin", "destination")).alias("state"), "migrants"
        )
        .groupBy("state")
        .agg(F.sum("migrants").alias("traffic"))
    )
    top_states = top_k_with_rank(
        traffic, n, [descending_sort_key("traffic"), "state"], "rank"
    )
    # Safe to broadcast: at most n rows.
    ranks = F.broadcast(top_states.select("state", "rank"))
    for endpoint, rank_column in (
        ("origin", "origin_rank"),
        ("destination", "dest_rank"),
    ):
        chords = lookup(chords, ranks.toDF(endpoint, rank_column), [endpoint], "inner")
    return chords


def job_density(
    category_counts: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Compute each state's ``openings`` and ``share`` per category and overall (null category).

    If ``categories`` is given, all rows, including the overall totals, cover only those categories.
    """
    if categories is not None:
        category_counts = category_counts.where(F.col("category").isin(*categories))
    state_openings = (
        category_counts.withColumn("category", F.expr("explode(array(category, NULL))"))
        .groupBy("state", "category")
        .agg(F.sum("count").alias("openings"))
    )
    totals = state_openings.groupBy("category").agg(
        F.sum("openings").alias("all_states")
    )
    return lookup(state_openings, totals, ["category"]).selectExpr(
        "state", "category", "openings", "openings / all_states AS share"
    )


def heatmap_grid(
    postings: DataFrame, towns: DataFrame, cell_sizes: Sequence[int] = (25, 100, 400)
) -> DataFrame:
    """Count openings and towns per grid cell and category, for each cell size in kilometres.

    Postings are joined to towns on location. If several geocoded towns share a location name, the
    one with the smallest id is used.
    """
    coordinates = (
        towns.withColumn("point", map_point())
        .where("location IS NOT NULL AND point IS NOT NULL")
        .groupBy("location")
        .agg(
            F.min_by("point.x", "town_id").alias("x"),
            F.min_by("point.y", "town_id").alias("y"),
        )
    )
    counts = (
        postings.where("category IS NOT NULL").groupBy("location", "category").count()
    )
    geocoded = lookup(counts, coordinates, ["location"], "inner")
    cells = geocoded.withColumn(
        "cell_km", F.explode(F.lit(list(cell_sizes)))
    ).selectExpr("*", "floor(x / cell_km) AS cell_x", "floor(y / cell_km) AS cell_y")
    # Each location maps to one town, so the row count per group equals the distinct town count.
    return cells.groupBy("cell_km", "cell_x", "cell_y", "category").agg(
        F.sum("count").alias("openings"), F.count("*").alias("towns")
    )
