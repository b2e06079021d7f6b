"""Group towns into labour market areas and migration basins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import descending_sort_key
from regionflow.functions.measures import distance_km, map_point
from regionflow.network.graphs import connected_components, label_groups, to_undirected
from regionflow.operators.skew import lookup
from regionflow.operators.towns import (
    DESTINATION,
    ORIGIN,
    linked_towns,
    join_town_attributes,
)
from regionflow.workspace import materialize, materialize_and_measure, release


def labour_market_areas(
    links: DataFrame, towns: DataFrame, min_percent: int = 5, max_km: float = 50
) -> DataFrame:
    """Assign each linked town to an area: its connected component in the graph of strong links.

    A link is strong if it carries at least ``min_percent`` of its origin's outflow and is shorter
    than ``max_km``.
    """
    links = materialize(links)
    points = towns.select("town_id", map_point().alias("point"))
    nodes = materialize(linked_towns(links).join(points, "town_id", "left"))
    strong_links = join_town_attributes(links, nodes).where(
        (F.col("migrants") * 100 >= F.col("origin_outflow") * min_percent)
        & (distance_km("origin_point", "dest_point") < max_km)
    )
    edges = materialize(to_undirected(strong_links))
    components = connected_components(edges)
    members = materialize(
        nodes.select(F.col("town_id").alias("node"))
        .join(components, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    release(links, nodes, edges, components)
    return label_groups(members, "area")


def migration_basins(links: DataFrame) -> DataFrame:
    """Return each town's basin centre (the root of its tree) and its depth below that centre.

    A town's parent is the destination of its highest-weight link, provided that destination has a
    higher inflow than the town itself. A centre has no parent. Roots are found by pointer jumping,
    so the number of iterations is logarithmic in the depth.
    """
    links = materialize(links)
    initial_chains = _find_parents(links).withColumns(
        {
            "centre_id": F.coalesce("parent_id", "town_id"),
            "depth": F.isnotnull("parent_id").cast("int"),
            "arrived": F.isnull("parent_id"),
        }
    )
    pending_expr = F.count_if(~F.col("arrived"))
    chains, pending_count = materialize_and_measure(initial_chains, pending_expr)
    release(links)
    while pending_count:
        prev_chains = chains
        chains, pending_count = materialize_and_measure(
            _extend_chains(prev_chains), pending_expr
        )
        release(prev_chains)
    basin_sizes = chains.groupBy("centre_id").agg(F.count("*").alias("basin_towns"))
    return lookup(chains.drop("arrived"), basin_sizes, ["centre_id"])


def _find_parents(links: DataFrame) -> DataFrame:
    inflows = linked_towns(links).select("town_id", "inflow")
    top_dest = F.min_by(
        DESTINATION, F.struct(descending_sort_key("migrants"), DESTINATION)
    )
    candidates = links.groupBy(F.col(ORIGIN).alias("town_id")).agg(
        top_dest.alias("main")
    )
    candidates = lookup(candidates, inflows.toDF("main", "main_inflow"), ["main"])
    parent = F.when(F.col("main_inflow") > F.col("inflow"), F.col("main")).alias(
        "parent_id"
    )
    return inflows.join(candidates, "town_id", "left").select("town_id", parent)


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, pointing each town at its ancestor's ancestor."""
    ancestors = chains.select(
        F.col("town_id").alias("centre_id"),
        F.struct("centre_id", "depth", "arrived").alias("onward"),
    )
    return lookup(chains, ancestors, ["centre_id"]).select(
        "town_id",
        "parent_id",
        "onward.centre_id",
        (F.col("depth") + F.col("onward.depth")).alias("depth"),
        "onward.arrived",
    )
