"""Shortest-path distance from each town to the largest job markets, in hops along links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.operators.skew import lookup
from regionflow.operators.towns import DESTINATION, ORIGIN
from regionflow.workspace import (
    attach_backing_tables,
    materialize,
    materialize_and_measure,
    release,
)

# Each hop materialises only its frontier; frontiers are compacted into one table at this interval.
_HOPS_PER_CHECKPOINT = 10


def steps_to_hubs(
    links: DataFrame, towns: DataFrame, openings: DataFrame, hub_count: int = 10
) -> DataFrame:
    """Return each town's ``hops`` to its nearest hub, breaking ties by smallest ``hub_id``.

    The hubs are the towns with the most ``openings``. A multi-source breadth-first search runs
    backwards from them, one hop per iteration, until the frontier is empty. Both columns are null
    if no hub is reachable.
    """
    links = materialize(links.select(ORIGIN, DESTINATION))
    hubs = openings.orderBy(F.desc("job_openings"), "town_id").limit(hub_count)
    sources = hubs.select(
        "town_id", F.lit(0).alias("hops"), F.col("town_id").alias("hub_id")
    )

    frontier, frontier_size = materialize_and_measure(sources, F.count("*"))
    visited, hops = frontier, 0
    while frontier_size:
        hops += 1
        targets = frontier.withColumnRenamed("town_id", DESTINATION)
        next_frontier = (
            lookup(links, targets, [DESTINATION], "inner")
            .groupBy(F.col(ORIGIN).alias("town_id"))
            .agg(F.lit(hops).alias("hops"), F.min("hub_id").alias("hub_id"))
            .join(visited, "town_id", "left_anti")
        )
        frontier, frontier_size = materialize_and_measure(next_frontier, F.count("*"))
        if hops % _HOPS_PER_CHECKPOINT == 0:
            prev_visited = visited
            visited = materialize(visited)
            release(prev_visited)
        visited = attach_backing_tables(
            visited.unionByName(frontier), visited, frontier
        )
    release(links)
    return towns.select("town_id").join(visited, "town_id", "left")
