"""Undirected graphs as edge lists of ``node``, ``neighbour`` and ``weight``, one row per direction.

A *grouping* assigns each ``node`` to a ``group``.
"""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.operators.skew import lookup, repeated_lookup
from regionflow.operators.towns import DESTINATION, ORIGIN
from regionflow.workspace import (
    attach_backing_tables,
    materialize,
    materialize_and_measure,
    release,
)

_HOPS_PER_PASS = 5


def to_undirected(links: DataFrame) -> DataFrame:
    """Convert town links to an undirected graph weighted by migrants."""
    endpoints = F.stack(F.lit(2), ORIGIN, DESTINATION, DESTINATION, ORIGIN)
    return links.select(
        endpoints.alias("node", "neighbour"), F.col("migrants").alias("weight")
    )


def coarsen(edges: DataFrame, grouping: DataFrame) -> DataFrame:
    """Contract each group into a single node; edges within a group become a self-loop."""
    for endpoint in ("node", "neighbour"):
        edges = _relabel_nodes(edges, endpoint, grouping)
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def compose_groupings(groupings: Sequence[DataFrame]) -> DataFrame:
    """Return the grouping that results from applying ``groupings`` in order."""
    composed = groupings[-1].select("node", "group")
    for grouping in reversed(groupings[:-1]):
        composed = _relabel_nodes(grouping.select("node", "group"), "group", composed)
    return composed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the materialised ``edges`` with its connected component (``group``).

    Each iteration ranks the nodes in a new random order and merges every node into the
    lowest-ranked node within a few hops. This shrinks any graph, including long paths, by a
    constant factor on average, so the iteration count is logarithmic and each iteration is cheaper
    than the last.
    """
    groupings: list[DataFrame] = []
    rng = random.Random(0)
    remaining = True
    while remaining:
        groupings.append(
            materialize(_group_by_min_neighbour(edges, rng.getrandbits(63)))
        )
        cross_edges = coarsen(edges, groupings[-1]).where(
            F.col("node") != F.col("neighbour")
        )
        prev_edges, (edges, remaining) = edges, materialize_and_measure(
            cross_edges, F.count("*")
        )
        if len(groupings) > 1:
            release(prev_edges)
    return attach_backing_tables(compose_groupings(groupings), *groupings)


def label_groups(grouping: DataFrame, prefix: str) -> DataFrame:
    """Return each node as a ``town_id``, with its group's smallest town id and town count."""
    labels = grouping.groupBy("group").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_towns")
    )
    members = grouping.select(F.col("node").alias("town_id"), "group")
    return lookup(members, labels, ["group"]).drop("group")


def _group_by_min_neighbour(edges: DataFrame, mask: int) -> DataFrame:
    """Assign each node to the lowest-ranked node within a few hops, ranking by ``id XOR mask``."""
    with_ranks = repeated_lookup(edges, "neighbour")
    own_rank = F.col("node").bitwiseXOR(mask)
    min_rank = F.least(F.min("rank"), own_rank).alias("rank")

    messages = edges.withColumn("rank", F.col("neighbour").bitwiseXOR(mask))
    for _ in range(_HOPS_PER_PASS - 1):
        messages = with_ranks(
            messages.groupBy("node").agg(min_rank).toDF("neighbour", "rank")
        )
    ranks = messages.groupBy("node").agg(min_rank)
    return ranks.select("node", F.col("rank").bitwiseXOR(mask).alias("group"))


def _relabel_nodes(df: DataFrame, column: str, grouping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their groups, leaving unmatched nodes unchanged."""
    labels = grouping.select(F.col("node").alias(column), F.col("group").alias("label"))
    labelled = lookup(df, labels, [column])
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")
