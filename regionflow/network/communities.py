"""Detect communities of towns with far more internal than external migration.

This is a parallel variant of the Louvain method. It maximises modularity: the share of migrants who
stay within their community, minus the share expected if the same moves were paired at random. Each
node moves to the neighbouring community with the highest gain, the communities become the nodes of
a coarser graph, and the process repeats until the gain falls below a threshold.

Nodes are updated synchronously, so two neighbours could oscillate indefinitely. Each sweep
therefore allows only a subset of moves: either those into a larger community, or a fixed-rate
sample.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.network.graphs import (
    coarsen,
    compose_groupings,
    label_groups,
    to_undirected,
)
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize, materialize_and_measure, release

_MOVING_PERCENT = 70


def migration_communities(
    links: DataFrame, min_gain: float = 0.01, final_sweeps: int = 2
) -> DataFrame:
    """Return each linked town's ``community_id`` (smallest member id) and ``community_towns``.

    Coarsening stops when a level's first sweep has an estimated modularity gain below ``min_gain``.
    The ``final_sweeps`` then refine the result by letting individual towns leave the group they
    were merged into.
    """
    town_edges, total_weight = materialize_and_measure(
        to_undirected(links), total("weight")
    )
    sweep = _LocalMoveSweep(total_weight)
    edges, levels = town_edges, []
    while True:
        degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
        singletons = degrees.withColumns(
            {"group": F.col("node"), "volume": F.col("degree")}
        )
        merged, gain = sweep(edges, singletons, _is_move_to_larger_group())
        nodes, _ = sweep(
            edges, _with_volume(merged), _is_sampled_to_move(seed=len(levels))
        )
        release(merged)
        levels.append(nodes)
        if gain < min_gain:
            break
        prev_edges = edges
        edges = materialize(coarsen(edges, nodes))
        if prev_edges is not town_edges:
            release(prev_edges)

    towns = materialize(
        levels[0].select("node", "degree").join(compose_groupings(levels), "node")
    )
    for seed in range(len(levels), len(levels) + final_sweeps):
        prev_towns = towns
        towns, _ = sweep(
            town_edges, _with_volume(prev_towns), _is_sampled_to_move(seed)
        )
        release(prev_towns)
    release(town_edges, edges, *levels)
    return label_groups(towns, "community")


class _LocalMoveSweep:
    """Louvain local-move step for graphs whose edge weights sum to ``total_weight``.

    Moves nodes to their highest-scoring neighbouring group. A group's score is the weight of the
    node's edges into it (``pull``), minus the weight expected at random given its ``volume``.
    """

    def __init__(self, total_weight: int) -> None:
        group = F.col("group")
        degree = F.col("degree")
        volume = F.col("volume")
        degree_share = degree / total_weight
        is_current_group = F.col("other") == group
        candidate = F.struct(
            (F.col("pull") - F.col("other_volume") * degree_share).alias("worth"),
            F.col("other").alias("group"),
            F.col("other_volume").alias("volume"),
        )
        best = F.max(F.when(~is_current_group, candidate))
        current_score = (
            total("pull", is_current_group) - (volume - degree) * degree_share
        )
        gain = 2 * (best["worth"] - current_score) / total_weight

        self._pull = total("weight", F.col("node") != F.col("neighbour")).alias("pull")
        self._choice = [best.alias("best"), gain.alias("gain")]

    def __call__(
        self, edges: DataFrame, nodes: DataFrame, can_move: Column
    ) -> tuple[DataFrame, float]:
        """Apply positive-gain moves where ``can_move``; return the nodes and estimated gain."""
        labels = nodes.select("node", "group", "volume").toDF(
            "neighbour", "other", "other_volume"
        )
        best_moves = (
            lookup(edges, labels, ["neighbour"])
            .groupBy("node", "other", "other_volume")
            .agg(self._pull)
            .transform(lookup, nodes, ["node"])
            .groupBy("node", "degree", "group", "volume")
            .agg(*self._choice)
        )
        is_moved = (F.col("gain") > 0) & can_move
        group = F.when(is_moved, F.col("best.group")).otherwise(F.col("group"))
        updated = best_moves.withColumns(
            {"group": group, "gain": F.when(is_moved, F.col("gain"))}
        )
        return materialize_and_measure(updated.drop("best", "volume"), total("gain"))


def _with_volume(nodes: DataFrame) -> DataFrame:
    """Add the ``volume`` of each node's group: the sum of its members' degrees."""
    volumes = nodes.groupBy("group").agg(F.sum("degree").alias("volume"))
    return lookup(nodes.select("node", "degree", "group"), volumes, ["group"])


def _is_move_to_larger_group() -> Column:
    return F.struct("best.volume", "best.group") > F.struct("volume", "group")


def _is_sampled_to_move(seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(100)) < _MOVING_PERCENT
