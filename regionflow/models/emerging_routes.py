"""Predict the destinations that each town's workers will start moving to.

New routes lead either to nationally popular towns or to nearby ones. Each town therefore belongs to
two peer groups (the ``circle`` column): the whole country, and a neighbourhood of towns connected
by short known routes. A destination's score in a group is the fraction of the group that already
sends workers there, and its score for a town is the maximum over the town's two groups.

All members of a group share one ranking. A town's best new destinations lie among the top entries
of its two rankings, extended by one entry per known route. The result is therefore the exact top-k
over all candidates, at a cost that scales with known routes rather than with all town pairs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import descending_sort_key
from regionflow.functions.measures import distance_km, map_point
from regionflow.operators.flows import filter_reasons
from regionflow.operators.frames import repartition_by, union_by_name, top_per_group
from regionflow.operators.skew import OrderedGroups, lookup
from regionflow.operators.towns import (
    BETWEEN_TOWNS,
    DESTINATION,
    ORIGIN,
    linked_towns,
    join_town_attributes,
)
from regionflow.workspace import materialize

NEARBY_KM = 50

# Smooth each group's scores by adding this many pseudo-towns with no outgoing routes.
PRIOR_TOWNS = 3

_PAIR = [ORIGIN, DESTINATION]
_NEIGHBOURHOOD_HOPS = 2
_RANKS_PER_BLOCK = 10_000


def predict_new_routes(
    records: DataFrame, towns: DataFrame, test_from: date, k: int = 5
) -> DataFrame:
    """Predict each origin's top ``k`` new destinations from records before ``test_from``.

    ``hit`` is true if the route first appeared on or after that date.
    """
    moves = filter_reasons(records).where(f"persons > 0 AND {BETWEEN_TOWNS}")
    is_known = F.min("received_on") < F.lit(test_from)
    routes = materialize(moves.groupBy(*_PAIR).agg(is_known.alias("known")))
    suggestions = suggest_destinations(routes.where("known").select(*_PAIR), towns, k)
    return suggestions.join(routes.where("NOT known"), _PAIR, "left").selectExpr(
        ORIGIN, "place", DESTINATION, "known IS NOT NULL AS hit"
    )


def suggest_destinations(
    known_routes: DataFrame, towns: DataFrame, k: int = 5
) -> DataFrame:
    """Return each origin's top ``k`` new destinations, chosen from those in ``known_routes``."""
    degrees = materialize(
        linked_towns(known_routes.selectExpr("*", "1L AS migrants")).toDF(
            "town_id", "origins", "routes"
        )
    )
    geocoded = join_town_attributes(
        known_routes, towns.select("town_id", map_point().alias("point")), "inner"
    )
    short_routes = geocoded.where(
        distance_km("origin_point", "dest_point") < NEARBY_KM
    ).select(*_PAIR)
    short_routes = materialize(short_routes)
    members = materialize(
        degrees.join(_assign_neighbourhoods(degrees, short_routes), "town_id")
    )

    # Force a sort-merge join: size estimates ignore the rank explode, so broadcasting is unsafe.
    rankings = _rank_destinations(members, short_routes).hint("merge")
    candidates = (
        lookup(_candidate_ranks(members, k), rankings, ["circle", "rank"], "inner")
        .where(BETWEEN_TOWNS)
        .groupBy(*_PAIR)
        .agg(F.max("score").alias("score"))
        .join(known_routes, _PAIR, "left_anti")
    )
    return top_per_group(candidates, k, [ORIGIN], [F.desc("score"), DESTINATION])


def _assign_neighbourhoods(degrees: DataFrame, short_routes: DataFrame) -> DataFrame:
    """Set each town's ``circle`` to the town with the highest in-degree within a few short hops."""
    edges = union_by_name(
        short_routes.toDF("town_id", "via"),
        short_routes.toDF("via", "town_id"),
        degrees.selectExpr("town_id", "town_id AS via"),
    )
    labels = degrees.selectExpr(
        "town_id", "struct(origins, town_id AS circle) AS anchor"
    )
    for _ in range(_NEIGHBOURHOOD_HOPS):
        messages = lookup(
            edges, labels.withColumnRenamed("town_id", "via"), ["via"], "inner"
        )
        labels = messages.groupBy("town_id").agg(F.max("anchor").alias("anchor"))
    return labels.select("town_id", "anchor.circle")


def _candidate_ranks(members: DataFrame, k: int) -> DataFrame:
    """Generate enough ranks per origin and peer group to cover ``k`` new destinations.

    Ranks are exploded in repartitioned blocks to avoid skew, since one origin may already have
    routes to most destinations.
    """
    origins = members.where("routes > 0").select(
        F.col("town_id").alias(ORIGIN),
        (F.col("routes") + 1 + k).alias("last_rank"),
        F.explode(F.array("circle", F.lit(None))).alias("circle"),
    )
    block_starts = F.sequence(F.lit(1), "last_rank", F.lit(_RANKS_PER_BLOCK))
    blocks = repartition_by(
        origins.withColumn("start", F.explode(block_starts)), ORIGIN, "start"
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_BLOCK - 1, "last_rank")
    )
    return blocks.select(ORIGIN, "circle", F.explode(ranks).alias("rank"))


def _rank_destinations(members: DataFrame, short_routes: DataFrame) -> DataFrame:
    """Score and rank the destinations in each group; a null ``circle`` is the whole country."""
    destinations = members.where("origins > 0").withColumnRenamed(
        "town_id", DESTINATION
    )
    origins = members.select(F.col("town_id").alias(ORIGIN), "circle")
    # Membership of a neighbourhood counts as one vote, the same as one neighbour's route.
    votes = union_by_name(
        destinations.selectExpr(DESTINATION, "origins AS votes"),
        destinations.selectExpr(DESTINATION, "circle", "1L AS votes"),
        lookup(short_routes, origins, [ORIGIN], "inner").selectExpr(
            DESTINATION, "circle", "1L AS votes"
        ),
    )
    vote_counts = votes.groupBy("circle", DESTINATION).agg(
        F.sum("votes").alias("votes")
    )
    vote_counts = materialize(
        vote_counts.withColumn("order", descending_sort_key("votes"))
    )
    ranked = OrderedGroups.of(vote_counts, ["circle"], ["order", DESTINATION])
    sizes = (
        members.selectExpr("explode(array(circle, NULL)) AS circle")
        .groupBy("circle")
        .count()
    )
    return lookup(
        ranked.with_running_total("rank", F.lit(1)).rows, sizes, ["circle"]
    ).selectExpr(
        "circle", "rank", DESTINATION, f"votes / (count + {PRIOR_TOWNS}) AS score"
    )
