"""Rank towns by weighted PageRank over the migration graph."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.operators.skew import lookup, repeated_lookup
from regionflow.operators.towns import DESTINATION, ORIGIN, linked_towns
from regionflow.workspace import materialize, materialize_and_measure, release

_STEPS_PER_CHECK = 10


def attraction_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each linked town's ``score``, within the relative ``tolerance``, and its ``inflow``.

    Iterates ``mass = 1 + damping * incoming_mass``. A dangling node (a town without outgoing links)
    distributes its score uniformly, like the constant term, so it only affects the scale and
    cancels out during normalisation.
    """
    links = materialize(links)
    towns, town_count = materialize_and_measure(linked_towns(links), F.count("*"))
    transitions = materialize(_transition_probabilities(links, towns))
    release(links)
    join_transitions = repeated_lookup(transitions, "sender")

    incoming_mass = F.sum(F.col("share") * F.col("mass"))
    own_mass = F.max(F.when(F.col("sender") == F.col("town_id"), F.col("mass")))
    update_exprs = [
        (1 + damping * incoming_mass).alias("mass"),
        own_mass.alias("previous"),
    ]
    receiver = F.col("town_id").alias("sender")

    masses = towns.select(receiver, F.lit(1 / (1 - damping)).alias("mass"))
    error = math.inf if town_count else 0.0
    while error > tolerance:
        prev_masses = masses
        for _ in range(_STEPS_PER_CHECK):
            masses = join_transitions(masses).groupBy(receiver).agg(*update_exprs)
        masses, error = materialize_and_measure(
            masses, _error_bound(town_count, damping)
        )
        release(prev_masses)
    release(transitions)

    score = F.col("mass") / masses.agg(F.sum("mass")).scalar()
    scores = masses.select(F.col("sender").alias("town_id"), score.alias("score"))
    return scores.join(towns.select("town_id", "inflow"), "town_id")


def _transition_probabilities(links: DataFrame, towns: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each ``sender`` to a ``town_id``."""
    outflows = towns.select(F.col("town_id").alias(ORIGIN), "outflow")
    share = F.col("migrants") / F.col("outflow")
    transitions = lookup(links, outflows, [ORIGIN]).select(ORIGIN, DESTINATION, share)
    # Zero-weight self-loops keep every town in the result and carry its previous mass forward.
    self_loops = towns.select("town_id", "town_id", F.lit(0.0))
    return transitions.union(self_loops).toDF("sender", "town_id", "share")


def _error_bound(town_count: int, damping: float) -> Column:
    """Return an upper bound on every score's relative error, from the last iteration's deltas.

    If all deltas are at most ``e``, the relative error is at most ``e``. If they are at most
    ``e * mass``, it is at most ``e`` times the mean length of the paths contributing to a town's
    mass, which is below ``path_length_bound``. Allowing both cases doubles the bound, and
    normalisation doubles it again.
    """
    path_length_bound = (math.log(town_count / (1 - damping)) + 2) / (1 - damping)
    delta = F.abs(F.col("mass") - F.col("previous"))
    return 4 * F.max(delta / (1 + F.col("mass") / path_length_bound))
