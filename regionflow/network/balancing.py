"""Balance town flows against job openings using iterative proportional fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.operators.skew import lookup, repeated_lookup
from regionflow.operators.towns import DESTINATION, ORIGIN
from regionflow.workspace import materialize, release

_PASSES_PER_CHECKPOINT = 5


def balance_flows(links: DataFrame, openings: DataFrame, passes: int = 10) -> DataFrame:
    """Compute ``balanced_migrants`` per link, scaling destinations then origins ``passes`` times.

    A destination's target is proportional to its openings plus 1, and every origin's outflow is
    preserved. Scaling the origins cancels any common factor, so the targets need no normalisation.
    A link's value is always its weight times an origin factor and a destination factor. Only those
    factors are updated, so the links are never rewritten.
    """
    if passes < 1:
        raise ValueError("balancing takes at least one pass")
    links = materialize(links)
    marginals = materialize(_with_marginals(links, openings))
    release(links)
    with_dest_factor = repeated_lookup(marginals, DESTINATION)
    with_origin_factor = repeated_lookup(marginals, ORIGIN)

    scaled_at_origin = marginals.withColumn("factor", F.lit(1.0))
    checkpoints: list[DataFrame] = []
    for iteration in range(1, passes + 1):
        dest_factors = _scaling_factors(scaled_at_origin, DESTINATION, "target")
        if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes:
            dest_factors = materialize(dest_factors)
            release(*checkpoints)
            checkpoints = [dest_factors]
        scaled_at_dest = with_dest_factor(dest_factors)
        origin_factors = _scaling_factors(scaled_at_dest, ORIGIN, "outflow")
        scaled_at_origin = with_origin_factor(origin_factors)

    balanced = F.col("migrants") * F.col("factor") * F.col("origin_factor")
    return lookup(
        scaled_at_dest, origin_factors.toDF(ORIGIN, "origin_factor"), [ORIGIN]
    ).select(ORIGIN, DESTINATION, "migrants", balanced.alias("balanced_migrants"))


def _with_marginals(links: DataFrame, openings: DataFrame) -> DataFrame:
    """Add the marginals to fit: the origin's ``outflow`` and the destination's ``target``."""
    outflows = links.groupBy(ORIGIN).agg(F.sum("migrants").alias("outflow"))
    dest_openings = openings.withColumnRenamed("town_id", DESTINATION)
    return (
        links.transform(lookup, outflows, [ORIGIN])
        .transform(lookup, dest_openings, [DESTINATION])
        .withColumn("target", F.zeroifnull("job_openings") + 1)
        .drop("job_openings")
    )


def _scaling_factors(
    scaled_links: DataFrame, key_col: str, target_col: str
) -> DataFrame:
    """Return the ``factor`` per ``key_col`` that makes its links sum to ``target_col``.

    ``scaled_links`` must already carry the ``factor`` of the opposite endpoint.
    """
    current_total = F.sum(F.col("migrants") * F.col("factor"))
    return scaled_links.groupBy(key_col).agg(
        (F.max(target_col) / current_total).alias("factor")
    )
