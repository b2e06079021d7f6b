"""Town-level job supply and the work migration network between towns.

Unlike states, towns grow in number with the data, so nothing here assumes low cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.operators.flows import TOWNS, score_routes, work_routes
from regionflow.operators.skew import lookup

ORIGIN = TOWNS.origin
DESTINATION = TOWNS.destination
BETWEEN_TOWNS = f"{ORIGIN} <> {DESTINATION}"


def town_openings(towns: DataFrame, postings: DataFrame) -> DataFrame:
    """Count ``job_openings`` per town, omitting towns with none.

    Towns that share a location name each get that location's full count.
    """
    valid_postings = postings.where("title IS NOT NULL AND location IS NOT NULL")
    location_counts = valid_postings.groupBy("location").agg(
        F.count("*").alias("job_openings")
    )
    town_locations = towns.where("location IS NOT NULL").select("town_id", "location")
    return lookup(town_locations, location_counts, ["location"], "inner").drop(
        "location"
    )


def town_flows(records: DataFrame, towns: DataFrame, postings: DataFrame) -> DataFrame:
    """Build the flow table of work migration between towns."""
    return score_routes(
        work_routes(records, TOWNS), town_openings(towns, postings), level=TOWNS
    )


def town_links(records: DataFrame) -> DataFrame:
    """Return the graph's edges (*links*): work routes between distinct towns with migrants > 0."""
    return work_routes(records, TOWNS).where(f"{BETWEEN_TOWNS} AND migrants > 0")


def linked_towns(links: DataFrame) -> DataFrame:
    """Return the total ``inflow`` and ``outflow`` of every town that appears in a link."""
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(
        F.lit(2), ORIGIN, zero, "migrants", DESTINATION, "migrants", zero
    )
    flows = links.select(endpoints.alias("town_id", "inflow", "outflow"))
    return flows.groupBy("town_id").agg(
        *[F.sum(name).alias(name) for name in ("inflow", "outflow")]
    )


def join_town_attributes(
    routes: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes`` by ``town_id``, adding each column ``c`` as ``origin_c`` and ``dest_c``."""
    for prefix in ("origin", "dest"):
        prefixed = attributes.toDF(*[f"{prefix}_{name}" for name in attributes.columns])
        routes = lookup(routes, prefixed, [f"{prefix}_town_id"], how)
    return routes
