"""Migration analytics by origin, destination, distance and reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import ratio_if_positive, total
from regionflow.functions.measures import (
    distance_km,
    is_work_reason,
    map_point,
    per_opening,
)
from regionflow.operators.flows import (
    TOWNS,
    filter_reasons,
    openings_by_state,
    route_totals,
    routed_moves,
)
from regionflow.operators.frames import top_per_group
from regionflow.operators.towns import (
    BETWEEN_TOWNS,
    DESTINATION,
    ORIGIN,
    join_town_attributes,
)
from regionflow.schemas import HEAD_COUNTS
from regionflow.workspace import materialize_and_measure

# The upper limits of the distance bands, in kilometres.
DISTANCE_LIMITS = (50, 250, 1000)

_BUCKETS_PER_HEAVY_ROUTE = 64


def state_balance(routes: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute inflow, outflow, internal and net migration per state, with its job openings."""
    endpoints = routes.selectExpr(
        "stack(2, origin, false, destination, true) AS (state, arriving)",
        "origin = destination AS stayed",
        "migrants",
    )
    balance = endpoints.groupBy("state").agg(
        total("migrants", F.expr("arriving AND NOT stayed")).alias("inflow"),
        total("migrants", F.expr("NOT arriving AND NOT stayed")).alias("outflow"),
        total("migrants", F.expr("arriving AND stayed")).alias("internal"),
    )
    return (
        balance.withColumn("net", F.expr("inflow - outflow"))
        .join(openings_by_state(postings), "state", "left")
        .fillna(0, subset=["job_openings"])
        .withColumn("inflow_per_opening", per_opening("inflow", "job_openings"))
    )


def top_origins(links: DataFrame, k: int = 3) -> DataFrame:
    """Return each town's top ``k`` origins by migrants, with their ``share`` of its inflow."""
    top_links = top_per_group(links, k, [DESTINATION], [F.desc("migrants"), ORIGIN])
    inflows = links.groupBy(DESTINATION).agg(F.sum("migrants").alias("inflow"))
    return top_links.join(inflows, DESTINATION).selectExpr(
        DESTINATION, "place", ORIGIN, "migrants", "migrants / inflow AS share"
    )


def corridor_balance(records: DataFrame) -> DataFrame:
    """Compute work migration in both directions per town pair; ``town_a`` has the smaller id."""
    forward = F.col(ORIGIN) < F.col(DESTINATION)
    corridors = (
        filter_reasons(records)
        .where(BETWEEN_TOWNS)
        .groupBy(
            F.least(ORIGIN, DESTINATION).alias("town_a"),
            F.greatest(ORIGIN, DESTINATION).alias("town_b"),
        )
        .agg(
            total("persons", forward).alias("a_to_b"),
            total("persons", ~forward).alias("b_to_a"),
        )
    )
    net = F.expr("a_to_b - b_to_a")
    gross = F.expr("a_to_b + b_to_a")
    imbalance = ratio_if_positive(F.abs(net), gross)
    return corridors.withColumns({"net": net, "one_sidedness": imbalance})


def reason_rollup(records: DataFrame) -> DataFrame:
    """Aggregate all migration by destination and reason, with subtotals and a grand total."""
    # Pre-aggregate so the cube does not replicate every record across its four grouping sets.
    details = records.groupBy(
        F.col("state_of_enumeration").alias("state"),
        F.lower("reason_for_migration").alias("reason"),
    ).agg(
        F.count("*").alias("records"),
        *[total(name).alias(name) for name in HEAD_COUNTS],
    )
    level = F.get(
        F.lit(["detail", "state", "reason", "total"]), F.grouping_id().cast("int")
    )
    totals = details.cube("state", "reason").agg(
        level.alias("level"),
        *[F.sum(name).alias(name) for name in ("records", *HEAD_COUNTS)],
    )
    female_share = ratio_if_positive("females", F.expr("males + females")).alias(
        "female_share"
    )
    return totals.select("level", *totals.drop("level").columns, female_share)


def distance_bands(records: DataFrame, towns: DataFrame) -> DataFrame:
    """Count records and persons by destination state, work or other reason, and distance band."""
    routes = records.groupBy(
        F.col("state_of_enumeration").alias("state"),
        F.coalesce(is_work_reason("reason_for_migration"), F.lit(False)).alias(
            "is_work"
        ),
        ORIGIN,
        DESTINATION,
    ).agg(F.count("*").alias("records"), total("persons").alias("persons"))
    geocoded = join_town_attributes(
        routes, towns.select("town_id", map_point().alias("point"))
    )

    km = F.col("km")
    band = F.when(km.isNull(), "unknown").when(
        F.col(ORIGIN) == F.col(DESTINATION), "same_town"
    )
    for limit in DISTANCE_LIMITS:
        band = band.when(km < limit, f"under_{limit}")
    return (
        geocoded.withColumn("km", distance_km("origin_point", "dest_point"))
        .groupBy("state", "is_work", band.otherwise("far").alias("band"))
        .agg(F.sum("records").alias("records"), F.sum("persons").alias("persons"))
    )


def heavy_routes(records: DataFrame, k: int = 1000) -> DataFrame:
    """Return exact counts for town routes with at least ``1/k`` of work migrants (heavy hitters).

    Two passes avoid shuffling the long tail of low-volume routes. The first sums migrants into a
    fixed number of hash buckets. A heavy hitter's bucket must also meet the threshold, and at most
    ``k`` buckets can, so the second pass aggregates only the routes in those buckets.
    """
    bucket = F.pmod(
        F.xxhash64(ORIGIN, DESTINATION), F.lit(k * _BUCKETS_PER_HEAVY_ROUTE)
    )
    moves = routed_moves(filter_reasons(records), TOWNS).where("persons > 0")
    moves = moves.withColumn("bucket", bucket)

    buckets, total_migrants = materialize_and_measure(
        moves.groupBy("bucket").agg(F.sum("persons").alias("migrants")),
        total("migrants"),
    )
    meets_threshold = F.col("migrants") >= (total_migrants + k - 1) // k
    return (
        moves.join(F.broadcast(buckets.where(meets_threshold)), "bucket", "left_semi")
        .transform(route_totals, level=TOWNS)
        .where(meets_threshold)
        .withColumn("total_migrants", F.lit(total_migrants).cast("bigint"))
    )
