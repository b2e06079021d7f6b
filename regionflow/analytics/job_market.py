"""Job supply analytics: sectors, employers and duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import null_if_empty, total
from regionflow.functions.measures import per_opening
from regionflow.operators.ads import ad_keys, ad_sightings
from regionflow.operators.flows import filter_reasons, routed_moves
from regionflow.operators.frames import top_per_group
from regionflow.operators.reports import openings_by_state_category
from regionflow.operators.skew import lookup
from regionflow.workspace import materialize, materialize_and_measure


def work_arrivals(records: DataFrame) -> DataFrame:
    """Sum work ``migrants`` per destination ``state`` from any known state, including itself."""
    by_state = routed_moves(filter_reasons(records)).groupBy(
        F.col("destination").alias("state")
    )
    return by_state.agg(total("persons").alias("migrants"))


def distinct_ad_pressure(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute migrants per listing and per distinct ad for each destination state.

    Sightings without a URL cannot be matched to others, so each counts as a distinct ad.
    """
    url = null_if_empty("url")
    ads = (
        postings.where("state IS NOT NULL AND title IS NOT NULL")
        .groupBy(
            "state",
            url.alias("ad"),
            F.when(url.isNull(), F.col("sighting_id")).alias("lone"),
        )
        .count()
    )
    supply = ads.groupBy("state").agg(
        F.sum("count").alias("openings"), F.count("*").alias("distinct_ads")
    )
    return (
        work_arrivals(records)
        .join(supply, "state", "left")
        .fillna(0, subset=["openings", "distinct_ads"])
        .withColumn("raw_pressure", per_opening("migrants", "openings"))
        .withColumn("ad_pressure", per_opening("migrants", "distinct_ads"))
    )


def sector_pressure(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Compute ``specialisation`` and migrants per opening for each state and sector.

    ``specialisation`` is the location quotient: the sector's local share over its national share.
    """
    counts, total_openings = materialize_and_measure(
        openings_by_state_category(postings).withColumnRenamed("count", "openings"),
        total("openings"),
    )
    sectors = counts.groupBy("category").agg(F.sum("openings").alias("in_sector"))
    states = counts.groupBy("state").agg(F.sum("openings").alias("in_state"))
    states = states.join(work_arrivals(records), "state", "left").fillna(
        0, subset=["migrants"]
    )
    local_share = F.col("openings") / F.col("in_state")
    national_share = F.try_divide("in_sector", F.lit(total_openings))
    return lookup(lookup(counts, sectors, ["category"]), states, ["state"]).select(
        "state",
        "category",
        "openings",
        (local_share / national_share).alias("specialisation"),
        "migrants",
        per_opening("migrants", "openings").alias("migrants_per_opening"),
    )


def top_employers(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` employers by ad count per state, with the state's Herfindahl index."""
    employers = (
        ad_sightings(postings)
        .withColumn("employer", F.lower(F.trim("company")))
        .where("state IS NOT NULL AND employer <> ''")
        .groupBy("state", "employer")
        .agg(F.count_distinct("url").alias("ads"))
    )
    state_totals = employers.groupBy("state").agg(
        F.sum("ads").alias("all_ads"), F.sum(F.pow("ads", 2)).alias("squares")
    )
    top_k = top_per_group(employers, k, ["state"], [F.desc("ads"), "employer"])
    return top_k.join(state_totals, "state").selectExpr(
        "state",
        "place",
        "employer",
        "ads",
        "ads / all_ads AS share",
        "squares / pow(all_ads, 2) AS concentration",
    )


def cross_state_ads(postings: DataFrame) -> DataFrame:
    """Compute the shared ad count and Jaccard similarity for state pairs with ads in common.

    Ads are pre-aggregated by their set of states. Pairs are generated only within those few
    distinct sets, so the pair count does not grow with the ad count and every generated pair
    appears in the result.
    """
    state_sets = materialize(
        ad_sightings(postings)
        .where("state IS NOT NULL")
        .groupBy(*ad_keys())
        .agg(F.sort_array(F.collect_set("state")).alias("states"))
        .groupBy("states")
        .agg(F.count("*").alias("ads"))
    )
    exploded = state_sets.select(
        "*", F.posexplode("states").alias("position", "state_a")
    )
    pairs = (
        exploded.withColumn(
            "state_b", F.expr("explode(slice(states, position + 2, size(states)))")
        )
        .groupBy("state_a", "state_b")
        .agg(F.sum("ads").alias("shared_ads"))
    )
    ad_counts = exploded.groupBy("state_a").agg(F.sum("ads"))
    for side in ("a", "b"):
        pairs = lookup(
            pairs, ad_counts.toDF(f"state_{side}", f"ads_{side}"), [f"state_{side}"]
        )
    return pairs.withColumn(
        "overlap", F.expr("shared_ads / (ads_a + ads_b - shared_ads)")
    )
