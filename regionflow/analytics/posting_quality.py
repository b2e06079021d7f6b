"""Completeness checks and count reconciliation for job postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.clock import local_day
from regionflow.operators.frames import with_constant_columns
from regionflow.operators.postings import POSTING_FIELDS
from regionflow.operators.skew import lookup


def openings_reconciliation(postings: DataFrame, routes: DataFrame) -> DataFrame:
    """Reconcile the dashboard's headline, flow and heatmap opening counts per state."""
    sightings = postings.groupBy("state", "sighting_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.expr("state IS NOT NULL AND title IS NOT NULL")).alias("titled"),
        F.count_if(F.expr("state IS NOT NULL AND category IS NOT NULL")).alias(
            "categorised"
        ),
    )
    states = sightings.groupBy("state").agg(
        F.sum("rows").alias("headline_openings"),
        F.sum("titled").alias("flow_openings"),
        F.sum("categorised").alias("heatmap_openings"),
        (F.sum("rows") - F.count("*")).alias("repeated_rows"),
    )
    endpoints = routes.selectExpr(
        "explode(array(origin, destination)) AS state", "true AS on_route"
    )
    return states.join(endpoints.distinct(), "state", "left").fillna(
        False, subset=["on_route"]
    )


def field_profile(postings: DataFrame) -> DataFrame:
    """Profile null counts, default counts and maximum length per day and field.

    Defaults are the values substituted for keys missing from the job board's response.
    """

    def profile_field(name: str, default: str | float) -> Column:
        max_length = (
            F.max(F.length(name))
            if isinstance(default, str)
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("postings"),
            F.count_if(F.isnull(name)).alias("nulls"),
            F.count_if(F.col(name) == default).alias("defaults"),
            max_length.alias("max_length"),
        )

    fields = F.array(
        *[profile_field(name, default) for name, (_, default) in POSTING_FIELDS.items()]
    )
    daily = postings.groupBy(local_day("fetched_at").alias("day")).agg(
        fields.alias("fields")
    )
    return daily.select("day", F.inline("fields"))


def match_locations(
    postings: DataFrame, towns: DataFrame, states: DataFrame
) -> DataFrame:
    """Match each distinct posting location against the gazetteer.

    Only ``exact`` matches count towards a town's openings. ``folded`` matches a town after trimming
    and lowercasing, ``state`` matches a state rather than a town, and ``none`` is unmatched. If
    several towns match, the smallest ``town_id`` is used.
    """
    by_location = postings.where("location IS NOT NULL").groupBy("location")
    location_counts = by_location.agg(F.count("*").alias("postings"))
    normalized = F.lower(F.trim("location")).alias("folded")
    exact_towns = towns.groupBy("location").agg(F.min("town_id").alias("exact_town"))
    normalized_towns = towns.groupBy(normalized).agg(
        F.min("town_id").alias("folded_town")
    )
    state_names = states.select(F.lower(F.trim("state")).alias("folded")).distinct()
    match_type = (
        F.when(F.isnotnull("exact_town"), "exact")
        .when(F.isnotnull("folded_town"), "folded")
        .when(F.col("is_state"), "state")
        .otherwise("none")
    )
    return (
        location_counts.select("*", normalized)
        .join(exact_towns, "location", "left")
        .transform(lookup, normalized_towns, ["folded"])
        .transform(
            lookup, with_constant_columns(state_names, is_state=True), ["folded"]
        )
        .withColumns(
            {"match": match_type, "town_id": F.coalesce("exact_town", "folded_town")}
        )
        .select("location", "postings", "match", "town_id")
    )
