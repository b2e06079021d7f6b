"""Deduplicate and version the ads in the postings archive.

The archive has one row per *sighting*: each time a search returned an ad. An *ad* is identified by
a non-null, non-empty URL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.operators.frames import top_per_group
from regionflow.operators.skew import OrderedGroups

# Sort keys for an ad's sightings.
SIGHTING_ORDER = ("fetched_at", "sighting_id")

# Names of the columns returned by :func:`ad_keys`.
AD_KEYS = ("url_hash", "url")

# A change in any of these fields starts a new version of an ad.
VERSIONED_FIELDS = ("title", "category", "salary_min", "salary_max")


def has_url() -> Column:
    """Return whether a posting has a non-empty URL. The result is never null."""
    return F.isnotnull("url") & (F.col("url") != "")


def ad_sightings(postings: DataFrame) -> DataFrame:
    """Filter to postings with a URL that identifies an ad."""
    return postings.where(has_url())


def ad_keys() -> list[Column]:
    """Return the ad grouping keys for sort-based operations.

    URLs share a long prefix, which makes them slow to compare. A leading hash key resolves almost
    every comparison.
    """
    return [F.xxhash64("url").alias("url_hash"), F.col("url")]


def latest_sightings(postings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``url`` and ``columns`` from each ad's latest sighting."""
    return _first_sighting_per_ad(
        postings, columns, [F.desc(name) for name in SIGHTING_ORDER]
    )


def earliest_sightings(postings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``url`` and ``columns`` from each ad's earliest sighting."""
    return _first_sighting_per_ad(
        postings, columns, [F.asc(name) for name in SIGHTING_ORDER]
    )


def ad_versions(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad's title, category and salary.

    Consecutive sightings with the same values form one version, valid from its first sighting to
    the first sighting of the next version. The current version has a null ``valid_to``.
    """
    sightings = ad_sightings(postings).select(
        *ad_keys(), *SIGHTING_ORDER, *VERSIONED_FIELDS
    )
    content = F.struct(*VERSIONED_FIELDS)
    has_changed = ~content.eqNullSafe(F.col("content_before"))
    versioned = (
        OrderedGroups.of(sightings, AD_KEYS, SIGHTING_ORDER, drop_copies=True)
        .with_previous("content_before", content)
        .with_next("next_seen", "fetched_at")
        .with_running_total("version", has_changed.cast("int"))
    )
    has_successor = F.count("next_seen") == F.count("*")
    versions = versioned.rows.groupBy(*AD_KEYS, "version", *VERSIONED_FIELDS).agg(
        F.min("fetched_at").alias("valid_from"),
        F.when(has_successor, F.max("next_seen")).alias("valid_to"),
        F.count("*").alias("sightings"),
    )
    return versions.withColumn("version", F.col("version").cast("int")).drop("url_hash")


def _first_sighting_per_ad(
    postings: DataFrame, columns: Sequence[str], order_by: list[Column]
) -> DataFrame:
    required_cols = dict.fromkeys([*SIGHTING_ORDER, *columns])
    sightings = ad_sightings(postings).select(*ad_keys(), *required_cols)
    return top_per_group(sightings, 1, AD_KEYS, order_by).select("url", *columns)
