"""Cluster locations by the sector distribution of their ads to find similar labour markets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionflow.operators.frames import top_k_with_rank, with_constant_columns
from regionflow.operators.skew import OrderedGroups, lookup
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize, materialize_and_measure

_MAX_STARTS = 20


def cluster_locations(
    postings: DataFrame, out_dir: str, clusters: int = 5, min_postings: int = 10
) -> DataFrame:
    """Return each location's ``cluster`` and ``distance`` to its centroid, and write ``centres``.

    A location's profile is the share of each sector among its postings. There are ``clusters``
    non-empty clusters, or one per distinct profile if there are fewer profiles. Profiles and stored
    centroids are sparse (non-zero shares only), so any number of sectors is supported.
    """
    valid_postings = postings.where("location <> '' AND category <> ''")
    counts = materialize(valid_postings.groupBy("location", "category").count())
    totals = counts.groupBy("location").agg(F.sum("count").alias("postings"))
    counts = lookup(
        counts, totals.where(F.col("postings") >= min_postings), ["location"], "inner"
    )
    sectors, n_sectors = materialize_and_measure(_index_sectors(counts), F.count("*"))

    sector_share = F.struct(
        "sector", (F.col("count") / F.col("postings")).alias("own_share")
    )
    profiles = materialize(
        lookup(counts, sectors, ["category"])
        .groupBy("location", "postings")
        .agg(F.sort_array(F.collect_list(sector_share)).alias("profile"))
    )
    assignments = materialize(_assign_clusters(profiles, clusters, n_sectors))
    coordinates = assignments.select(
        "location", "postings", "cluster", F.inline("profile")
    )
    share_sums = coordinates.groupBy("cluster", "sector").agg(
        F.sum("own_share").alias("sum")
    )
    centroids = materialize(
        lookup(share_sums, assignments.groupBy("cluster").count(), ["cluster"]).select(
            "cluster", "sector", (F.col("sum") / F.col("count")).alias("share")
        )
    )
    category_shares = centroids.join(sectors, "sector").select(
        "cluster", "category", "share"
    )
    write_table(category_shares, f"{out_dir}/centres")
    return _distances_to_centres(coordinates, centroids)


def _index_sectors(counts: DataFrame) -> DataFrame:
    """Assign each ``category`` a zero-based ``sector`` index."""
    categories = with_constant_columns(
        counts.select("category").distinct(), everything=0
    )
    ordered = OrderedGroups.of(categories, ["everything"], ["category"])
    indexed = ordered.with_running_total("place", F.lit(1)).rows
    return indexed.select("category", (F.col("place") - 1).alias("sector"))


def _distances_to_centres(coordinates: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each location's Euclidean distance to its centroid.

    Sectors missing from a location contribute the remainder of the centroid's squared norm.
    """
    # Decimal sums are exact, so the remainder is zero when no sectors are missing.
    sum_squares = F.sum(F.pow("share", 2).cast("decimal(26, 24)"))
    squared_norms = centroids.groupBy("cluster").agg(sum_squares.alias("all_squares"))
    locations = (
        lookup(coordinates, centroids, ["cluster", "sector"])
        .groupBy("location", "postings", "cluster")
        .agg(
            F.expr("sum(pow(own_share - share, 2))").alias("gaps"),
            sum_squares.alias("own_squares"),
        )
    )
    distance = F.expr("sqrt(gaps + (all_squares - own_squares))").alias("distance")
    with_norms = lookup(locations, squared_norms, ["cluster"])
    return with_norms.select("location", "postings", "cluster", distance)


def _assign_clusters(profiles: DataFrame, clusters: int, n_sectors: int) -> DataFrame:
    """Assign each ``profile`` a ``cluster`` by running k-means to convergence."""
    profile_counts, n_profiles = materialize_and_measure(
        profiles.groupBy("profile").count(), F.count("*")
    )
    if n_profiles <= clusters:
        ranked = top_k_with_rank(profile_counts, clusters, ["profile"], "place")
        return lookup(
            profiles, ranked.selectExpr("profile", "place - 1 AS cluster"), ["profile"]
        )

    features = _sparse_profile(n_sectors).alias("features")
    k_means = KMeans(
        k=clusters,
        weightCol="count",
        predictionCol="cluster",
        initSteps=5,
        tol=1e-5,
        maxIter=200,
    )
    # In rare cases a run ends with an empty cluster, so retry with a different seed.
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(profile_counts.select(features, "count"))
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(profiles.select("*", features)).drop("features")
    raise RuntimeError(f"the profiles are too alike to form {clusters} clusters")


def _sparse_profile(n_sectors: int) -> Column:
    """Convert ``profile`` to a sparse vector via JSON, since no built-in function creates one."""
    vector_struct = F.expr(
        f"struct(0 AS type, {n_sectors} AS size, profile.sector AS indices,"
        " profile.own_share AS values)"
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
