"""Job supply trends. Each posting is assigned to the local date on which it was fetched.

Rows are aggregated to one per group and day before any window function is applied, so the size of
a window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.clock import leading_date, local_day
from regionflow.operators.ads import SIGHTING_ORDER, ad_keys, ad_sightings
from regionflow.operators.frames import cross_join_axis
from regionflow.workspace import materialize


def openings_trend(postings: DataFrame) -> DataFrame:
    """Count openings per state and day, with a 7-day moving average and week-over-week change."""
    counts = materialize(
        postings.groupBy("state", local_day("fetched_at").alias("day")).agg(
            F.count("title").alias("openings")
        )
    )
    daily = _state_day_grid(counts).join(counts, ["state", "day"], "left").fillna(0)
    state_window = Window.partitionBy("state").orderBy(F.unix_date("day"))
    rolling_sum_7d = F.sum("openings").over(state_window.rangeBetween(-6, 0))
    openings_7d_ago = F.sum("openings").over(state_window.rangeBetween(-7, -7))
    return daily.withColumns(
        {
            "avg_7d": rolling_sum_7d / 7,
            "week_change": F.col("openings") - openings_7d_ago,
        }
    )


def ad_churn(postings: DataFrame) -> DataFrame:
    """Count retained, new and removed ads per state and day, versus the previous day with data."""
    ad_days = (
        ad_sightings(postings)
        .where("state IS NOT NULL")
        .groupBy(*ad_keys(), "state")
        .agg(F.sort_array(F.collect_set(local_day("fetched_at"))).alias("days"))
        .select("state", "days", F.posexplode("days").alias("position", "day"))
    )
    last_seen = F.get("days", F.col("position") - 1).alias("last_seen")
    last_seen_counts = materialize(ad_days.groupBy("state", "day", last_seen).count())
    state_window = Window.partitionBy("state").orderBy("day")
    snapshots = (
        _state_day_grid(last_seen_counts)
        .withColumn("previous_day", F.lag("day").over(state_window))
        .join(last_seen_counts, ["state", "day"], "left")
        .groupBy("state", "day")
        .agg(
            total("count").alias("active"),
            total("count", F.expr("last_seen = previous_day")).alias("kept"),
        )
    )
    previous_active = F.lag("active", default=0).over(state_window)
    return snapshots.withColumns(
        {
            "appeared": F.expr("active - kept"),
            "vanished": previous_active - F.col("kept"),
        }
    )


def ad_age_profile(postings: DataFrame) -> DataFrame:
    """Bucket each state's postings by their reported age in days at fetch time."""
    band_sql = """
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future'
             WHEN age <= 7 THEN 'fresh' WHEN age <= 30 THEN 'recent' ELSE 'stale' END
    """
    age = F.datediff(F.col("fetched_at").cast("date"), leading_date("created"))
    band_stats = (
        postings.withColumn("age", age)
        .groupBy("state", F.expr(band_sql).alias("band"))
        .agg(F.count("*").alias("postings"), F.avg("age").alias("mean_age"))
    )
    share = F.col("postings") / F.sum("postings").over(Window.partitionBy("state"))
    return band_stats.select(
        "state", "band", "postings", share.alias("share"), "mean_age"
    )


def ad_survival(postings: DataFrame, gone_after_days: int = 3) -> DataFrame:
    """Estimate the share of ads ``still_listed`` per sector after each number of ``days``.

    Longer listing durations indicate positions that are harder to fill. An ad has ``ended`` if it
    was last seen more than ``gone_after_days`` before the archive's latest day. Other ads are
    right-censored and count as ``at_risk`` only while observed (the Kaplan-Meier estimator). Each
    ad is assigned to its latest non-null sector, so a sector change does not end it.
    """
    day = local_day("fetched_at")
    sector_order_key = F.when(F.isnotnull("category"), F.struct(*SIGHTING_ORDER))
    latest_sector = F.max_by("category", sector_order_key).alias("category")
    ads = (
        ad_sightings(postings)
        .groupBy(*ad_keys())
        .agg(latest_sector, F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .where("category IS NOT NULL")
    )
    has_ended = (
        F.datediff(postings.agg(F.max(day)).scalar(), "last_day") > gone_after_days
    )
    durations = (
        ads.withColumns(
            {"days": F.datediff("last_day", "first_day") + 1, "has_ended": has_ended}
        )
        .groupBy("category", "days")
        .agg(F.count("*").alias("ads"), F.count_if("has_ended").alias("ended"))
    )
    sector_window = Window.partitionBy("category")
    at_risk = F.sum("ads").over(sector_window.orderBy(F.desc("days"))).alias("at_risk")
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return durations.select("category", "days", at_risk, "ended").withColumn(
        "still_listed",
        F.product(conditional_survival).over(sector_window.orderBy("days")),
    )


def _state_day_grid(counts: DataFrame) -> DataFrame:
    states = counts.select("state").where("state IS NOT NULL").distinct()
    return cross_join_axis(states, counts.select("day").distinct())
