"""Advertised pay analytics. A posting is *priced* if it has a valid salary range."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.measures import advertised_pay
from regionflow.operators.ads import latest_sightings
from regionflow.operators.skew import OrderedGroups, lookup
from regionflow.workspace import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
LOW_MIDDLE_HIGH = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def pay_quantiles(
    postings: DataFrame,
    group_by: Sequence[str] = ("state", "category"),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact, interpolated pay quantiles per group, using each ad's latest sighting.

    Spark's ``percentile`` holds an entire group in one buffer. To avoid that, ads are counted per
    distinct pay value and each quantile is located with a running count that splits skewed groups.
    """
    ads = latest_sightings(
        postings.withColumn("pay", advertised_pay()), [*group_by, "pay"]
    )
    pay_counts = materialize(ads.groupBy(*group_by, "pay").count())
    has_pay = F.isnotnull("pay")
    group_stats = pay_counts.groupBy(*group_by).agg(
        F.sum("count").alias("ads"),
        total("count", has_pay).alias("priced_ads"),
        F.try_divide(F.expr("sum(pay * count)"), total("count", has_pay)).alias(
            "mean_pay"
        ),
    )
    by_pay = OrderedGroups.of(pay_counts.where(has_pay), group_by, ["pay"])
    cumulative = by_pay.with_running_total("ads_so_far", "count")
    group_quantiles = (
        lookup(cumulative.rows, group_stats.select(*group_by, "priced_ads"), group_by)
        .groupBy(*group_by, "priced_ads")
        .agg(
            *[
                _interpolated_pay(quantile).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )
    return lookup(group_stats, group_quantiles.drop("priced_ads"), group_by)


def approximate_pay_quantiles(
    postings: DataFrame,
    quantiles: Mapping[str, float] = LOW_MIDDLE_HIGH,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate pay quantiles of priced postings per location using bounded-size sketches."""
    salaries = postings.select("location", advertised_pay().alias("pay")).dropna()
    estimates = F.percentile_approx(
        "pay", list(quantiles.values()), round(1 / rank_error)
    )
    return salaries.groupBy("location").agg(
        F.count("*").alias("priced_rows"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def route_wage_gap(routes: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare origin and destination pay per route, over sectors with pay data in both states.

    Both averages are weighted by the destination's sector mix, so ``pay_ratio`` reflects pay
    differences within sectors rather than differences in sector composition.
    """
    sector_pay = materialize(
        postings.select("state", "category", advertised_pay().alias("pay"))
        .dropna()
        .groupBy("state", "category")
        .agg(F.avg("pay").alias("pay"), F.count("*").alias("weight"))
    )
    dest_pay = sector_pay.toDF("destination", "category", "pay_there", "weight")
    origin_pay = sector_pay.drop("weight").toDF("origin", "category", "pay_at_home")
    joined = lookup(
        lookup(routes, dest_pay, ["destination"]), origin_pay, ["origin", "category"]
    )

    weight = F.when(F.isnotnull("pay_at_home"), F.col("weight"))
    gaps = joined.groupBy("origin", "destination", "migrants").agg(
        F.count(weight).alias("sectors"),
        (F.sum(weight * F.col("pay_at_home")) / F.sum(weight)).alias("origin_pay"),
        (F.sum(weight * F.col("pay_there")) / F.sum(weight)).alias("dest_pay"),
    )
    return gaps.withColumn("pay_ratio", F.expr("dest_pay / origin_pay"))


def _interpolated_pay(quantile: float) -> Column:
    """Return the linearly interpolated pay at ``quantile`` among a group's priced ads."""
    position = (F.col("priced_ads") - 1) * quantile
    lower, upper = (
        F.min(F.when(F.col("ads_so_far") > index, F.col("pay")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))
