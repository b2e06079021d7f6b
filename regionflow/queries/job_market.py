"""Job market queries covering sectors, employers, pay and trends."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.analytics import commuting, job_market, pay, trends
from regionflow.operators.flows import work_routes
from regionflow.plans.ad_sketches import estimate_totals, write_weekly_sketches
from regionflow.sources.tables import Tables
from regionflow.workspace import new_temp_path


def distinct_ad_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's migration pressure before and after deduplicating ads.

    The archive has one row per observation of an ad, which overstates supply and understates
    pressure.
    """
    tables = Tables(spark, data_dir)
    return job_market.distinct_ad_pressure(
        tables["migration_records"], tables["job_postings"]
    )


def commuting_job_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return openings less than 25 km from each town, adjusted for competing workers.

    Per-town pressure ignores commuting. ``job_access`` divides each town's openings by the inbound
    work migrants within commuting range, then sums these ratios over all reachable towns.
    """
    tables = Tables(spark, data_dir)
    postings = tables["job_postings"]
    records = tables["migration_records"]
    return commuting.job_access(tables["towns"], postings, records)


def sector_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return specialisation and inbound workers per opening for each state and sector.

    A ``specialisation`` above 1 means that the sector's share in the state exceeds its national
    share.
    """
    tables = Tables(spark, data_dir)
    return job_market.sector_pressure(
        tables["job_postings"], tables["migration_records"]
    )


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five employers by distinct ads, and its employer concentration.

    Employer names are trimmed and compared case-insensitively. ``concentration`` is the sum of
    squared shares across all employers in the state (Herfindahl-Hirschman index).
    """
    return job_market.top_employers(Tables(spark, data_dir)["job_postings"])


def cross_state_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the ads returned by searches for two different states.

    Shared ads count as supply in both states. ``overlap`` is the Jaccard index of the two ad sets.
    """
    return job_market.cross_state_ads(Tables(spark, data_dir)["job_postings"])


def approx_distinct_ads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct ads and employers per state and week, with subtotals and a grand total.

    One small sketch is stored per state and week. Totals, marked by a null state or week, are
    computed by merging sketches without rescanning the postings.
    """
    postings = Tables(spark, data_dir)["job_postings"]
    sketches = write_weekly_sketches(
        postings, out_dir or new_temp_path(spark, "sketches")
    )
    return estimate_totals(sketches)


def salary_by_state_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of advertised pay per state and sector over deduplicated ads.

    Uses each ad's latest observation. Pay is the midpoint of the salary range, provided the range
    is positive and not inverted.
    """
    return pay.pay_quantiles(Tables(spark, data_dir)["job_postings"])


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of advertised pay for each location.

    Each estimate is an observed value with a rank error well below 1%.
    """
    return pay.approximate_pay_quantiles(Tables(spark, data_dir)["job_postings"])


def route_wage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised pay by sector between the origin and destination of each work route.

    A ``pay_ratio`` above 1 means that the destination's jobs pay more than the same sector mix
    would at the origin.
    """
    tables = Tables(spark, data_dir)
    return pay.route_wage_gap(
        work_routes(tables["migration_records"]), tables["job_postings"]
    )


def openings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily openings per state, with a seven-day moving average and week-over-week change.

    Every state has a row for each day with postings in any state. Missing counts are filled
    with 0.
    """
    return trends.openings_trend(Tables(spark, data_dir)["job_postings"])


def ad_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and removed ads per state and day.

    Each day is compared with the most recent earlier day on which any state was fetched. An ad that
    reappears after a gap counts as new.
    """
    return trends.ad_churn(Tables(spark, data_dir)["job_postings"])


def ad_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution of each state's job supply.

    Age is measured from the date prefix of ``created`` to the fetch date. Ads up to 7 days old are
    ``fresh``, and those 8 to 30 days old are ``recent``.
    """
    return trends.ad_age_profile(Tables(spark, data_dir)["job_postings"])


def ad_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ad survival curves per sector, treating ads that are still open as right-censored.

    ``still_listed`` is the estimated share of ads that last longer than ``days``. A slow decline
    indicates that the sector's vacancies are hard to fill.
    """
    return trends.ad_survival(Tables(spark, data_dir)["job_postings"])
