"""Queries that train the models and score historical data."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.models import (
    emerging_routes,
    forecast,
    gravity,
    job_profiles,
    salaries,
    sectors,
)
from regionflow.operators.towns import town_links, town_openings
from regionflow.queries.defaults import FORECAST_FROM, TEST_ADS_FROM, TEST_ROUTES_FROM
from regionflow.sources.tables import Tables
from regionflow.workspace import new_temp_path


def gravity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare migrants per town link with a prediction from population, distance and job supply.

    The model is a log-log least-squares regression. An ``excess_ratio`` far from 1 suggests ties or
    barriers that size and distance do not explain.
    """
    tables = Tables(spark, data_dir)
    towns = tables["towns"]
    links = town_links(tables["migration_records"])
    openings = town_openings(towns, tables["job_postings"])
    return gravity.gravity_model(
        links, towns, openings, out_dir or new_temp_path(spark, "gravity")
    )


def sector_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a sector for every ad with a title, training on the titles of earlier ads.

    This lets the heat map include ads without a valid category. Later labelled ads form the holdout
    set on which the saved accuracy is measured.
    """
    postings = Tables(spark, data_dir)["job_postings"]
    out_dir = out_dir or new_temp_path(spark, "sectors")
    return sectors.classify_sectors(postings, TEST_ADS_FROM, out_dir)


def salary_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a salary for every ad, training on the title, sector and state of earlier ads.

    This imputes missing or invalid salaries. Later ads with a salary form the holdout set on which
    the saved error is measured.
    """
    postings = Tables(spark, data_dir)["job_postings"]
    return salaries.impute_salaries(
        postings, TEST_ADS_FROM, out_dir or new_temp_path(spark, "pay")
    )


def town_job_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group locations into five clusters by the sector distribution of their ads.

    Only locations with at least ten postings are included. ``distance`` from the centroid shows how
    representative a location is of its cluster.
    """
    postings = Tables(spark, data_dir)["job_postings"]
    return job_profiles.cluster_locations(
        postings, out_dir or new_temp_path(spark, "job-profiles")
    )


def openings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's daily openings one week ahead and compare them with actuals.

    Trains only on days before the forecast week. ``last_week`` is the naive baseline.
    """
    return forecast.forecast_openings(
        Tables(spark, data_dir)["job_postings"], FORECAST_FROM
    )


def emerging_route_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five most likely new work migration destinations for each town.

    Trains only on earlier deliveries. ``hit`` indicates whether the route appears in later
    deliveries.
    """
    tables = Tables(spark, data_dir)
    return emerging_routes.predict_new_routes(
        tables["migration_records"], tables["towns"], TEST_ROUTES_FROM
    )
