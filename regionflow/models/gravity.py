"""A gravity model of town flows that identifies routes with more or less traffic than expected."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.measures import distance_km, map_point
from regionflow.operators.towns import DESTINATION, ORIGIN, join_town_attributes
from regionflow.sources.tables import write_record
from regionflow.workspace import materialize

# SQL expressions for the predictors of ln(migrants).
TERMS = {
    "log_origin_population": "ln(origin_population)",
    "log_dest_population": "ln(dest_population)",
    "log_distance": "ln(1 + km)",
    "log_dest_openings": "ln(1 + dest_job_openings)",
}


def gravity_model(
    links: DataFrame, towns: DataFrame, openings: DataFrame, out_dir: str
) -> DataFrame:
    """Fit the model, write its ``coefficients`` and return the expected migrants per link.

    Only links between towns with a positive population and known coordinates are included.
    """
    town_attributes = (
        towns.select("town_id", "population", map_point().alias("point"))
        .where("population > 0 AND point IS NOT NULL")
        .join(openings, "town_id", "left")
        .fillna(0, subset=["job_openings"])
    )
    features = join_town_attributes(links, town_attributes, "inner")
    features = materialize(
        features.withColumn("km", distance_km("origin_point", "dest_point"))
    )

    coefficients = fit_least_squares(features, "ln(migrants)", TERMS)
    write_record(links.sparkSession, coefficients, f"{out_dir}/coefficients")
    fitted = sum(F.expr(term) * coefficients[name] for name, term in TERMS.items())
    expected = F.exp(fitted + coefficients["intercept"])
    return features.select(
        ORIGIN,
        DESTINATION,
        "migrants",
        "km",
        expected.alias("expected_migrants"),
        (F.col("migrants") / expected).alias("excess_ratio"),
    )


def fit_least_squares(
    df: DataFrame, target: str, terms: dict[str, str]
) -> dict[str, float]:
    """Return the OLS ``intercept`` and term coefficients, using covariances computed in one pass.

    Centred moments keep the system well conditioned. If terms are constant or collinear, the
    minimum-norm solution is returned.
    """
    variables = [*terms.values(), target]
    covariances = [
        f"covar_pop({term}, {other})" for term in terms.values() for other in variables
    ]
    means = [f"avg({variable})" for variable in variables]
    moments = np.nan_to_num(
        np.array(df.selectExpr(*covariances, *means).first(), dtype=float)
    )
    cov_matrix, mean_row = np.split(moments.reshape(-1, len(variables)), [-1])
    slopes = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
    intercept = mean_row[0, -1] - mean_row[0, :-1] @ slopes
    return {
        "intercept": float(intercept),
        **dict(zip(terms, slopes.tolist(), strict=True)),
    }
