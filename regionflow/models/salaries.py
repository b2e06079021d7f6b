"""Impute missing pay for ads from their title, sector and state."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.measures import advertised_pay
from regionflow.models.titles import title_words, train_or_test
from regionflow.operators.ads import earliest_sightings
from regionflow.operators.frames import union_by_name
from regionflow.operators.skew import lookup
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize, materialize_and_measure, release

# L2 penalty that shrinks each effect towards its initial value, equivalent to this many extra ads.
RIDGE_PENALTY = 1.0
FITTING_STEPS = 8
MOMENTUM = 0.6

# Pay that differs from its sector median by more than this factor is assumed monthly or a typo.
PLAUSIBLE_FACTOR = 5

# Clipping log pay to this magnitude keeps its exponential a finite, positive double.
_MAX_LOG_PAY = 700.0

_FEATURE_COLUMNS = ["title", "category", "state"]
_INTERCEPT_TERM = "ad:"


@dataclass(frozen=True)
class PayModel:
    """Ridge regression on log pay, with a multiplicative effect per title word, sector and state.

    ``effects`` is a DataFrame of ``term`` and ``effect``, so it scales to any number of terms.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, ads: DataFrame, folder: str) -> "PayModel | None":
        """Fit on ads with a ``pay`` and save the model to ``folder``; return None for empty input.

        Effects are initialised from each sector's mean log pay, so other terms fit the residuals.
        """
        # Aggregate ads with the same title, sector and state into one weighted example, which gives
        # the same fit from far fewer rows.
        grouped = _drop_salary_outliers(ads).groupBy(*_FEATURE_COLUMNS)
        means = grouped.agg(
            F.avg("log_pay").alias("log_pay"), F.count("*").alias("ads")
        )
        mean_log_pay = F.try_divide(
            F.sum(F.col("ads") * F.col("log_pay")), F.sum("ads")
        )
        examples, global_mean = materialize_and_measure(
            means.select(
                F.monotonically_increasing_id().alias("kind"),
                "log_pay",
                "ads",
                _feature_terms(),
            ),
            mean_log_pay,
        )
        if global_mean is None:
            return None
        exploded = examples.withColumn("term", F.explode("terms"))
        initial = mean_log_pay - F.when(F.col("term") == _INTERCEPT_TERM, 0).otherwise(
            global_mean
        )
        effects = materialize(
            exploded.where(
                (F.col("term") == _INTERCEPT_TERM) | F.col("term").startswith("sector:")
            )
            .groupBy("term")
            .agg(
                initial.alias("start"),
                initial.alias("effect"),
                F.lit(0.0).alias("step"),
            )
        )
        for _ in range(FITTING_STEPS):
            previous_effects = effects
            effects = materialize(_update_effects(effects, examples))
            release(previous_effects)
        model = cls(write_table(effects.select("term", "effect"), folder))
        release(effects, examples)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PayModel":
        """Load a model saved by :meth:`fit`."""
        return cls(spark.read.parquet(folder))

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add a finite, positive ``predicted_pay``; null or unseen feature values are ignored."""
        exploded = (
            ads.select(*_FEATURE_COLUMNS)
            .distinct()
            .withColumn("term", F.explode(_feature_terms()))
        )
        log_pay = F.greatest(
            F.least(F.sum("effect"), F.lit(_MAX_LOG_PAY)), F.lit(-_MAX_LOG_PAY)
        )
        grouped = lookup(exploded, self.effects, ["term"], "inner").groupBy(
            *_FEATURE_COLUMNS
        )
        return lookup(
            ads, grouped.agg(F.exp(log_pay).alias("predicted_pay")), _FEATURE_COLUMNS
        )


def impute_salaries(
    postings: DataFrame, test_from: datetime, out_dir: str
) -> DataFrame:
    """Predict the pay of every ad, and write the ``model`` and its test ``error``."""
    with_pay = postings.withColumn("pay", advertised_pay())
    split = F.when(F.isnull("pay"), "unpriced").otherwise(train_or_test(test_from))
    ads = earliest_sightings(
        with_pay, ["title", "category", "state", "pay", "fetched_at"]
    )
    ads = materialize(ads.withColumn("split", split))

    model = PayModel.fit(ads.where("split = 'train'"), f"{out_dir}/model")
    scored = (
        model.predict(ads)
        if model
        else ads.selectExpr("*", "double(NULL) AS predicted_pay")
    )
    scored = write_table(
        scored.select("url", "split", "pay", "predicted_pay"), f"{out_dir}/predictions"
    )
    error = scored.where("split = 'test'").selectExpr(
        "count(*) AS test_ads",
        "avg(abs(ln(predicted_pay) - ln(pay))) AS mean_log_error",
    )
    write_table(error, f"{out_dir}/error")
    return scored


def _update_effects(effects: DataFrame, examples: DataFrame) -> DataFrame:
    """Update each effect by its ads' mean residual, divided by term count to avoid overshooting."""
    exploded = examples.select("kind", F.explode("terms").alias("term"))
    # The examples compress so well that Spark would underestimate their size and broadcast them on
    # every iteration. It cannot broadcast the left side of a left join or a side of a merge join.
    fitted = lookup(exploded, effects, ["term"]).groupBy("kind").agg(F.sum("effect"))
    residuals = examples.join(
        fitted.toDF("kind", "fitted").hint("merge"), "kind"
    ).select(
        F.explode("terms").alias("term"),
        (F.col("ads") * (F.col("log_pay") - F.col("fitted"))).alias("error"),
        (F.col("ads") * F.size("terms")).alias("weight"),
    )
    sums = [
        total(name).alias(name)
        for name in ("error", "weight", "start", "effect", "step")
    ]
    neg_grad = F.col("error") - RIDGE_PENALTY * (F.col("effect") - F.col("start"))
    step = (1 + MOMENTUM) * neg_grad / (
        F.col("weight") + RIDGE_PENALTY
    ) + MOMENTUM * F.col("step")
    updates = (
        union_by_name(residuals, effects)
        .groupBy("term")
        .agg(*sums)
        .withColumn("step", step)
    )
    return updates.selectExpr("term", "start", "effect + step AS effect", "step")


def _drop_salary_outliers(ads: DataFrame) -> DataFrame:
    """Keep ads whose ``log_pay`` is near their sector's median; at least one per sector remains."""
    with_log_pay = ads.withColumn("log_pay", F.log("pay"))
    # Rounding to one decimal leaves few distinct values, so an exact median needs little memory.
    median = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY rint(log_pay * 10) / 10)"
    )
    medians = with_log_pay.groupBy("category").agg(median.alias("usual"))
    deviation = F.abs(F.col("log_pay") - F.col("usual"))
    return lookup(with_log_pay, medians, ["category"]).where(
        deviation <= math.log(PLAUSIBLE_FACTOR)
    )


def _feature_terms() -> Column:
    context_terms = F.expr(
        f"array('{_INTERCEPT_TERM}', 'sector:' || category, 'state:' || state)"
    )
    return F.concat(title_words("title"), F.array_compact(context_terms)).alias("terms")
