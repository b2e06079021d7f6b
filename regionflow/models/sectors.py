"""Predict sectors from job titles so that ads without a category can appear in the heat map."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.basics import descending_sort_key, total
from regionflow.models.titles import title_words, train_or_test
from regionflow.operators.ads import earliest_sightings
from regionflow.operators.frames import repartition_by
from regionflow.operators.skew import lookup
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize, materialize_and_measure

# Pseudo-count of ads used to smooth each word's sector distribution towards the class priors.
PRIOR_ADS = 10

# Minimum number of ads in one sector for a title to enter the exact-match lookup table.
REMEMBERED_ADS = 10

# Appended to every title so that each sector is scored even if all words are out of vocabulary.
_PRIOR_TOKEN = ""


@dataclass(frozen=True)
class SectorModel:
    """Naive Bayes over title words, overridden by an exact-match lookup for frequent titles.

    Both parts are DataFrames and scoring is a join, so the vocabulary can be of any size.
    """

    words: DataFrame
    titles: DataFrame

    @classmethod
    def fit(cls, ads: DataFrame, folder: str) -> "SectorModel":
        """Fit on the ``title`` and ``label`` columns and save the model to ``folder``."""
        counts, n_ads = materialize_and_measure(
            _with_normalized_title(ads).groupBy("text", "label").count(), total("count")
        )
        priors = counts.groupBy("label").agg((F.sum("count") / n_ads).alias("prior"))
        word_counts = (
            _explode_words(counts)
            .groupBy("word", "label")
            .agg(F.sum("count").alias("ads"))
        )
        prior = F.col("prior")
        is_prior_token = F.col("word") == _PRIOR_TOKEN
        word_weight = F.log1p(F.col("ads") / (PRIOR_ADS * prior))
        weight = (
            F.when(is_prior_token, F.ln(prior)).otherwise(word_weight).alias("weight")
        )
        words = lookup(word_counts, priors, ["label"]).select("word", "label", weight)

        top_label = F.min_by(
            "label", F.struct(descending_sort_key("count"), "label")
        ).alias("remembered")
        titles = (
            counts.where(F.col("count") >= REMEMBERED_ADS)
            .groupBy("text")
            .agg(top_label)
        )
        return cls(
            write_table(words, f"{folder}/words"),
            write_table(titles, f"{folder}/titles"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SectorModel":
        """Load a model saved by :meth:`fit`."""
        return cls(
            spark.read.parquet(f"{folder}/words"),
            spark.read.parquet(f"{folder}/titles"),
        )

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add the ``predicted`` sector of each ``title``. Each distinct title is scored once."""
        ads = _with_normalized_title(ads)
        distinct_titles = repartition_by(ads.select("text").distinct(), "text")
        predictions = (
            lookup(_explode_words(distinct_titles), self.words, ["word"], "inner")
            .groupBy("text", "label")
            .agg(F.round(F.sum("weight"), 9).alias("score"))
            .groupBy("text")
            .agg(F.expr("min_by(label, struct(-score, label))").alias("likeliest"))
            .join(self.titles, "text", "left")
            .selectExpr("text", "coalesce(remembered, likeliest) AS predicted")
        )
        return lookup(ads, predictions, ["text"]).drop("text")


def classify_sectors(
    postings: DataFrame, test_from: datetime, out_dir: str
) -> DataFrame:
    """Predict a sector for each ad with a title, and write the ``model`` and test ``accuracy``."""
    label = F.expr("CASE WHEN category NOT IN ('', 'Other') THEN category END")
    split = F.when(label.isNull(), "unlabelled").otherwise(train_or_test(test_from))
    ads = materialize(
        earliest_sightings(postings, ["title", "category", "fetched_at"])
        .where("title <> ''")
        .select("url", "title", split.alias("split"), label.alias("label"))
    )
    model = SectorModel.fit(ads.where("split = 'train'"), f"{out_dir}/model")
    scored = write_table(model.predict(ads).drop("title"), f"{out_dir}/predictions")
    accuracy = scored.where("split = 'test'").selectExpr(
        "count(*) AS test_ads", "avg(int(predicted = label)) AS accuracy"
    )
    write_table(accuracy, f"{out_dir}/accuracy")
    return scored


def _with_normalized_title(ads: DataFrame) -> DataFrame:
    return ads.withColumn("text", F.lower(F.trim("title")))


def _explode_words(titles: DataFrame) -> DataFrame:
    return titles.withColumn(
        "word", F.explode(F.array_append(title_words("text"), _PRIOR_TOKEN))
    )
