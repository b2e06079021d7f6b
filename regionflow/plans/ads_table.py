"""Persisted ad tables: current state, maintained by upserts, and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.operators.ads import (
    SIGHTING_ORDER,
    ad_keys,
    ad_sightings,
    ad_versions,
    has_url,
)
from regionflow.schemas import TABLES
from regionflow.sources.keyed_table import KeyedTable
from regionflow.sources.sighting_log import log_new_sightings
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize

CURRENT_FIELDS = ("state", "title", "company", "category", "salary_min", "salary_max")

# With more pending batches than this, partition by period first to avoid a full scan per batch.
_FEW_BATCHES = 4

_STORED_AD_SCHEMA = """
    url string,
    latest struct<
        fetched_at timestamp_ntz, sighting_id bigint, state string, title string, company string,
        category string, salary_min double, salary_max double>,
    first_seen timestamp_ntz,
    sightings bigint
"""


class AdsTable:
    """One row per ad from its latest sighting, regardless of batching or duplicate input.

    Replaying a row does not change an ad's first or latest sighting. It would inflate the sighting
    count, so that is computed from a deduplicated sighting log.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ads = KeyedTable(spark, f"{folder}/ads", _STORED_AD_SCHEMA, ["url"])

    @property
    def batches(self) -> list[str]:
        """The IDs of the completed batches."""
        return self._ads.batches

    def merge(self, batch_id: str, postings: DataFrame) -> None:
        """Upsert a batch of ads and quarantine rows without a URL."""
        if batch_id in self.batches:
            return
        write_table(
            postings.where(~has_url()), f"{self._folder}/without_url/batch={batch_id}"
        )

        sightings = ad_sightings(postings)
        new_sightings = log_new_sightings(
            sightings.select("sighting_id", "landed_at", "url"),
            f"{self._folder}/sightings",
            batch_id,
            self.batches,
        )
        updates = sightings.select(
            "url",
            F.struct(*SIGHTING_ORDER, *CURRENT_FIELDS).alias("latest"),
            F.col("fetched_at").alias("first_seen"),
        )
        counts = new_sightings.groupBy("url").agg(F.count("*").alias("sightings"))
        self._ads.merge(
            batch_id,
            updates.unionByName(counts, allowMissingColumns=True),
            _combine_ads,
        )

    def read(self) -> DataFrame:
        """Return the current state of each ad."""
        return self._ads.read().select(
            "url",
            *[f"latest.{name}" for name in CURRENT_FIELDS],
            "first_seen",
            F.col("latest.fetched_at").alias("last_seen"),
            "sightings",
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct sightings quarantined for having no URL."""
        reader = self._spark.read.schema(TABLES["job_postings"])
        return reader.parquet(
            f"{self._folder}/without_url", recursiveFileLookup=True
        ).distinct()


def upsert_ads(postings: DataFrame, out_dir: str, period: str = "month") -> DataFrame:
    """Upsert postings into an :class:`AdsTable`, one batch per ``day``, ``week`` or ``month``.

    A batch holds the rows that landed in its period, and its ID is the start date and row count.
    A restart therefore skips completed batches, while a period with new rows is merged again.
    """
    table = AdsTable(postings.sparkSession, out_dir)
    day = F.col("landed_at").cast("date")
    batched = postings.withColumn(
        "period", day if period == "day" else F.trunc(day, period)
    )
    # Safe to collect: there is only one row per calendar period.
    period_counts = batched.groupBy("period").count().collect()
    batch_ids = {start: f"{start}_{count}" for start, count in period_counts}
    pending = sorted(
        start for start, batch_id in batch_ids.items() if batch_id not in table.batches
    )

    if len(pending) > _FEW_BATCHES:
        batched = materialize(
            batched.where(F.col("period").isin(pending)), partition_by="period"
        )
    for start in pending:
        table.merge(
            batch_ids[start], batched.where(F.col("period") == start).drop("period")
        )
    return table.read()


def write_ad_history(postings: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the ``ad_history`` table with all ad versions and return it."""
    return write_table(ad_versions(postings), f"{out_dir}/ad_history")


def _combine_ads(ads: DataFrame) -> DataFrame:
    """Aggregate to one row per ad.

    The ``latest`` struct starts with the sighting sort keys, so ``max`` picks the latest sighting.
    """
    combined = ads.groupBy(*ad_keys()).agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
    )
    return combined.drop("url_hash")
