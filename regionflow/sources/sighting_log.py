"""Deduplicate sightings across batches, regardless of how far apart the duplicates arrive.

Previously seen sightings are logged to files rather than kept in streaming state, which would grow
without bound. Duplicates share the same ``landed_at``, so the log is partitioned by landing date
and each batch lists and reads only the partitions for its own dates.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.filesystem import find_paths
from regionflow.operators.frames import shuffle_partitions
from regionflow.sources.tables import write_table


def log_new_sightings(
    sightings: DataFrame,
    log_dir: str,
    batch_id: str,
    committed_batches: Collection[str],
) -> DataFrame:
    """Log and return the distinct ``sightings`` not seen in any of ``committed_batches``.

    ``sightings`` must have ``sighting_id`` and ``landed_at``; the latter is replaced by the date
    column ``landed_on``. The result is valid until the next call. Retrying an uncommitted batch
    overwrites its log entries.
    """
    spark = sightings.sparkSession
    committed_ids = set(committed_batches)
    dated_sightings = sightings.withColumn(
        "landed_on", F.col("landed_at").cast("date")
    ).drop("landed_at")
    # Safe to collect: there is at most one row per calendar day.
    days = (
        dated_sightings.select("landed_on").distinct().collect()
        if committed_ids
        else []
    )
    folders = [
        folder
        for [day] in days
        for folder in find_paths(spark, f"{log_dir}/days/landed_on={day}/batch=*")
        if folder.rpartition("batch=")[2] in committed_ids
    ]
    new_sightings = dated_sightings.distinct()
    if folders:
        logged_ids = spark.read.schema("sighting_id bigint").parquet(*folders)
        new_sightings = new_sightings.join(logged_ids, "sighting_id", "left_anti")
    new_sightings = write_table(new_sightings, f"{log_dir}/current_batch")

    entries = new_sightings.select(
        "sighting_id", "landed_on", F.lit(batch_id).alias("batch")
    )
    partitioned = entries.repartitionByRange(
        shuffle_partitions(new_sightings), "landed_on", "sighting_id"
    )
    writer = partitioned.write.partitionBy("landed_on", "batch")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        f"{log_dir}/days", mode="overwrite"
    )
    return new_sightings
