"""Input tables, each stored as a ``<name>.parquet`` file or folder under a common root."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from regionflow.filesystem import path_exists
from regionflow.operators.frames import with_constant_columns
from regionflow.schemas import TABLES
from regionflow.session import apply_required_settings

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

# Spark's minimum split size for a scan task, and the target input size for a task that parses
# compressed documents.
_MIN_SPLIT_BYTES = 4 * 2**20
_DOCUMENT_TASK_BYTES = 128 * 2**10


class Tables:
    """Reader for the tables in ``folder``, accessed by name, e.g. ``tables["towns"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def optional(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self[name] if path_exists(self.spark, self._path(name)) else None

    def documents(self, name: str) -> DataFrame:
        """Read a table of raw documents, repartitioning if the scan would leave most cores idle."""
        table = self[name]
        cores = self.spark.sparkContext.defaultParallelism
        # Spark already summed the file sizes during listing, so this makes no storage calls.
        size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        target_tasks = min(cores, size_bytes // _DOCUMENT_TASK_BYTES)
        scan_tasks = size_bytes // _MIN_SPLIT_BYTES + 1
        return (
            table.repartition(target_tasks) if target_tasks >= 2 * scan_tasks else table
        )

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the table as a file stream, using its declared schema."""
        reader = self.spark.readStream.schema(TABLES[name])
        # A streaming source cannot be a single file, but it can be a glob that matches one.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_record(spark: SparkSession, record: Mapping[str, Any], path: str) -> None:
    """Overwrite the Parquet table at ``path`` with a single row."""
    write_table(
        with_constant_columns(spark.range(1, numPartitions=1).drop("id"), **record),
        path,
    )
