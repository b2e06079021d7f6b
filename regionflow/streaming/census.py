"""Streaming ingestion of census files from a landing folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.operators.census import census_lines, census_verdicts
from regionflow.operators.frames import union_by_name
from regionflow.operators.skew import lookup
from regionflow.schemas import MOVES
from regionflow.sources.keyed_table import KeyedTable, id_ranges
from regionflow.sources.numbered_files import (
    empty_numbered_files,
    stream_numbered_files,
)
from regionflow.streaming.live_table import LiveTable
from regionflow.workspace import materialize, release

_SUFFIX = ".csv"
_FILE_PARTITIONING = id_ranges("file_id")


class CensusIngestion(LiveTable):
    """Ingest ``<file_id>.csv`` files, storing every verdict and the work moves of valid files.

    Files must arrive in ``landing_dir`` atomically, via rename. Each file is fully validated before
    any of its records are stored, and file ids that have already been ingested are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_dir: str) -> None:
        super().__init__(spark, folder)
        self._inbox = landing_dir

    @cached_property
    def _moves(self) -> KeyedTable:
        schema = f"file_id bigint, record bigint, {MOVES.toDDL()}"
        return self._open(
            "moves", schema, ["file_id", "record"], cluster_by=_FILE_PARTITIONING
        )

    @cached_property
    def _quarantine(self) -> KeyedTable:
        schema = "file_id bigint, verdict string, content string"
        return self._open(
            "refused_files", schema, ["file_id"], cluster_by=_FILE_PARTITIONING
        )

    @cached_property
    def _files(self) -> KeyedTable:
        schema = "file_id bigint, verdict string, moves bigint, routes bigint, migrants bigint"
        return self._open("files", schema, ["file_id"], cluster_by=_FILE_PARTITIONING)

    def changes(self) -> DataFrame:
        files = stream_numbered_files(self.spark, self._inbox, _SUFFIX, "file_id")
        return files.withColumnRenamed("text", "content")

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        if batch_id in self._files.batches:
            return
        empty_files = empty_numbered_files(self.spark, self._inbox, _SUFFIX, "file_id")
        content = F.max("content").alias("content")
        incoming_files = self._stage(
            union_by_name(changes, empty_files).groupBy("file_id").agg(content)
        )
        ingested_files = self._files.read(matching=incoming_files.select("file_id"))
        new_files = incoming_files.join(ingested_files, "file_id", "left_anti")
        lines = materialize(
            census_lines(new_files).withColumn(
                "record", F.monotonically_increasing_id()
            )
        )
        verdicts = materialize(census_verdicts(lines).select("file_id", "verdict"))

        is_valid = F.col("verdict") == "ok"
        moves = lookup(
            lines.where("is_work"), verdicts.where(is_valid), ["file_id"], "left_semi"
        )
        self._moves.upsert(batch_id, moves.select("file_id", "record", *MOVES.names))
        self._quarantine.upsert(
            batch_id, verdicts.where(~is_valid).join(new_files, "file_id")
        )
        # Commit the files table last, so an interrupted batch is replayed with the same files.
        self._files.upsert(batch_id, _with_counts(verdicts, moves))
        release(lines, verdicts)

    def read(self) -> DataFrame:
        return self._files.read()

    def moves(self) -> DataFrame:
        """Return the stored work moves with their ``file_id``."""
        return self._moves.read().drop("record")

    def quarantined(self) -> DataFrame:
        """Return the rejected files with their verdict and content."""
        return self._quarantine.read()


def _with_counts(verdicts: DataFrame, moves: DataFrame) -> DataFrame:
    """Add each valid file's counts of ``moves``, ``routes`` and ``migrants`` on those routes."""
    route_cols = ["state_of_last_residence", "state_of_enumeration"]
    route_totals = moves.groupBy("file_id", *route_cols).agg(
        F.count("*").alias("moves"), F.sum("persons").alias("persons")
    )
    is_route = F.isnotnull(route_cols[0]) & F.isnotnull(route_cols[1])
    counts = route_totals.groupBy("file_id").agg(
        F.sum("moves").alias("moves"),
        F.count_if(is_route).alias("routes"),
        total("persons", is_route).alias("migrants"),
    )
    return verdicts.join(counts, "file_id", "left").withColumns(
        {
            name: F.when(F.col("verdict") == "ok", F.zeroifnull(name))
            for name in counts.columns[1:]
        }
    )
