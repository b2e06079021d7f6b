"""Read and write the output files of a multi-run refresh."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from regionflow.filesystem import path_exists
from regionflow.operators.flows import sort_flows
from regionflow.operators.frames import prefilter_by_range
from regionflow.operators.reports import Report
from regionflow.operators.skew import lookup
from regionflow.schemas import FLOWS, POSTINGS
from regionflow.sources.csv_files import csv_writer, read_csv
from regionflow.sources.report_files import serialize_run_reports
from regionflow.sources.tables import write_table
from regionflow.workspace import materialize

# Number of consecutive run ids that share a CSV partition.
RUNS_PER_FOLDER = 1000


@dataclass(frozen=True)
class RunOutputs:
    """Per-run outputs: ``postings`` and ``flows`` CSVs, JSON reports and ``failed_runs``.

    Each write overwrites the outputs of the given ``runs``, clearing them if a run no longer has
    any, and preserves those of other runs. Every run has its own pretty-printed report file. By
    default, consecutive runs share CSV files with ``run_id`` as the first column, so the file count
    scales with data volume. Set ``folder_per_run`` to partition the CSV files by run instead.
    """

    folder: str
    folder_per_run: bool = False

    def write_postings(self, runs: DataFrame, postings: DataFrame) -> None:
        """Write each run's postings as CSV with a header."""

        def rebalance(rows: DataFrame) -> DataFrame:
            # Rebalancing writes one file per small run and still splits skewed runs across tasks.
            return rows.hint("rebalance", "run_id") if self.folder_per_run else rows

        self._write_csv(
            "postings", runs, postings.select("run_id", *POSTINGS.names), rebalance
        )

    def write_flows(self, runs: DataFrame, flows: DataFrame) -> None:
        """Write each run's flows as CSV with a header, sorted by migrants descending."""
        rows = flows.select("run_id", *FLOWS.names)
        group_cols = [self._subfolder, "run_id"]
        self._write_csv("flows", runs, rows, lambda rows: sort_flows(rows, group_cols))

    def write_reports(self, runs: DataFrame, reports: Report) -> None:
        """Write one JSON report per run."""
        path = f"{self.folder}/reports"
        lines = serialize_run_reports(reports)
        if path_exists(runs.sparkSession, path):
            runs_without_report = runs.select("run_id").join(
                reports.heads, "run_id", "left_anti"
            )
            existing = self.read_reports(runs.sparkSession, runs).select("run_id")
            _clear_partitions(
                existing.intersect(runs_without_report), path, lines, _text_writer
            )
        _overwrite_partitions(_text_writer(lines), path, "run_id")

    def write_failures(self, runs: DataFrame, failures: DataFrame) -> None:
        """Write the failed runs and their failure reasons."""
        path = f"{self.folder}/failed_runs"
        if path_exists(runs.sparkSession, path):
            retained = self.read_failures(runs.sparkSession).join(
                runs, "run_id", "left_anti"
            )
            failures = materialize(retained.unionByName(failures))
        write_table(failures, path)

    def read_reports(
        self, spark: SparkSession, near: DataFrame | None = None
    ) -> DataFrame:
        """Read each report's ``run_id`` and raw ``body``, optionally within ``near``'s id range."""
        files = spark.read.text(f"{self.folder}/reports", wholetext=True)
        run_id = F.col("run_id") if "run_id" in files.columns else F.lit(None)
        reports = files.select(
            run_id.cast("bigint").alias("run_id"), F.col("value").alias("body")
        )
        return reports if near is None else prefilter_by_range(reports, near, "run_id")

    def read_failures(self, spark: SparkSession) -> DataFrame:
        """Read the ``run_id``, ``site_id``, ``file_id`` and ``reason`` of each failed run."""
        reader = spark.read.schema(
            "run_id bigint, site_id bigint, file_id bigint, reason string"
        )
        return reader.parquet(f"{self.folder}/failed_runs")

    @property
    def _subfolder(self) -> str:
        return "run_id" if self.folder_per_run else "runs"

    def _write_csv(
        self,
        name: str,
        runs: DataFrame,
        rows: DataFrame,
        apply_layout: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions containing ``runs``, preserving the rows of other runs."""
        spark = runs.sparkSession
        path = f"{self.folder}/{name}"
        partition_col = self._subfolder
        partition_expr = F.expr(
            f"run_id DIV {1 if self.folder_per_run else RUNS_PER_FOLDER}"
        )
        rows, runs = (
            df.withColumn(partition_col, partition_expr)
            for df in (rows, runs.select("run_id"))
        )
        if path_exists(spark, path):
            existing = prefilter_by_range(
                read_csv(spark, path, rows.schema), runs, partition_col
            )
            existing = lookup(
                existing,
                runs.select(partition_col).distinct(),
                [partition_col],
                "left_semi",
            )
            retained = lookup(existing, runs.select("run_id"), ["run_id"], "left_anti")
            rows = rows.unionByName(materialize(retained))
            stale_partitions = existing.select(partition_col).subtract(
                rows.select(partition_col)
            )
            _clear_partitions(stale_partitions, path, rows, csv_writer)
        _overwrite_partitions(csv_writer(apply_layout(rows)), path, partition_col)


def _text_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("text")


def _overwrite_partitions(
    writer: DataFrameWriter, path: str, partition_col: str
) -> None:
    writer.partitionBy(partition_col).save(
        path, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def _clear_partitions(
    partitions: DataFrame,
    path: str,
    rows: DataFrame,
    make_writer: Callable[[DataFrame], DataFrameWriter],
) -> None:
    """Truncate the given partitions, since dynamic overwrite skips those with no new rows."""
    [partition_col] = partitions.columns
    for [value] in materialize(partitions).toLocalIterator():
        make_writer(rows.drop(partition_col).limit(0)).save(
            f"{path}/{partition_col}={value}", mode="overwrite"
        )
