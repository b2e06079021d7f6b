"""CSV readers and writers for postings, flows and fallback routes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from regionflow.operators.flows import sort_flows
from regionflow.schemas import FLOWS, POSTINGS, TABLES

# Standard CSV: header row, quotes escaped by doubling, and whitespace preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
RECORDS_PER_FILE = 1_000_000


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for ``rows`` configured with the standard CSV dialect."""
    options = {"maxRecordsPerFile": RECORDS_PER_FILE, "emptyValue": "", "lineSep": "\n"}
    return rows.write.format("csv").options(**DIALECT, **options)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`csv_writer`."""
    reader = spark.read.options(**DIALECT, enforceSchema=False)
    return reader.csv(path, schema, multiLine=True, lineSep="\n")


def read_routes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read fallback routes from a CSV with ``origin``, ``destination`` and ``persons`` columns."""
    return read_csv(spark, path, TABLES["fallback_routes"])


def write_postings_csv(postings: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with the ``by`` columns followed by the nine posting columns."""
    csv_writer(postings.select(*by, *POSTINGS.names)).save(path, mode="overwrite")


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read postings. Nulls and empty strings are both written as empty fields and read as null."""
    return read_csv(spark, path, POSTINGS)


def write_flows_csv(flows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with flows sorted by migrants descending, across files in name order."""
    csv_writer(sort_flows(flows.select(*FLOWS.names))).save(path, mode="overwrite")


def read_flows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flows. Origin and destination are never null, so empty values become empty strings."""
    return read_csv(spark, path, FLOWS).fillna("", subset=["origin", "destination"])
