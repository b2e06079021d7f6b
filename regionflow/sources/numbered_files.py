"""Readers for folders with one text document per file, named by id (e.g. ``17.csv``)."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.sources.tables import BYTES_PER_BATCH

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Requested ids are pushed down to the scan modulo this value, which bounds the size of the IN list.
_REMAINDERS = 2**16


def read_numbered_files(file_ids: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Add each file's ``text`` to the single-column ``file_ids``; null if empty or missing.

    The scan prunes other files by name, without opening them.
    """
    [id_col] = file_ids.columns
    remainder_rows = (
        file_ids.select(F.pmod(id_col, F.lit(_REMAINDERS))).distinct().collect()
    )
    remainders = ", ".join(str(remainder) for [remainder] in remainder_rows) or "NULL"
    reader = file_ids.sparkSession.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(folder, pathGlobFilter=f"*{suffix}")
    texts = _extract_file_texts(files, id_col, suffix).where(
        f"pmod({id_col}, {_REMAINDERS}) IN ({remainders})"
    )
    return file_ids.join(texts, id_col, "left")


def stream_numbered_files(
    spark: SparkSession, folder: str, suffix: str, id_col: str
) -> DataFrame:
    """Stream the id (as ``id_col``) and ``text`` of each new file. Empty files produce no rows."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # By default, the file source ignores files over a week older than the latest one it has seen.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": BYTES_PER_BATCH}
    return _extract_file_texts(
        reader.load(folder, pathGlobFilter=f"*{suffix}", **options), id_col, suffix
    )


def empty_numbered_files(
    spark: SparkSession, folder: str, suffix: str, id_col: str
) -> DataFrame:
    """Return the ids of empty files, which Spark lists but produces no rows for when scanning."""
    files = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, pathGlobFilter=f"*{suffix}")
    )
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    file_id = _parse_file_id(F.substring_index("path", "/", -1), suffix).alias(id_col)
    return listed_files.select(file_id).subtract(files.select(file_id)).dropna()


def _extract_file_texts(files: DataFrame, id_col: str, suffix: str) -> DataFrame:
    file_id = _parse_file_id(F.col("_metadata.file_name"), suffix).alias(id_col)
    return files.select(file_id, F.col("content").cast("string").alias("text")).dropna(
        subset=id_col
    )


def _parse_file_id(file_name: Column, suffix: str) -> Column:
    return F.left(file_name, F.length(file_name) - len(suffix)).try_cast("bigint")
