"""Read and write a site's pages as HTML files for static hosting."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.filesystem import make_folder, qualified_uri


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``name`` and ``html`` of an HTML file, or of each one directly inside a folder."""
    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.html")
    return files.select(
        F.substring_index("path", "/", -1).alias("name"),
        F.col("content").cast("string").alias("html"),
    )


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``text`` to the file ``name`` in ``folder``, overwriting any existing file.

    Spark's built-in writers generate file names that a website cannot use, so tasks write the files
    directly. Task retries are idempotent because they write the same bytes again.
    """
    make_folder(files.sparkSession, folder)
    uri = qualified_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                if "/" in file["name"]:
                    raise ValueError(f"not a plain file name: {file['name']!r}")
                with file_system.open_output_stream(
                    f"{root}/{file['name']}", None
                ) as stream:
                    stream.write(file["text"].encode())
            yield batch.select(["name"])

    written = files.select("name", "text").mapInArrow(write_partition, "name string")
    written.write.format("noop").mode("overwrite").save()
