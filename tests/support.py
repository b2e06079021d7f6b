"""Test helpers for building small input datasets and comparing results."""

import csv
import io
import itertools
import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from regionflow.schemas import TABLES
from regionflow.sources.keyed_table import KeyedTable


def create_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Create an Arrow table with the schema of ``table_name``. Missing keys become nulls."""
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame from the output of :func:`create_arrow_table`."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), TABLES[table_name]
    )


@dataclass(frozen=True)
class DataSet:
    """A folder of input tables that Spark, DuckDB and plain Python can all read."""

    folder: Path

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "DataSet":
        """Write all input tables, leaving those not given in ``tables`` empty."""
        dataset = cls(folder)
        for table_name in TABLES:
            dataset.land(table_name, tables.get(table_name, []))
        return dataset

    @property
    def path(self) -> str:
        return str(self.folder)

    def land(self, table_name: str, records: list[dict]) -> None:
        """Atomically add a Parquet file to a table so that streams never read a partial file."""
        temp_path = self.folder / f"{table_name}.parquet" / ".landing"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(table_name, records), temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))

    def records(self, table_name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                if table_path.stem in statement:
                    connection.from_arrow(pq.read_table(table_path)).create(
                        table_path.stem
                    )
            return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, preserving their order."""
    return _as_arrow(result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted((tuple(record.values()) for record in records(result)), key=_sort_key)


def assert_frames_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual = _as_arrow(result)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_close, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def read_csv_records(folder: str | Path) -> list[dict]:
    """Read all CSV files under a folder recursively, in path order, using Python's csv module."""
    csv_records = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_records.extend(csv.DictReader(file))
    return csv_records


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final executed plan if an action has run on ``df``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an equivalent DataFrame and a function reporting how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output repeatedly, with exponential backoff so that jobs can finish."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    stop_event = threading.Event()

    def drop_shuffle_output():
        interval = 0.3
        while not stop_event.wait(interval):
            tracker.removeOutputsOnExecutor(executor_id)
            interval *= 1.15

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Fail the job just before its ``number``-th table commit, or just after if ``after`` is set."""
    original_commit = KeyedTable._commit
    commit_counter = itertools.count(1)

    def commit_or_fail(table: KeyedTable, batch_id: str, *args) -> None:
        should_fail = batch_id not in table.batches and next(commit_counter) == number
        if after or not should_fail:
            original_commit(table, batch_id, *args)
        if should_fail:
            raise SimulatedJobFailure

    with mock.patch.object(KeyedTable, "_commit", commit_or_fail):
        yield


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    not_null_flags = [value is not None for value in row]
    return (
        not_null_flags,
        non_float_keys,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    )


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
