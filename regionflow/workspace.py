"""Manage temporary directories and intermediate tables on the cluster's shared storage.

Intermediate results that are read by multiple steps are written as Parquet under
``spark.checkpoint.dir``. This truncates lineage, tolerates executor loss, and gives the
planner accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from regionflow.filesystem import make_temporary_folder, remove_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("tables_of_step")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regionflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_get_workspace_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Files are kept until :func:`release` or exit."""
    spark = frame.sparkSession
    path = make_temporary_folder(spark, _get_workspace_folder(spark))
    frame.write.parquet(path, mode="append", partitionBy=partition_by)
    return _register_paths(spark.read.schema(frame.schema).parquet(path), [path])


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """:func:`materialize` the result of ``step`` and release the intermediate tables it created.

    The intermediate tables are released even if the step fails.
    """
    step_tables: list[DataFrame] = []
    token = _STEP_TABLES.set(step_tables)
    try:
        materialized = materialize(step(*args))
        paths = _MATERIALIZED_PATHS.pop(materialized)
    finally:
        _STEP_TABLES.reset(token)
        release(*step_tables)
    return _register_paths(materialized, paths)


def attach_backing_tables(view: DataFrame, *tables: DataFrame) -> DataFrame:
    """Transfer ownership of materialized ``tables`` to ``view``, so releasing it deletes them."""
    return _register_paths(
        view, [path for table in tables for path in _MATERIALIZED_PATHS.pop(table)]
    )


def materialize_and_measure(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized ``frame`` and an aggregate ``metric`` observed in the same pass."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]


def release(*frames: DataFrame) -> None:
    """Delete the files backing materialized ``frames``. Other DataFrames are ignored."""
    for frame in frames:
        for path in _MATERIALIZED_PATHS.pop(frame, ()):
            remove_temporary_folder(frame.sparkSession, path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty temporary directory on shared storage and delete it on exit."""
    path = make_temporary_folder(spark, _get_workspace_folder(spark))
    try:
        yield path
    finally:
        remove_temporary_folder(spark, path)


def _register_paths(frame: DataFrame, paths: list[str]) -> DataFrame:
    _MATERIALIZED_PATHS[frame] = paths
    _STEP_TABLES.get([]).append(frame)
    return frame


def _get_workspace_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/regionflow"
