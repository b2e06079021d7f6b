"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from regionflow.operators import skew
from regionflow.queries import run_query
from regionflow.session import build_session
from regionflow.workspace import new_temp_path
from tests.awkward import generate_edge_case_tables
from tests.support import DataSet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The recovery tests lose shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset at scale factor 0.01."""
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a small dataset in which most values are edge cases."""
    return DataSet.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a dataset in which every table is empty."""
    return DataSet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_runs(request, spark, data):
    """Concurrently run the queries named in the selected tests' ``query`` markers."""

    def run(name):
        output_dir = new_temp_path(spark, name)
        result = run_query(name, spark, data.path, output_dir).toArrow()
        return SimpleNamespace(result=result, out_dir=output_dir)

    marks = [
        mark for item in request.session.items for mark in item.iter_markers("query")
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run, name)
            for name in sorted({mark.args[0] for mark in marks})
        }


@pytest.fixture
def query(request, query_runs):
    """Return the ``result`` and ``out_dir`` from running the test's marked query on ``data``."""
    return query_runs[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def out_dir(tmp_path):
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")


@pytest.fixture
def tiny_groups_are_hot(monkeypatch):
    """Lower the skew threshold so that any key with more than 1/40 of the rows is a hot key."""
    monkeypatch.setattr(skew, "_fair_share", lambda row_count, *limits: row_count / 40)
