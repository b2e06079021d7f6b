"""Tests for materializing intermediate results and for the physical plans of the core steps."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from regionflow.filesystem import path_exists
from regionflow.operators import ads, census, flows, postings, publishing, towns
from regionflow.schemas import MOVES
from regionflow.session import get_unset_defaults, temporary_settings
from regionflow.sources.tables import Tables
from regionflow.workspace import (
    CHECKPOINT_SETTING,
    attach_backing_tables,
    materialize,
    materialize_and_measure,
    materialize_step,
    release,
    get_shared_folder,
)
from tests.support import get_physical_plan, rows


@pytest.fixture
def tables(spark, sample):
    return Tables(spark, sample.path)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, total = materialize_and_measure(spark.range(5), F.sum("id"))
    assert total == 10
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_only_intermediate_tables_are_released(spark, tables):
    input_df = tables["towns"]
    materialized_df, _ = materialize_and_measure(input_df, F.count("*"))
    release(input_df, materialized_df)
    assert all(path_exists(spark, file) for file in input_df.inputFiles())
    assert not any(path_exists(spark, file) for file in materialized_df.inputFiles())


def is_stored(df) -> bool:
    return any(path_exists(df.sparkSession, file) for file in df.inputFiles())


def test_step_releases_intermediate_tables_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3))
    intermediates = []

    def double_ids(df):
        intermediates.append(materialize(df))
        return intermediates[-1].select((2 * F.col("id")).alias("id"))

    def quadruple_ids(df):
        intermediates.append(materialize_step(double_ids, df))
        return double_ids(intermediates[-1])

    assert rows(materialize_step(quadruple_ids, input_df)) == [(0,), (4,), (8,)]
    assert [is_stored(df) for df in [input_df, *intermediates]] == [
        True,
        False,
        False,
        False,
    ]


def test_failed_step_releases_intermediate_tables(spark):
    intermediates = []

    def failing_step():
        intermediates.append(materialize(spark.range(3)))
        raise LookupError

    with pytest.raises(LookupError):
        materialize_step(failing_step)
    assert not is_stored(*intermediates)


def test_releasing_view_releases_backing_tables(spark):
    first = materialize(spark.range(2))
    second = materialize(spark.range(3))
    release(attach_backing_tables(first.union(second), first, second))
    assert not is_stored(first) and not is_stored(second)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_explicit_session_settings_are_respected_and_restored(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    settings = {explicit_key: "3", unset_key: "3"}
    with temporary_settings(spark, settings):
        assert spark.conf.get(explicit_key) == spark.conf.get(unset_key) == "3"
    assert spark.conf.get(explicit_key) == "8"
    assert get_unset_defaults(spark, settings) == {unset_key: "3"}


def test_build_flows_prunes_columns_and_pushes_down_filters(tables):
    moves = flows.filter_reasons(tables["migration_records"])
    plan = get_physical_plan(
        flows.build_flows(tables["job_postings"], moves), "formatted"
    )
    read_cols = {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    }
    assert read_cols == {
        frozenset(["title", "state"]),
        frozenset(MOVES.names) - {"males", "females"},
    }
    assert "PushedFilters: [IsNotNull(state)]" in plan


def test_ad_deduplication_applies_partial_group_limit_before_shuffle(tables):
    plan = get_physical_plan(ads.latest_sightings(tables["job_postings"], ["title"]))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_responses_are_parsed_once_and_shuffled_once(tables):
    plan = get_physical_plan(postings.load_postings(tables["api_pages"]))
    assert plan.count("parseJson") == plan.count("Exchange") == 1


def test_core_steps_avoid_python_udfs_and_use_equi_joins(tables):
    blocks = publishing.render_blocks(tables["report_files"], "saved_at")
    steps = [
        census.census_verdicts(census.census_lines(tables["census_files"])),
        postings.planned_searches(tables["refresh_runs"], tables["search_states"]),
        publishing.refresh_pages(tables["dashboard_pages"], blocks),
        towns.town_flows(
            tables["migration_records"], tables["towns"], tables["job_postings"]
        ),
    ]
    for step in steps:
        assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(step))
