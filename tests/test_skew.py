"""Test that skew handling splits hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regionflow.operators import skew
from regionflow.operators.frames import prefilter_by_membership, cross_join_axis
from regionflow.queries import run_query, sql_for
from regionflow.session import temporary_settings
from tests.support import assert_frames_equal, get_physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and a third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END"
    return spark.range(30_000).selectExpr(
        "id", f"{key_expr} AS key", "nullif(id % 7, 0) AS value"
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_sliced_windows_match_native_windows(facts):
    duplicated_df = facts.union(facts.where("id % 5 = 0"))
    sliced = (
        skew.OrderedGroups.of(duplicated_df, ["key"], ["id"], drop_copies=True)
        .with_previous("before", "value")
        .with_next("after", "value")
        .with_running_total("so_far", "id")
    )
    window = Window.partitionBy("key").orderBy("id")
    window_exprs = (F.lag("value"), F.lead("value"), F.sum("id"))
    assert rows(sliced.rows) == rows(
        facts.select("*", *[expr.over(window) for expr in window_exprs])
    )
    assert "_slice" in get_physical_plan(sliced.rows)


@pytest.mark.usefixtures("tiny_groups_are_hot")
@pytest.mark.parametrize(
    "name",
    [
        "ad_change_history",
        "daily_refresh",
        "flow_matrix_balancing",
        "labour_market_areas",
        "report_route_changes",
        "salary_by_state_sector",
    ],
)
def test_queries_match_reference_sql_when_hot_keys_are_split(spark, awkward, name):
    assert_frames_equal(
        run_query(name, spark, awkward.path), awkward.sql(sql_for(name))
    )


def test_salting_sites_does_not_change_published_output(spark, awkward, request):
    unsalted_rows = rows(run_query("publish_dashboards", spark, awkward.path))
    request.getfixturevalue("tiny_groups_are_hot")
    assert rows(run_query("publish_dashboards", spark, awkward.path)) == unsalted_rows


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, facts):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_conf):
        joined = skew.lookup(facts, facts.groupBy("key").count(), ["key"])
        assert {row["count"] for row in joined.collect() if row.key is None} == {10_000}
    assert "skew=true" in get_physical_plan(joined)


def test_salted_join_distributes_hot_key_across_partitions(spark, facts):
    skewed_df = facts.where("key IS NOT NULL")
    lookup_df = spark.range(9).selectExpr("if(id < 3, 0, id) AS key", "id AS item")
    joined = skew.salted_join(skewed_df, lookup_df, "key", salt_by="id")
    assert rows(joined) == rows(skewed_df.join(lookup_df, "key"))
    assert largest_task_share(joined) < 0.5


@pytest.mark.parametrize("block_size", [2, 100])
def test_cross_join_axis_returns_cartesian_product_for_any_block_size(
    spark, block_size
):
    axis = spark.range(9).selectExpr("nullif(id DIV 2, 0) AS step")
    grid = cross_join_axis(spark.range(3), axis, block_size)
    assert sorted(rows(grid), key=str) == sorted(
        ((row_id, step) for row_id in range(3) for (step,) in rows(axis)), key=str
    )


def test_bitmap_prefilter_keeps_all_matches_with_false_positives_when_undersized(spark):
    source_df = spark.range(2000)
    keys_df = spark.range(0, 2000, 40)
    assert rows(prefilter_by_membership(source_df, keys_df, "id")) == rows(keys_df)
    assert set(rows(prefilter_by_membership(source_df, keys_df, "id", bits=64))) > set(
        rows(keys_df)
    )
