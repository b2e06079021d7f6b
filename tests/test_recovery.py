"""Test that results stay correct when shuffle output is lost mid-job, as on executor failure."""

import pytest

from regionflow.queries import run_query, sql_for
from tests.support import assert_frames_equal, losing_shuffle_output


@pytest.mark.usefixtures("tiny_groups_are_hot")
@pytest.mark.parametrize(
    "name",
    ["ad_change_history", "daily_refresh", "migration_basins", "stream_ad_spells"],
)
def test_lost_shuffle_output_is_recomputed(spark, awkward, name):
    with losing_shuffle_output(spark):
        result = run_query(name, spark, awkward.path).toArrow()
    assert_frames_equal(result, awkward.sql(sql_for(name)))
