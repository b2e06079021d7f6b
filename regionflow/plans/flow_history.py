"""Backfill daily snapshots of the flow table, which the daily overwrite does not retain."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from regionflow.filesystem import path_exists
from regionflow.functions.clock import local_day
from regionflow.operators.flows import (
    filter_reasons,
    openings_by_state,
    route_totals,
    routed_moves,
    score_routes,
)
from regionflow.schemas import FLOWS
from regionflow.sources.tables import write_table

_HISTORY_SCHEMA = StructType([StructField("day", DateType()), *FLOWS.fields])
_LEDGER_SCHEMA = "day date, postings bigint, records bigint"


class _InputCounts(NamedTuple):
    """A day's posting count and the cumulative count of work records received by that day."""

    postings: int
    records: int


def flows_by_day(
    daily_openings: DataFrame, records: DataFrame, days: Collection[date]
) -> DataFrame:
    """For each of ``days``, score the work migration received to date against that day's openings.

    A route's running total changes only when records arrive. It is computed once per delivery and
    forward-filled until the next, so the records are read once for any number of days.
    """
    route_window = Window.partitionBy("origin", "destination").orderBy("received_on")
    running_totals = route_totals(
        filter_reasons(records), by=["received_on"]
    ).withColumns(
        {
            "migrants": F.sum("migrants").over(route_window),
            "superseded_on": F.lead("received_on").over(route_window),
        }
    )

    def is_current_on(day: Column) -> Column:
        not_superseded = F.isnull("superseded_on") | (day < F.col("superseded_on"))
        return (day >= F.col("received_on")) & not_superseded

    day = F.explode(F.filter(_date_array(days), is_current_on)).alias("day")
    routes = running_totals.select(day, "origin", "destination", "migrants")
    return score_routes(routes, daily_openings, by=["day"])


def backfill_flows(
    postings: DataFrame, records: DataFrame, out_dir: str, redo: Collection[date] = ()
) -> DataFrame:
    """Write ``flow_history`` partitions that are missing, have changed inputs or are in ``redo``.

    Other partitions are unchanged. A day is checkpointed in ``finished_days``, with its posting
    and record counts, only after its rows are written. A restart therefore processes exactly the
    missing days, and late-arriving rows update the days they belong to. Returns the full history.
    """
    spark = postings.sparkSession
    history_path = f"{out_dir}/flow_history"
    checkpoint_path = f"{out_dir}/finished_days"
    dated_postings = postings.withColumn("day", local_day("fetched_at"))
    inputs = _daily_input_counts(dated_postings, records)
    finished = _read_finished_days(spark, checkpoint_path)
    pending_days = {
        day for day in inputs | finished if inputs.get(day) != finished.get(day)
    } | set(redo)
    nonempty_days = {day for day in pending_days & inputs.keys() if inputs[day].records}

    daily_openings = openings_by_state(
        dated_postings.where(F.col("day").isin(nonempty_days)), by=["day"]
    )
    flows = flows_by_day(daily_openings, records, nonempty_days)
    for day in pending_days - nonempty_days:
        # Dynamic partition overwrite would leave stale rows for a day that is now empty.
        if path_exists(spark, partition_path := f"{history_path}/day={day}"):
            flows.drop("day").limit(0).write.parquet(partition_path, mode="overwrite")
    writer = flows.hint("rebalance", "day").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(history_path, mode="overwrite", partitionBy="day")

    entries = [(day, *counts) for day, counts in inputs.items()]
    write_table(
        spark.createDataFrame(entries, _LEDGER_SCHEMA).coalesce(1), checkpoint_path
    )
    return (
        spark.read.schema(_HISTORY_SCHEMA)
        .parquet(history_path)
        .select(*_HISTORY_SCHEMA.names)
    )


def _daily_input_counts(
    dated_postings: DataFrame, records: DataFrame
) -> dict[date, _InputCounts]:
    """Return the input counts for each day that has postings.

    Both aggregates have one row per calendar day, so they are safe to collect.
    """
    deliveries = (
        routed_moves(filter_reasons(records)).groupBy("received_on").count().collect()
    )
    return {
        day: _InputCounts(
            num_postings,
            sum(count for received, count in deliveries if received <= day),
        )
        for day, num_postings in dated_postings.groupBy("day").count().collect()
    }


def _read_finished_days(
    spark: SparkSession, checkpoint_path: str
) -> dict[date, _InputCounts]:
    if not path_exists(spark, checkpoint_path):
        return {}
    entries = spark.read.schema(_LEDGER_SCHEMA).parquet(checkpoint_path).collect()
    return {day: _InputCounts(*counts) for day, *counts in entries}


def _date_array(days: Collection[date]) -> Column:
    return F.lit([day.isoformat() for day in sorted(days)]).cast("array<date>")
