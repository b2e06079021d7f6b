"""Streaming views of job board requests."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.operators.frames import union_by_name
from regionflow.operators.postings import (
    FIRST_ERROR_STATUS,
    MAX_PAGES,
    SEARCH_KEYS,
    aggregate_searches,
    sum_over_kept_pages,
    posting_field,
    parse_responses,
)
from regionflow.operators.skew import lookup
from regionflow.sources.keyed_table import KeyedTable, id_ranges
from regionflow.streaming.live_table import LiveTable

# A run is failing if its request failure rate in this window is >= 1 / FAILURE_RATE_DENOMINATOR.
MONITORING_WINDOW = timedelta(hours=1)
FAILURE_RATE_DENOMINATOR = 10

_RUN_PARTITIONING = id_ranges("run_id")


class SearchProgress(LiveTable):
    """Track each search's page cutoff and counts as its pages arrive in any order.

    A search is ``capped`` once it reaches the page limit, ``stopped`` if the page after its last
    valid page has arrived, and ``waiting`` otherwise. The table stores two counts per page, so the
    stream is stateless and completed searches add no cost to later batches.
    """

    @cached_property
    def _searches(self) -> KeyedTable:
        schema = """
            run_id bigint, state string, slots array<struct<listings bigint, titled int>>,
            pages_kept int, listings bigint, job_openings bigint, progress string
        """
        return self._open("searches", schema, SEARCH_KEYS, cluster_by=_RUN_PARTITIONING)

    def changes(self, pages: DataFrame) -> DataFrame:
        titled_results = F.filter(
            "results", lambda result: posting_field(result, "title").isNotNull()
        )
        responses = parse_responses(pages, with_results=True)
        return responses.select(
            *SEARCH_KEYS,
            "page",
            "listings",
            F.array_size(titled_results).alias("titled")
        )

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        self._searches.merge(
            batch_id, self._stage(_compute_search_progress(changes)), _merge_searches
        )

    def read(self) -> DataFrame:
        return self._searches.read().drop("slots")


def _compute_search_progress(pages: DataFrame) -> DataFrame:
    progress = (
        F.when(F.col("pages_kept") == MAX_PAGES, "capped")
        .when(F.get("slots", F.col("pages_kept")).isNotNull(), "stopped")
        .otherwise("waiting")
    )
    counts = {
        "listings": sum_over_kept_pages("listings"),
        "job_openings": sum_over_kept_pages("titled"),
    }
    return aggregate_searches(pages, ["titled"]).withColumns(
        {**counts, "progress": progress}
    )


def _merge_searches(searches: DataFrame) -> DataFrame:
    slots = searches.select(*SEARCH_KEYS, F.posexplode("slots").alias("before", "slot"))
    page = F.when(F.isnotnull("slot"), F.col("before") + 1).alias("page")
    return _compute_search_progress(slots.select(*SEARCH_KEYS, page, "slot.*"))


class RunHealth(LiveTable):
    """Classify each credentialed run's first hour as ``silent``, ``failing`` or ``healthy``.

    A run and its requests may arrive in either order with unbounded delay, so both are persisted
    and each micro-batch recomputes the affected runs. Unlike stream-stream join state, the stored
    requests of a high-volume run are not confined to a single task.
    """

    @cached_property
    def _runs(self) -> KeyedTable:
        schema = "run_id bigint, site_id bigint, started_at timestamp_ntz"
        return self._open("runs", schema, ["run_id"], cluster_by=_RUN_PARTITIONING)

    @cached_property
    def _requests(self) -> KeyedTable:
        schema = "run_id bigint, state string, page int, fetched_at timestamp_ntz, status int"
        return self._open(
            "requests", schema, [*SEARCH_KEYS, "page"], cluster_by=_RUN_PARTITIONING
        )

    @cached_property
    def _health(self) -> KeyedTable:
        schema = """
            run_id bigint, site_id bigint, requests bigint, failures bigint, states bigint,
            last_request_at timestamp_ntz, health string
        """
        return self._open("health", schema, ["run_id"], cluster_by=_RUN_PARTITIONING)

    def changes(self, runs: DataFrame, pages: DataFrame) -> DataFrame:
        credentialed_runs = runs.where("has_credentials").select(
            "run_id", "site_id", "started_at"
        )
        return union_by_name(credentialed_runs, pages.drop("body"))

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        is_run = F.isnull("page")
        self._runs.upsert(
            batch_id, changes.where(is_run).select("run_id", "site_id", "started_at")
        )
        requests = changes.where(~is_run).drop("site_id", "started_at")
        self._requests.upsert(batch_id, requests.distinct())

        affected_runs = changes.select("run_id")
        health = run_health(
            self._runs.read(affected_runs), self._requests.read(affected_runs)
        )
        self._health.upsert(batch_id, health)

    def read(self) -> DataFrame:
        return self._health.read()


def run_health(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each run's health over the monitoring window. ``requests`` must be deduplicated."""
    started_at = F.col("started_at")
    requests_in_window = lookup(requests, runs, ["run_id"], "inner").where(
        F.col("fetched_at").between(started_at, started_at + F.lit(MONITORING_WINDOW))
    )
    has_failed = F.isnull("status") | (F.col("status") >= FIRST_ERROR_STATUS)
    counts = requests_in_window.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(has_failed).alias("failures"),
        F.count_distinct("state").alias("states"),
        F.max("fetched_at").alias("last_request_at"),
    )
    health = (
        F.when(F.col("requests") == 0, "silent")
        .when(
            F.col("failures") * FAILURE_RATE_DENOMINATOR >= F.col("requests"), "failing"
        )
        .otherwise("healthy")
    )
    return (
        runs.select("run_id", "site_id")
        .join(counts, "run_id", "left")
        .fillna(0, subset=["requests", "failures", "states"])
        .withColumn("health", health)
    )
