"""Approximate distinct counts of ads and employers using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import null_if_empty
from regionflow.functions.clock import local_day
from regionflow.sources.tables import write_table

# A HyperLogLog sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
LOG2_REGISTERS = 14

# Maps each metric to the posting column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {"ads": "url", "employers": "company"}


def write_weekly_sketches(postings: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the sketch table with one row per state and local week, and return it."""
    week = F.trunc(local_day("fetched_at"), "week").alias("week")
    sketches = [
        F.hll_sketch_agg(null_if_empty(column), LOG2_REGISTERS).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    weekly = postings.where("state IS NOT NULL").groupBy("state", week)
    return write_table(
        weekly.agg(F.count("*").alias("postings"), *sketches),
        f"{out_dir}/weekly_sketches",
    )


def estimate_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts over a cube of state and week; a null dimension marks a total."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return sketches.cube("state", "week").agg(
        F.sum("postings").alias("postings"), *estimates
    )
