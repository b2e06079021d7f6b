"""Generic DataFrame utilities shared by the other operators."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column


def with_constant_columns(rows: DataFrame, **constants: Any) -> DataFrame:
    """Add a literal column for each of ``constants``."""
    return rows.withColumns({name: F.lit(value) for name, value in constants.items()})


def rename_columns(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``mapping`` simultaneously, so names can be swapped."""
    return rows.toDF(*[mapping.get(name, name) for name in rows.columns])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prefilter_by_range(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter to rows whose ``column`` lies between its minimum and maximum in ``keys_df``.

    Unlike the subsequent join, this predicate is pushed down to the scan and enables file skipping.
    """
    min_value, max_value = keys_df.agg(F.min(column), F.max(column)).first()
    return rows.where(F.col(column).between(min_value, max_value))


def prefilter_by_membership(
    rows: DataFrame, keys_df: DataFrame, column: str, bits: int = 2**24
) -> DataFrame:
    """Filter to rows whose ``column`` value appears in ``keys_df``, allowing false positives.

    This single-hash Bloom filter avoids shuffling wide, unmatched rows in a subsequent join. Only a
    bitmap of size ``bits`` is broadcast, and the false positive rate rises as it fills. ``column``
    must have the same type in both DataFrames.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    bucket = F.bitmap_bucket_number(slot)
    offset = F.bitmap_bit_position(slot)
    bitmap = keys_df.groupBy(bucket.alias("_part")).agg(
        F.bitmap_construct_agg(offset).alias("_bits")
    )
    byte = F.conv(
        F.hex(F.substring("_bits", (offset / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, (offset % 8).cast("int")) == 1
    return rows.join(
        F.broadcast(bitmap), (bucket == F.col("_part")) & is_set, "left_semi"
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a document several times. A generator acts as an optimisation barrier.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def top_k_with_rank(
    rows: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order_by`` keys, ranked from 1 in ``rank_col``."""
    sort_keys = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    entry = F.struct(*sort_keys, F.struct("*").alias("row"))
    top_k = (
        rows.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_k.select(F.posexplode("entries.row")).select(
        (F.col("pos") + 1).alias(rank_col), "col.*"
    )


def top_per_group(
    rows: DataFrame, k: int, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in ``place``.

    Spark also applies the limit map-side, so no task receives all the rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= k)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive for its input size.

    Without an explicit count, adaptive query execution would coalesce the rows into a few tasks.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def cross_join_axis(
    rows: DataFrame, axis: DataFrame, block_size: int = 1000
) -> DataFrame:
    """Cross join ``rows`` with ``axis``.

    Intended for results that are inherently a Cartesian product, such as one row per state and day.
    An axis of at most ``block_size`` rows is sent to every task, so ``rows`` is not shuffled. A
    larger axis stays distributed, in blocks of roughly that size.
    """
    block_count = math.ceil(axis.count() / block_size)
    if block_count <= 1:
        axis_array = axis.agg(F.collect_list(F.struct(*axis.columns))).scalar()
        return rows.withColumn("_axis", axis_array).select(
            *rows.columns, F.inline("_axis")
        )
    block = F.pmod(F.hash(*axis.columns), F.lit(block_count))
    # A low block count would limit parallelism, so salt the rows and replicate the axis per salt.
    salt_count = math.ceil(shuffle_partitions(rows) / block_count)
    salt = F.pmod(F.hash(*rows.columns), F.lit(salt_count))
    salted_rows = rows.withColumn("_lane", salt).withColumn(
        "_block", _explode_range(block_count)
    )
    salted_axis = axis.withColumn("_block", block).withColumn(
        "_lane", _explode_range(salt_count)
    )
    join_keys = ["_block", "_lane"]
    return (
        repartition_by(salted_rows, *join_keys)
        .join(salted_axis, join_keys)
        .drop(*join_keys)
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
