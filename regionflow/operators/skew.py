"""Joins and window functions that stay parallel when keys are heavily skewed."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column, total
from regionflow.operators.frames import shuffle_partitions, repartition_by
from regionflow.workspace import materialize

# Groups up to this many rows are not worth splitting. Fan-out joins use a much lower threshold.
SMALL_GROUP_ROWS = 20_000
SMALL_FAN_OUT_ROWS = 500

# Maximum rows of a narrow table that one task should hold in a hash table.
HASHED_ROWS_PER_TASK = 2_000_000

# Skew detection uses this many hash buckets per partition, up to a fixed total.
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 2**17

# Salts are hashed to partitions, so it takes several per partition to spread a key evenly.
_SALTS_PER_SHARE = 8


def lookup(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a lookup ``table`` with few rows per join key.

    Null keys match each other. The null-safe comparison also gives each side its own shuffle,
    even next to an aggregation on the same key, which adaptive query execution (AQE) needs to
    split a skewed partition. AQE broadcasts ``table`` instead if its runtime size allows.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = facts.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def repeated_lookup(facts: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable left :func:`lookup` on materialized ``facts`` for iterative algorithms.

    The key distribution is measured once. Without skew, each iteration keeps the partitioning of
    the previous aggregation and reuses one shuffle of ``facts``, halving the number of stages.
    """
    counts = facts.groupBy(key).count()
    num_keys, num_rows, max_count = counts.agg(
        F.count("*"), total("count"), F.max("count")
    ).first()
    partitions = shuffle_partitions(facts)
    has_hot_key = (max_count or 0) > _fair_share(num_rows, partitions, SMALL_GROUP_ROWS)
    if has_hot_key or num_keys > HASHED_ROWS_PER_TASK * partitions:
        return lambda table: lookup(facts, table, [key])
    return lambda table: facts.join(table.hint("shuffle_hash"), key, "left")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting hot keys, for a ``right`` side with many or large rows per key.

    Such a join fans out, so AQE, which only sees input sizes, would leave a hot key in one task.
    Instead, a hot key's ``left`` rows are salted by the ``salt_by`` column, and its ``right``
    rows are replicated for each salt. The join key must not be null.
    """
    bucket, skew_ratios = _find_hot_buckets(left, [key], SMALL_FAN_OUT_ROWS)
    if not skew_ratios:
        return lookup(left, right, [key], how)
    counts = [math.ceil(ratio * _SALTS_PER_SHARE) for ratio in skew_ratios.values()]
    bucket_salts = F.map_from_arrays(
        F.lit(list(skew_ratios)).cast("array<bigint>"), F.lit(counts)
    )
    num_salts = F.coalesce(F.try_element_at(bucket_salts, bucket), F.lit(1))

    salted = left.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        repartition_by(salted, key, "_salt")
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions over groups of any size.

    Skewed groups are range-partitioned into evenly sized slices. A window runs within each slice,
    and one value carried across each slice boundary makes the result exact. Without skew this is
    a plain window. Create with :meth:`of`, add columns, then read :attr:`rows`.
    """

    _frame: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        drop_copies: bool = False,
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys`` and sort each group by ``order_by``.

        ``order_by`` must be unique within a group, except for exact duplicates, which are removed
        if ``drop_copies`` is set. Skew detection takes one scan of the keys. Pass ``sized_by`` to
        scan a cheaper DataFrame with the same keys instead.
        """
        sizing_df = df if sized_by is None else sized_by
        bucket, hot_buckets = _find_hot_buckets(sizing_df, keys, SMALL_GROUP_ROWS)
        if hot_buckets:
            is_hot = bucket.isin(*hot_buckets)
            # A range boundary cannot split duplicates, so deduplicate before partitioning.
            hot_rows = df.where(is_hot).distinct() if drop_copies else df.where(is_hot)
            partitioned = hot_rows.repartitionByRange(
                shuffle_partitions(df), *keys, *order_by
            )
            slices = materialize(
                partitioned.withColumn("_slice", F.spark_partition_id() + 1)
            )
            df = df.where(~is_hot).withColumn("_slice", F.lit(0)).unionByName(slices)
        groups = cls(df, keys, order_by, _is_sliced=bool(hot_buckets))
        return groups._without_copies() if drop_copies else groups

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._frame.drop("_slice")

    def with_previous(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the previous row's ``value`` (lag); null for a group's first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the next row's ``value`` (lead); null for a group's last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_total(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the cumulative sum of the non-null ``value``, including the current row."""
        window = self._inside_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        if not self._is_sliced:
            return replace(
                self, _frame=self._frame.withColumn(name, F.sum(value).over(window))
            )
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._with_carry(
            name,
            inside=F.sum(value).over(window),
            summary=F.sum(value),
            carry=F.sum("_summary").over(preceding_slices),
            result=F.col("_inside") + F.zeroifnull("_carry"),
        )

    @property
    def _inside_slice(self) -> WindowSpec:
        keys = [*self._keys, "_slice"] if self._is_sliced else self._keys
        return Window.partitionBy(*keys).orderBy(*self._order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _without_copies(self) -> "OrderedGroups":
        sort_key = F.struct(*self._order)
        is_duplicate = sort_key.eqNullSafe(F.lag(sort_key).over(self._inside_slice))
        flagged = self._frame.withColumn("_is_copy", is_duplicate)
        return replace(self, _frame=flagged.where(~F.col("_is_copy")).drop("_is_copy"))

    def _with_neighbour(
        self,
        name: str,
        value: ColumnOrName,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> "OrderedGroups":
        if not self._is_sliced:
            offset_value = offset_fn(value).over(self._inside_slice)
            return replace(self, _frame=self._frame.withColumn(name, offset_value))
        # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
        value_struct = F.struct(as_column(value).alias("value"))
        return self._with_carry(
            name,
            inside=offset_fn(value_struct).over(self._inside_slice),
            summary=boundary_agg(value_struct, F.struct(*self._order)),
            carry=offset_fn("_summary").over(self._across_slices),
            result=F.coalesce("_inside", "_carry")["value"],
        )

    def _with_carry(
        self, name: str, inside: Column, summary: Column, carry: Column, result: Column
    ) -> "OrderedGroups":
        """Combine the per-slice window ``inside`` with a ``carry`` over per-slice aggregates."""
        slice_keys = [*self._keys, "_slice"]
        # Safe to broadcast: at most one group crosses each boundary, so there are fewer carry
        # rows than partitions.
        carries = F.broadcast(
            self._frame.where("_slice > 0")
            .groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(*slice_keys, carry.alias("_carry"))
            .where("_carry IS NOT NULL")
        )
        joined = lookup(self._frame.withColumn("_inside", inside), carries, slice_keys)
        return replace(
            self, _frame=joined.withColumn(name, result).drop("_inside", "_carry")
        )


def _fair_share(num_rows: int, partitions: int, at_least: int) -> float:
    """Return the skew threshold: the group size above which a task becomes a straggler."""
    return max(num_rows / partitions, at_least)


def _find_hot_buckets(
    df: DataFrame, keys: Sequence[str], min_threshold: int
) -> tuple[Column, dict[int, float]]:
    """Return the keys' hash bucket column and each hot bucket's size-to-threshold ratio.

    A skewed group pushes its bucket over the skew threshold and shares it with few other rows.
    The number of buckets is fixed, so counting them shuffles and collects very little data.
    """
    partitions = min(shuffle_partitions(df), _MAX_BUCKETS // _BUCKETS_PER_PARTITION)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(partitions * _BUCKETS_PER_PARTITION))
    sizes = dict(df.groupBy(bucket).count().collect())
    threshold = _fair_share(sum(sizes.values()), partitions, min_threshold)
    return bucket, {
        index: size / threshold for index, size in sizes.items() if size > threshold
    }
