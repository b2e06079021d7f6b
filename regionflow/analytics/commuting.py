"""Job supply within commuting distance, using the two-step floating catchment area method.

Towns are densely clustered, so enumerating every pair within the radius would be quadratic.
Instead, grid cells are subdivided into *patches*, with finer patches in denser cells. Patch pairs
that are entirely within the radius use pre-aggregated totals. Point-to-point distances are only
computed for patch pairs that straddle the radius.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import is_finite, total
from regionflow.operators.flows import filter_reasons
from regionflow.operators.frames import union_by_name
from regionflow.operators.skew import lookup, salted_join
from regionflow.operators.towns import DESTINATION, town_openings
from regionflow.workspace import materialize

COMMUTE_KM = 25.0

_POINT_COLUMNS = ["map_x", "map_y"]
# Cell indices are clamped to this magnitude. Outliers share the outermost cell, so no pair is lost.
_MAX_CELL_INDEX = 1e15


def job_access(
    towns: DataFrame,
    postings: DataFrame,
    records: DataFrame,
    radius_km: float = COMMUTE_KM,
) -> DataFrame:
    """Count the towns, openings and work migrants under ``radius_km`` from each geocoded town.

    ``job_access`` sums each nearby town's openings divided by one plus the workers in its own
    catchment. If geocoded towns share a location name, the smallest id is assigned the openings.
    """
    geocoded = towns.where(is_finite("map_x") & is_finite("map_y"))
    canonical_towns = geocoded.groupBy("location").agg(
        F.min("town_id").alias("town_id")
    )
    arrivals = (
        filter_reasons(records).where("persons > 0").groupBy(DESTINATION).sum("persons")
    )
    points = (
        geocoded.join(town_openings(canonical_towns, postings), "town_id", "left")
        .join(arrivals.toDF("town_id", "migrants"), "town_id", "left")
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.count("*").alias("towns"),
            total("job_openings").alias("openings"),
            total("migrants").alias("migrants"),
        )
    )
    index = _Reach.of(materialize(points), radius_km)
    nearby = materialize(index.sums(index.points, ["towns", "openings", "migrants"]))
    openings_per_worker = F.col("openings") / (F.col("nearby_migrants") + 1)
    supply = index.points.where("openings > 0").join(nearby, "point")
    supply = materialize(supply.withColumn("share", openings_per_worker))
    access = index.sums(supply, ["share"]).toDF("point", "job_access")
    by_point = index.points.select("point", *_POINT_COLUMNS).join(nearby, "point")
    by_point = by_point.join(access, "point", "left").fillna(0, "job_access")
    return lookup(
        geocoded.select("town_id", *_POINT_COLUMNS), by_point, _POINT_COLUMNS
    ).drop("point", *_POINT_COLUMNS)


@dataclass(frozen=True)
class _Reach:
    """Spatial index of ``points`` (with id and patch) and patch ``pairs`` that may be in range."""

    points: DataFrame
    pairs: DataFrame
    km: float

    @classmethod
    def of(cls, points: DataFrame, km: float) -> "_Reach":
        # Division by a power of two is exact, so points in range are at most one cell apart.
        cell_size = 2.0 ** math.ceil(math.log2(km))
        cell = F.struct(
            *[_cell_index(name, cell_size).alias(name) for name in _POINT_COLUMNS]
        )
        gridded = points.withColumn("square", cell)
        cells = gridded.groupBy("square").agg(
            _bounding_box(), F.ceil(F.count("*") ** 0.35).alias("cuts")
        )
        patch = F.struct(
            "square", *[_strip_index(name).alias(name) for name in _POINT_COLUMNS]
        ).alias("patch")
        point_id = F.monotonically_increasing_id().alias("point")
        indexed = lookup(gridded, cells, ["square"]).select(
            point_id, patch, *points.columns
        )
        indexed = materialize(indexed)

        patches = materialize(indexed.groupBy("patch").agg(_bounding_box()))
        x, y = (F.col("other.square")[name] for name in _POINT_COLUMNS)
        neighbour_cells = [
            F.struct((x + dx).alias("map_x"), (y + dy).alias("map_y"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
        ]
        right = patches.toDF("other", "other_box")
        right = right.withColumn("square", F.explode(F.array(*neighbour_cells)))
        left = patches.withColumn("square", F.col("patch.square"))
        min_dist_sq, max_dist_sq = _squared_distance_bounds(
            F.col("box"), F.col("other_box")
        )
        pairs = salted_join(left, right, "square", salt_by="patch").where(
            min_dist_sq < km * km
        )
        is_fully_in_range = (max_dist_sq < km * km).alias("is_whole")
        return cls(
            indexed, materialize(pairs.select("patch", "other", is_fully_in_range)), km
        )

    def sums(self, sources: DataFrame, measures: list[str]) -> DataFrame:
        """Sum ``measures`` into ``nearby_*`` for each ``point`` that has ``sources`` in range."""
        sums = [F.sum(name).alias(name) for name in measures]
        sources = sources.select("patch", *_POINT_COLUMNS, *measures).toDF(
            "other", "x", "y", *measures
        )
        patch_totals = sources.groupBy("other").agg(*sums)
        interior = lookup(
            self.pairs.where("is_whole"), patch_totals, ["other"], "inner"
        )
        targets = self.points.select("point", "patch", *_POINT_COLUMNS)
        interior_matches = lookup(
            targets, interior.groupBy("patch").agg(*sums), ["patch"], "inner"
        )

        boundary = lookup(self.pairs.where("NOT is_whole"), sources, ["other"], "inner")
        dx = F.col("map_x") - F.col("x")
        dy = F.col("map_y") - F.col("y")
        boundary_matches = lookup(targets, boundary, ["patch"], "inner").where(
            dx * dx + dy * dy < self.km * self.km
        )
        point_totals = (
            union_by_name(interior_matches, boundary_matches)
            .groupBy("point")
            .agg(*sums)
        )
        return point_totals.toDF("point", *[f"nearby_{name}" for name in measures])


def _cell_index(axis: str, cell_size: float) -> Column:
    max_index = F.lit(_MAX_CELL_INDEX)
    return F.floor(F.greatest(F.least(F.col(axis) / cell_size, max_index), -max_index))


def _bounding_box() -> Column:
    """Aggregate points into a bounding box with ``low`` and ``high`` bounds per axis."""
    bounds = [
        F.struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a)
        for a in _POINT_COLUMNS
    ]
    return F.struct(*bounds).alias("box")


def _strip_index(axis: str) -> Column:
    """Return a point's bin index among ``cuts`` equal-width bins of its cell's ``box``."""
    bounds = F.col("box")[axis]
    fraction = F.try_divide(F.col(axis) - bounds["low"], bounds["high"] - bounds["low"])
    return F.least(F.floor(fraction * F.col("cuts")), F.col("cuts") - 1)


def _squared_distance_bounds(
    left_box: Column, right_box: Column
) -> tuple[Column, Column]:
    """Return the minimum and maximum squared distance between two bounding boxes.

    Rounding is monotonic, so the bounds also hold for point distances computed with doubles.
    """
    min_dist_sq, max_dist_sq = F.lit(0.0), F.lit(0.0)
    for axis in _POINT_COLUMNS:
        left, right = left_box[axis], right_box[axis]
        gap = F.greatest(
            left["low"] - right["high"], right["low"] - left["high"], F.lit(0.0)
        )
        span = F.greatest(left["high"] - right["low"], right["high"] - left["low"])
        min_dist_sq = min_dist_sq + gap * gap
        max_dist_sq = max_dist_sq + span * span
    return min_dist_sq, max_dist_sq
