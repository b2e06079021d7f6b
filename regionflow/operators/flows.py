"""Build the flow table: migrants per route, with job openings at the origin and destination.

Both inputs are pre-aggregated, so the joins see one row per route and per place regardless of
skew in the raw data. Functions that take ``by`` compute a separate table for each value of those
columns, such as one per run or per day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.measures import (
    WORK_REASONS,
    is_work_reason,
    migration_pressure,
    volume_category,
)
from regionflow.operators.frames import rename_columns
from regionflow.operators.skew import lookup
from regionflow.schemas import REQUIRED_MOVE_COLUMNS, require_columns


@dataclass(frozen=True)
class GeoLevel:
    """Column names for one geographic level: place key, route endpoints and record endpoints."""

    place: str
    origin: str
    destination: str
    moved_from: str
    moved_to: str


STATES = GeoLevel(
    "state", "origin", "destination", "state_of_last_residence", "state_of_enumeration"
)
TOWNS = GeoLevel(
    "town_id", "origin_town_id", "dest_town_id", "origin_town_id", "dest_town_id"
)


def filter_reasons(
    moves: DataFrame,
    reasons: Sequence[str] = WORK_REASONS,
    column: str = "reason_for_migration",
) -> DataFrame:
    """Filter moves to the given ``reasons``; keep all moves if the reason column is missing."""
    return (
        moves.where(is_work_reason(column, reasons))
        if column in moves.columns
        else moves
    )


def routed_moves(moves: DataFrame, level: GeoLevel = STATES) -> DataFrame:
    """Drop moves with a null endpoint and rename the endpoints to the route column names."""
    valid = moves.where(
        F.col(level.moved_from).isNotNull() & F.col(level.moved_to).isNotNull()
    )
    return rename_columns(
        valid, {level.moved_from: level.origin, level.moved_to: level.destination}
    )


def route_totals(
    moves: DataFrame, by: Sequence[str] = (), level: GeoLevel = STATES
) -> DataFrame:
    """Sum ``migrants`` per directed route. Names are matched exactly and self-loops are kept."""
    routes = routed_moves(moves, level).groupBy(*by, level.origin, level.destination)
    return routes.agg(total("persons").alias("migrants"))


def work_routes(records: DataFrame, level: GeoLevel = STATES) -> DataFrame:
    """Compute :func:`route_totals` for the census records that are work moves."""
    return route_totals(filter_reasons(records), level=level)


def openings_by_state(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``job_openings`` per state: postings with a non-null title, even if it is empty."""
    by_state = postings.where("state IS NOT NULL").groupBy(*by, "state")
    return by_state.agg(F.count("title").alias("job_openings"))


def with_destination_openings(
    routes: DataFrame,
    openings: DataFrame,
    by: Sequence[str] = (),
    level: GeoLevel = STATES,
) -> DataFrame:
    """Add ``dest_job_openings``, null if the destination has no match in ``openings``."""
    renames = {level.place: level.destination, "job_openings": "dest_job_openings"}
    return lookup(routes, rename_columns(openings, renames), [*by, level.destination])


def with_origin_openings(
    routes: DataFrame,
    openings: DataFrame,
    by: Sequence[str] = (),
    level: GeoLevel = STATES,
) -> DataFrame:
    """Add ``origin_job_openings``, null if the origin has no match in ``openings``."""
    renames = {level.place: level.origin, "job_openings": "origin_job_openings"}
    return lookup(routes, rename_columns(openings, renames), [*by, level.origin])


def fill_missing_openings(flows: DataFrame) -> DataFrame:
    """Fill null openings with 0 for origins and destinations that have no matching postings."""
    fill_cols = [
        name
        for name in flows.columns
        if name in ("dest_job_openings", "origin_job_openings")
    ]
    return flows.fillna(0, subset=fill_cols)


def score_routes(
    routes: DataFrame,
    openings: DataFrame,
    by: Sequence[str] = (),
    level: GeoLevel = STATES,
) -> DataFrame:
    """Add openings at both endpoints, migration pressure and volume category to route totals."""
    return (
        routes.transform(with_destination_openings, openings, by, level)
        .transform(with_origin_openings, openings, by, level)
        .transform(fill_missing_openings)
        .select(
            "*",
            migration_pressure("migrants", "dest_job_openings").alias(
                "migration_pressure"
            ),
            volume_category("migrants").alias("volume_category"),
        )
    )


def sort_flows(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by migrants descending within ``by``, breaking ties by origin, then destination."""
    return flows.orderBy(*by, F.desc("migrants"), "origin", "destination")


def build_flows(postings: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the seven-column flow table from all ``moves``; use :func:`sort_flows` to order it."""
    require_columns(postings, ("state", "title"), "postings")
    require_columns(moves, REQUIRED_MOVE_COLUMNS, "migration records")
    return score_routes(route_totals(moves), openings_by_state(postings))
