"""Schemas for the input tables and output files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_UTC_TIME = TimestampNTZType()


def _struct(*bases: StructType, **fields: DataType) -> StructType:
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


POSTINGS = _struct(
    title=_STRING,
    company=_STRING,
    location=_STRING,
    state=_STRING,
    category=_STRING,
    salary_min=_DOUBLE,
    salary_max=_DOUBLE,
    created=_STRING,
    url=_STRING,
)

MOVES = _struct(
    state_of_last_residence=_STRING,
    state_of_enumeration=_STRING,
    reason_for_migration=_STRING,
    persons=_LONG,
    males=_LONG,
    females=_LONG,
)
HEAD_COUNTS = ("persons", "males", "females")
REQUIRED_MOVE_COLUMNS = ("state_of_last_residence", "state_of_enumeration", "persons")

FLOWS = _struct(
    origin=_STRING,
    destination=_STRING,
    migrants=_LONG,
    dest_job_openings=_LONG,
    origin_job_openings=_LONG,
    migration_pressure=_DOUBLE,
    volume_category=_STRING,
)

CATEGORY_COUNTS = _struct(state=_STRING, category=_STRING, count=_LONG)

SUMMARY = _struct(
    total_job_openings=_LONG,
    total_migration_routes=_LONG,
    total_migrants=_LONG,
    states_covered=_LONG,
)

REPORT = _struct(
    generated_at=_STRING,
    summary=SUMMARY,
    migration_flows=ArrayType(FLOWS),
    job_openings_by_state=ArrayType(CATEGORY_COUNTS),
)

TABLES = {
    "api_pages": _struct(
        run_id=_LONG,
        state=_STRING,
        page=_INT,
        fetched_at=_UTC_TIME,
        status=_INT,
        body=_STRING,
    ),
    "census_files": _struct(file_id=_LONG, received_at=_UTC_TIME, content=_STRING),
    "dashboard_pages": _struct(page_id=_LONG, site_id=_LONG, html=_STRING),
    "fallback_postings": POSTINGS,
    "fallback_routes": _struct(origin=_STRING, destination=_STRING, persons=_LONG),
    "job_postings": _struct(
        POSTINGS, sighting_id=_LONG, fetched_at=_UTC_TIME, landed_at=_UTC_TIME
    ),
    "migration_records": _struct(
        MOVES, origin_town_id=_LONG, dest_town_id=_LONG, received_on=DateType()
    ),
    "refresh_runs": _struct(
        run_id=_LONG,
        site_id=_LONG,
        started_at=_UTC_TIME,
        has_credentials=_BOOLEAN,
        file_id=_LONG,
    ),
    "report_files": _struct(
        report_id=_LONG, site_id=_LONG, saved_at=_UTC_TIME, body=_STRING
    ),
    "search_states": _struct(
        state=_STRING, requested=_BOOLEAN, map_x=_DOUBLE, map_y=_DOUBLE
    ),
    "towns": _struct(
        town_id=_LONG,
        location=_STRING,
        state=_STRING,
        population=_LONG,
        map_x=_DOUBLE,
        map_y=_DOUBLE,
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Fail fast with :class:`MissingColumnsError` if ``df`` lacks any of ``required_cols``."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name}: missing required columns {', '.join(missing_cols)}"
        )
