"""Local date conversion and refresh timestamp formatting.

Timestamps are stored as UTC in ``timestamp_ntz``. The session time zone is never applied, so
results are identical on every cluster, even within a daylight-saving gap.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column

# UTC offset and display label of the dashboards' time zone.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)
LOCAL_LABEL = "IST"

Time = ColumnOrName | datetime


def utc_time(time: Time) -> Column:
    """Return a timestamp column, or a literal for a ``datetime`` (assumed UTC if naive)."""
    if not isinstance(time, datetime):
        return as_column(time)
    if time.tzinfo:
        time = time.astimezone(UTC).replace(tzinfo=None)
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def local_day(time: Time, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Convert a UTC timestamp to a local date."""
    return (utc_time(time) + F.lit(offset)).cast("date")


def iso_stamp(time: Time) -> Column:
    """A UTC time like ``2026-04-30T20:30:00.000000``."""
    time = utc_time(time)
    seconds = F.extract(F.lit("second"), time).cast("string")
    day = time.cast("date").cast("string")
    return F.concat(
        day, F.lit("T"), _hour_and_minute(time), F.lit(":"), F.lpad(seconds, 9, "0")
    )


def badge_date(time: Time, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Format a UTC timestamp as a local date, e.g. ``01 May 2026``."""
    return F.date_format(local_day(time, offset), "dd MMM yyyy")


def refresh_stamp(
    time: Time, offset: timedelta = LOCAL_OFFSET, label: str = LOCAL_LABEL
) -> Column:
    """The local time like ``01 May 2026, 02:00 IST``."""
    time_of_day = _hour_and_minute(utc_time(time) + F.lit(offset))
    return F.concat(
        badge_date(time, offset), F.lit(", "), time_of_day, F.lit(f" {label}")
    )


def refresh_labels(
    time: Time, offset: timedelta = LOCAL_OFFSET, label: str = LOCAL_LABEL
) -> dict[str, Column]:
    """Return a timestamp's ``stamp`` and ``badge_date`` expressions for ``withColumns``."""
    return {
        "stamp": refresh_stamp(time, offset, label),
        "badge_date": badge_date(time, offset),
    }


def leading_date(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date; return null if missing, invalid or in year 0."""
    date_str = F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return date_str.try_cast("date")


def _hour_and_minute(time: Column) -> Column:
    return F.format_string("%02d:%02d", F.hour(time), F.minute(time))
