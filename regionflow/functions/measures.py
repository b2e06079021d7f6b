"""Domain metrics: migration pressure, volume bands, pay and distance."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column, is_finite

# Lowercase census reasons that count as work-related migration.
WORK_REASONS = ("work/employment", "business", "employment", "work")

# Minimum migrant counts for the high and medium volume bands.
HIGH_VOLUME = 1_000_000
MEDIUM_VOLUME = 300_000


def is_work_reason(
    reason: ColumnOrName, reasons: Sequence[str] = WORK_REASONS
) -> Column:
    """Check whether ``reason`` is in ``reasons``, ignoring case but without trimming whitespace."""
    return F.lower(reason).isin([name.lower() for name in reasons])


def round_scaled(value: ColumnOrName, digits: int = 2) -> Column:
    """Scale, round half to even and scale back, as NumPy does.

    ``round`` and ``bround`` use the decimal representation instead and return 1.02 for 203 / 200,
    whereas published reports contain 1.01.
    """
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def per_opening(
    migrants: ColumnOrName, openings: ColumnOrName, smoothing: int = 1
) -> Column:
    """Compute migrants per opening, adding ``smoothing`` to avoid division by zero."""
    return as_column(migrants) / (as_column(openings) + smoothing)


def migration_pressure(
    migrants: ColumnOrName, openings: ColumnOrName, smoothing: int = 1
) -> Column:
    """Compute migrants per opening, rounded to two decimal places."""
    return round_scaled(per_opening(migrants, openings, smoothing))


def volume_category(
    migrants: ColumnOrName, high: int = HIGH_VOLUME, medium: int = MEDIUM_VOLUME
) -> Column:
    """Classify a migrant count as ``high``, ``medium`` or ``low``; lower bounds are inclusive."""
    migrants = as_column(migrants)
    return (
        F.when(migrants >= high, "high")
        .when(migrants >= medium, "medium")
        .otherwise("low")
    )


def advertised_pay(
    low: ColumnOrName = "salary_min", high: ColumnOrName = "salary_max"
) -> Column:
    """Return the salary midpoint, or null unless the range is finite, positive and ordered."""
    low, high = as_column(low), as_column(high)
    return F.when((low > 0) & (low <= high) & is_finite(high), low / 2 + high / 2)


def map_point(x: str = "map_x", y: str = "map_y") -> Column:
    """Build a struct of ``x`` and ``y`` in kilometres, or null unless both are finite."""
    return F.when(
        is_finite(x) & is_finite(y), F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    )


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two :func:`map_point` values."""
    start, end = as_column(start), as_column(end)
    dx = start["x"] - end["x"]
    dy = start["y"] - end["y"]
    return F.sqrt(dx * dx + dy * dy)
