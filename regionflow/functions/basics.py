"""Shared column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    addend = value if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(addend), F.lit(0))


def array_sum(numbers: ColumnOrName) -> Column:
    """Sum an array of non-null integers, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def ratio_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def descending_sort_key(value: ColumnOrName) -> Column:
    """Return an overflow-safe key that, sorted ascending, puts integers in descending order."""
    return F.bitwise_not(value)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string like ``-3`` or ``12.0`` as a bigint; return null for ``1,200`` or ``12.5``."""
    matches = F.regexp_extract_all(text, F.lit(r"\A *([+-]?[0-9]+)(?:\.0*)? *\z"))
    return F.get(matches, 0).try_cast("bigint")
