"""Fallback handling for missing data sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame


class MissingSourceError(LookupError):
    """Raised when a source is missing and no fallback was provided."""


def source_or_fallback(
    available: bool,
    primary: Callable[[], DataFrame],
    fallback: DataFrame | None,
    what: str,
) -> DataFrame:
    """Return ``primary()`` if available, even when empty or malformed, otherwise ``fallback``."""
    if available:
        return primary()
    if fallback is None:
        raise MissingSourceError(f"{what} is missing and there is no fallback")
    return fallback
