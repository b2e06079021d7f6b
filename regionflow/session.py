"""Spark session creation and configuration helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The only setting that affects results: keep the last value of a duplicate JSON key. Without it,
# Spark treats the whole document as malformed.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed partitions and use a shuffled hash join when runtime sizes allow.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Avoid the sort-based fallback when aggregating sketches over a few thousand groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Let iterative algorithms reuse generated code across iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using ``local_cores`` threads if set or else the submitted master."""
    conf = REQUIRED_SETTINGS | RECOMMENDED_SETTINGS
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf.update(settings or {})
    return SparkSession.builder.appName("regionflow").config(map=conf).getOrCreate()


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def apply_required_settings(spark: SparkSession) -> None:
    """Apply any unset required settings to a session not created by :func:`build_session`."""
    for name, value in get_unset_defaults(spark, REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads to improve core utilisation, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
