"""Helpers for creating Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Unlike the default INT96, this type has min/max statistics, which let scans skip old ingestion runs.
TIMESTAMP_STATISTICS_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Results never depend on these settings; the library also works with a caller-provided session.
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **TIMESTAMP_STATISTICS_CONF,
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    Pass object store endpoints and credentials as standard ``spark.hadoop.*`` settings.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | None]
) -> SparkSession:
    """Create a session with the settings of ``spark`` plus ``overrides``. ``None`` resets a setting to its default."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if value is None:
            session.conf.unset(key)
        # All other Spark settings are application-level and cannot be set on a session.
        elif not key.startswith("spark.") or (
            key.startswith("spark.sql.") and session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns results in argument order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Each thread needs its own copy of the local properties, where Spark stores a running query's settings.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
