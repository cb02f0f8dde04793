"""Shared pytest fixtures for the Spark session, query plan capture and sample data."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starmill.session import build_session, temporary_settings
from tests import samples
from tests.helpers import physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the input columns of each shuffle in the plans of subsequent table writes."""
    return _capture_plan_matches(monkeypatch, r"\) Exchange\nInput \[\d+\]: (.*)")


@pytest.fixture
def scans(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, str]]:
    """Capture the columns and location of each Parquet scan in the plans of subsequent table writes."""
    return _capture_plan_matches(
        monkeypatch,
        r"\) Scan parquet.*\nOutput \[\d+\]: (.*)\n(?:.+\n)*?Location: (.*)",
    )


def _capture_plan_matches(monkeypatch: pytest.MonkeyPatch, pattern: str) -> list:
    matches = []

    def with_plan_capture(write_method: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            matches.extend(re.findall(pattern, physical_plan(writer._df)))
            write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return matches


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge cases: nulls, duplicates, ties and extreme values."""
    return samples.write_sample_tables(tmp_path_factory.mktemp("awkward"), rows=900)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    return samples.write_sample_tables(tmp_path_factory.mktemp("empty"), rows=0)
