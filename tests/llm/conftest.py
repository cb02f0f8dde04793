"""Fixtures for the edge case and empty corpora that every operator must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from starmill.sources.scratch import materialize
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return materialize(
        with_conflicting_columns(documents(spark, edge_case_rows())).repartition(3),
        "odd",
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, []), "empty")
