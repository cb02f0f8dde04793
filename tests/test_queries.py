"""Test named queries against their equivalent SQL run in DuckDB, where such SQL exists."""

from __future__ import annotations

import re

import pytest

from starmill.catalog import named_queries
from starmill.sqltext import has_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

# Expected row counts for queries without SQL that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "approx_unique_reviewers": 1,
    "approx_reviewer_quantiles": 10,
    "sampled_reviewer_distributions": 50,
    "model_scorecard": 4,
}

ALTERNATE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.caseSensitive": "true",
}

# Physical plan operators for cross joins, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_runs_on_empty_tables(spark, empty_folder, name):
    assert len(QUERIES[name](spark, empty_folder).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
