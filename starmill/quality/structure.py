"""Schema inspection and validation for stored tables. No rows are read."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def describe_table(df: DataFrame) -> DataFrame:
    """Return the ``column_name`` and ``actual_type`` of each column, in schema order."""
    return _create_string_df(df, ("column_name", "actual_type"), df.dtypes)


def check_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return one row per column in either schema, with status ``missing``, ``extra``, ``mistyped`` or ``ok``.

    Names are case-sensitive; column order and nullability are ignored. ``passed`` is true only for ``ok``.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = dict(df.dtypes)
    rows = [
        (name, expected_types.get(name), actual_types.get(name))
        for name in expected_types | actual_types
    ]
    status = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("expected_type").isNull(), "extra")
        .when(F.col("actual_type") != F.col("expected_type"), "mistyped")
        .otherwise("ok")
    )
    report = _create_string_df(
        df, ("column_name", "expected_type", "actual_type"), rows
    )
    return report.withColumns({"status": status, "passed": status == "ok"})


def has_columns(df: DataFrame, expected: StructType) -> bool:
    """Return whether every expected column is present with the expected type."""
    return {(field.name, field.dataType.simpleString()) for field in expected} <= set(
        df.dtypes
    )


def _create_string_df(
    df: DataFrame, column_names: Sequence[str], rows: Sequence[Sequence[str | None]]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(column_names)
    }
    return df.sparkSession.createDataFrame(pa.table(columns))
