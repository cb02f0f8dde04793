"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starmill import schemas

INGESTION_TIMESTAMP = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)

# A synthetic review that passes all validation rules; tests override only the fields under test.
DEFAULT_REVIEW = {
    "marketplace": "US",
    "customer_id": "c1",
    "product_id": "000000001X",
    "product_parent": "p1",
    "product_title": "A Title",
    "product_category": "Books",
    "star_rating": 5,
    "helpful_votes": 0,
    "total_votes": 0,
    "vine": "N",
    "verified_purchase": "Y",
    "review_headline": "Fine",
    "review_body": "A fine book.",
    "review_date": "2020-01-05",
}


def sample_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def silver(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a Silver DataFrame from per-row overrides of ``DEFAULT_REVIEW``. Pass review dates as ISO strings."""
    records = [
        {
            **DEFAULT_REVIEW,
            "review_id": f"r{i}",
            "ingestion_timestamp": INGESTION_TIMESTAMP,
            **row,
        }
        for i, row in enumerate(rows)
    ]
    parsed_records = [
        {**row, "review_date": day(row["review_date"])} for row in records
    ]
    return table(spark, schemas.SILVER, parsed_records)


def loads(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a Bronze loads DataFrame from per-row overrides of ``DEFAULT_REVIEW``."""
    defaults = {name: str(value) for name, value in DEFAULT_REVIEW.items()} | {
        "load_id": 1,
        "landed_at": INGESTION_TIMESTAMP,
    }
    return table(
        spark,
        schemas.BRONZE_LOADS,
        ({**defaults, "review_id": f"n{i}", **row} for i, row in enumerate(rows)),
    )


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_rows_equal(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], list(
            map(repr, row)
        )

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right and type(left) is type(right)

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} differs from {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def snapshot_files(directory: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under a directory, so tests can assert that nothing changed."""
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    row_counts = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return list(row_counts.values())


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a UTF-8 file, gzipped if the suffix is ``.gz``, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_reviews_tsv(path: Path, rows: Iterable[Mapping]) -> str:
    """Write a TSV file of reviews from per-row overrides of ``DEFAULT_REVIEW``."""
    records = (
        {**DEFAULT_REVIEW, "review_id": f"{path.stem}-{i}", **row}
        for i, row in enumerate(rows)
    )
    tsv_rows = (
        ["" if row[name] is None else str(row[name]) for name in schemas.REVIEW_COLUMNS]
        for row in records
    )
    return write_lines(path, map("\t".join, [schemas.REVIEW_COLUMNS, *tsv_rows]))
