"""Read and write numbered Bronze batches of feed records."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.arithmetic import trunc_div
from starmill.operators.drift import union_all, union_batches
from starmill.operators.numbering import add_global_row_numbers
from starmill.sources import filesystem
from starmill.sources.parquet import (
    COMPRESSION,
    schema_fingerprint,
    scan_parquet,
    scan_table_layouts,
)

# Records per batch, and the range of batches that is appended to Silver by default.
BATCH_ROWS = 100_000
FIRST_BATCH = 1
LAST_BATCH = 89

BATCH_COLUMNS = ("batch_id", "record_no")

# A batch is a partition directory such as batch_id=7, or a single file such as batch_007.parquet.
_BATCH_PATH_PATTERN = r".*/batch_(?:id=)?(-?[0-9]+)(?:\.parquet)?(?:/[^/]*)?$"


class MissingBatchError(Exception):
    """Raised when a batch in the requested range has no rows."""

    def __init__(self, batch_id: int):
        self.batch_id = batch_id
        super().__init__(f"batch {batch_id} is missing")


def batch_columns(
    row_number: Column, batch_rows: int = BATCH_ROWS, first: int = FIRST_BATCH
) -> tuple[Column, Column]:
    """Derive ``batch_id`` (starting at ``first``) and ``record_no`` (starting at 1) from a 1-based row number."""
    if batch_rows < 1:
        raise ValueError("a batch holds at least one record")
    offset = row_number - 1
    return (trunc_div(offset, batch_rows) + first).alias("batch_id"), (
        offset % batch_rows + 1
    ).alias("record_no")


def write_batch_partitions(batched_df: DataFrame, path: str) -> DataFrame:
    """Write ``batch_id`` partitions using dynamic partition overwrite, and read the whole table back.

    Consecutive records are already colocated, so no shuffle is needed to keep the file count per batch low.
    """
    spark = batched_df.sparkSession
    filesystem.make_folder(spark, path)
    writer = batched_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("batch_id").parquet(path, compression=COMPRESSION)
    return scan_parquet(spark, path, batched_df.schema)


def write_batches(
    rows: DataFrame, path: str, order_by: Sequence[str], batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Write ``rows`` in fixed-size batches, ordered by a unique sort key. The last batch may be smaller."""
    numbered_df = add_global_row_numbers(rows, order_by, "_number")
    batched_df = numbered_df.select(
        *batch_columns(F.col("_number"), batch_rows), "*"
    ).drop("_number")
    return write_batch_partitions(batched_df, path)


def list_batches(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Return ``(batch_id, path)`` for each batch directory or file, sorted by ID."""
    matches = (
        (re.search(_BATCH_PATH_PATTERN, batch_path), batch_path)
        for batch_path in filesystem.glob(spark, f"{path}/batch_*")
    )
    return sorted((int(match[1]), batch_path) for match, batch_path in matches if match)


def read_batch_layouts(
    spark: SparkSession, path: str, batch_ids: range | None = None
) -> list[DataFrame]:
    """Read existing batches, optionally filtered to ``batch_ids``, as one DataFrame per stored schema.

    ``path`` contains numbered directories or files, or is a single table with a ``batch_id`` column.
    """
    if stored_batches := list_batches(spark, path):
        selected_paths = [
            batch_path
            for batch_id, batch_path in stored_batches
            if batch_ids is None or batch_id in batch_ids
        ]
        layout_dfs = read_by_layout(spark, selected_paths or [stored_batches[0][1]])
    else:
        layout_dfs = scan_table_layouts(spark, path)
    if batch_ids is None:
        return layout_dfs
    return [
        df.filter(F.col("batch_id").between(batch_ids.start, batch_ids.stop - 1))
        for df in layout_dfs
    ]


def scan_batches(
    spark: SparkSession, path: str, batch_ids: range | None = None
) -> DataFrame:
    """Union the results of :func:`read_batch_layouts` by column name, widening types where they differ."""
    return union_batches(*read_batch_layouts(spark, path, batch_ids))


def read_by_layout(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read batches grouped by schema, preserving stored types. Adjacent batches that only add columns are merged."""
    dfs_by_schema = defaultdict(list)
    for df in _read_with_schema_merge(spark, paths):
        dfs_by_schema[schema_fingerprint(df.schema)].append(df)
    return [union_all(*dfs) for dfs in dfs_by_schema.values()]


def _read_with_schema_merge(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Read ``paths`` in one scan if their schemas merge; otherwise bisect recursively, down to individual files."""
    try:
        df = spark.read.parquet(*paths, mergeSchema=True)
    except Exception as error:
        paths = (
            paths if len(paths) > 1 else filesystem.glob(spark, f"{paths[0]}/*.parquet")
        )
        if len(paths) < 2 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        middle = len(paths) // 2
        return _read_with_schema_merge(spark, paths[:middle]) + _read_with_schema_merge(
            spark, paths[middle:]
        )
    fallback_columns = ["batch_id"] if "batch_id" in df.columns else []
    return [
        df.withColumn("batch_id", F.coalesce(batch_id_from_path(), *fallback_columns))
    ]


def batch_id_from_path() -> Column:
    """Extract the batch ID from each row's source file or directory name."""
    return F.regexp_extract("_metadata.file_path", _BATCH_PATH_PATTERN, 1).try_cast(
        "long"
    )


def first_missing_batch(batches_df: DataFrame, batch_ids: range) -> int | None:
    """Return the first ID in ``batch_ids`` with no rows in ``batches_df``, or None if all are present."""
    present_ids = {
        row.batch_id for row in batches_df.select("batch_id").distinct().collect()
    }
    return next(
        (batch_id for batch_id in batch_ids if batch_id not in present_ids), None
    )


def scan_batch_range(
    spark: SparkSession, path: str, first: int = FIRST_BATCH, last: int = LAST_BATCH
) -> DataFrame:
    """Read an inclusive range of batches, all of which must exist."""
    batch_ids = range(first, last + 1)
    batches_df = scan_batches(spark, path, batch_ids)
    if (missing_id := first_missing_batch(batches_df, batch_ids)) is not None:
        raise MissingBatchError(missing_id)
    return batches_df
