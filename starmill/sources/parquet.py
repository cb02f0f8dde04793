"""Readers and writers for plain, partitioned, bucketed and multi-schema Parquet tables."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.functions.names import quoted
from starmill.operators.cleaning import union_review_layouts
from starmill.session import shuffle_partitions, temporary_settings
from starmill.sources import filesystem

COMPRESSION = "snappy"

# Hash bucketing separates similar rows, so Snappy compresses them poorly.
_BUCKET_COMPRESSION = "zstd"

# Table subdirectories that a plain scan ignores: rows with other layouts (schemas), and later table versions.
LAYOUTS_DIR = "_layouts"
VERSIONS_DIR = "_versions"

# Partition column that streaming jobs use to write each micro-batch to its own directory.
MICRO_BATCH = "micro_batch"

# Marker file with the bucket count and the schema, since an empty table has no data file to infer it from.
_BUCKETS = "_BUCKETS"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its stored schema."""
    return scan_parquet(spark, table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver reviews table from a data directory."""
    return read_table(spark, data_dir, "reviews")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a source is a Parquet table rather than text files."""
    return path.endswith(".parquet") or (
        filesystem.find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    merge: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory with partition discovery.

    Without ``schema``, the schema is inferred from one file, or merged across all files if ``merge`` is set. An
    explicit schema also fixes the type and position of partition columns, and allows reading a table with no files.
    """
    if schema is None:
        return spark.read.parquet(path, mergeSchema=merge)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table, preserving their columns and types."""
    check_not_streaming_sink(df.sparkSession, path)
    if filesystem.exists(df.sparkSession, f"{path}/{VERSIONS_DIR}"):
        raise FileExistsError(
            f"{path} has been merged into, and its versions would hide the added rows"
        )
    df.write.mode("append").parquet(
        resolve_layout_path(df, path), compression=COMPRESSION
    )


def check_not_streaming_sink(spark: SparkSession, path: str) -> None:
    """Raise if the table is a streaming sink, since the stream and another writer would hide each other's rows."""
    if filesystem.glob(spark, f"{path}/{{_spark_metadata,{MICRO_BATCH}=*}}"):
        raise FileExistsError(f"{path} belongs to a stream")


def schema_fingerprint(schema: StructType) -> str:
    """Return a hash of the column names and types that is independent of column order."""
    columns = sorted((field.name, field.dataType.simpleString()) for field in schema)
    return hashlib.sha256(repr(columns).encode()).hexdigest()[:16]


def resolve_layout_path(df: DataFrame, path: str) -> str:
    """Return the write path for the schema of ``df``: the table root for the first layout, else a subdirectory."""
    spark = df.sparkSession
    fingerprint = schema_fingerprint(df.schema)
    data_file = filesystem.find_first_data_file(spark, path)
    is_root_layout = (
        not data_file
        or schema_fingerprint(scan_parquet(spark, data_file).schema) == fingerprint
    )
    return path if is_root_layout else f"{path}/{LAYOUTS_DIR}/{fingerprint}"


def scan_table_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a table as one DataFrame per layout, each with its stored schema."""
    layout_dirs = [
        subdir
        for subdir in filesystem.glob(spark, f"{path}/{LAYOUTS_DIR}/*")
        if filesystem.find_first_data_file(spark, subdir)
    ]
    return [
        scan_parquet(spark, directory).drop(MICRO_BATCH)
        for directory in (path, *layout_dirs)
    ]


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as the union of all its layouts, keeping every column."""
    return union_review_layouts(scan_table_layouts(spark, path))


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_by: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table, hash-bucketed on ``bucket_by``, and return a DataFrame that reads it back.

    Each task writes one file per bucket it has rows for, so ``df`` should be partitioned to match the buckets.
    The ``partition_by`` columns only allow partition pruning on the result; :func:`scan_bucketed` omits them.
    """
    spark = df.sparkSession
    schema_ddl = df.drop(*partition_by).schema.toNullable().toDDL()
    with _temporary_table_name(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, bucket_by).option(
            "compression", _BUCKET_COMPRESSION
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=filesystem.qualify_path(spark, path),
        )
    filesystem.write_marker(
        spark, f"{path}/{_BUCKETS}", json.dumps([num_buckets, schema_ddl])
    )
    return spark.read.schema(df.schema).parquet(path)


def scan_bucketed(spark: SparkSession, path: str, bucket_by: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` so that a join on ``bucket_by`` does not shuffle it."""
    num_buckets, schema_ddl = json.loads(
        filesystem.read_marker(spark, f"{path}/{_BUCKETS}")
    )
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"CLUSTERED BY ({quoted(bucket_by)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).alias("bucketed")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"spark_catalog.default.starmill_{uuid.uuid4().hex}"
    try:
        with temporary_settings(
            spark, {"spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1)}
        ):
            yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: str,
    dynamic_overwrite: bool = False,
) -> DataFrame:
    """Overwrite a table, partitioned on ``partition_by``, and return a DataFrame that reads it back.

    Rows are range-partitioned on the partition columns and ``cluster_by``, so a large partition is written by
    many tasks and a small one by a single task, and a lookup on ``cluster_by`` can skip most of each partition.
    With ``dynamic_overwrite``, only the partitions present in ``df`` are overwritten.
    """
    spark = df.sparkSession
    sort_columns = [*partition_by, cluster_by]
    (
        df.repartitionByRange(shuffle_partitions(spark), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
        .parquet(path, partitionBy=list(partition_by), compression=COMPRESSION)
    )
    return scan_parquet(spark, path, df.schema)
