"""Small-file compaction: rewrite a table as fewer, clustered files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.gold import read_silver
from starmill.sources import filesystem
from starmill.sources.parquet import (
    COMPRESSION,
    LAYOUTS_DIR,
    VERSIONS_DIR,
    scan_parquet,
)
from starmill.sources.scratch import new_scratch_path

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    cluster_by: str = "product_id",
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a table to the new path ``target`` as sorted files of about ``file_bytes``, and read it back.

    Files cover disjoint ranges of ``cluster_by``, so lookups can skip most of them. Range partitioning also
    uses a hash of each row's source file and index, so a skewed value, even one with fully duplicate rows,
    spans several files instead of one oversized file. Silver with multiple versions or layouts becomes a plain table.
    """
    if filesystem.glob(spark, f"{source}/{{{VERSIONS_DIR},{LAYOUTS_DIR}}}"):
        snapshot_df = read_silver(spark, source)
        source = new_scratch_path(spark, "current")
        snapshot_df.write.parquet(source)
    df = scan_parquet(spark, source, merge=True)
    num_files = max(1, math.ceil(filesystem.get_size_bytes(spark, source) / file_bytes))
    (
        df.withColumn(
            "_origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        .repartitionByRange(num_files, cluster_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(cluster_by)
        .write.parquet(target, mode="errorifexists", compression=COMPRESSION)
    )
    return scan_parquet(spark, target, df.schema)
