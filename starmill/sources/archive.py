"""Byte-for-byte Bronze archive of source files, with a manifest for integrity checks.

Files are not decoded or decompressed, so line endings, byte order marks and invalid UTF-8 are preserved. Each
file is one row, hashed by one task. Spark rejects files over 2 GB, so larger deliveries must be split.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas
from starmill.sources import filesystem
from starmill.sources.bronze import (
    LoadAlreadyLandedError,
    land_loads,
    list_landed_loads,
)
from starmill.sources.parquet import scan_parquet

FILE_KEY = ["load_id", "source_file"]

_CONTENTS, _MANIFEST = "contents", "manifest"


def archive_delivery(
    spark: SparkSession, source: str, store: str, load_id: int
) -> None:
    """Archive a file, or all files under a directory, as one load. Raise if the load has already landed.

    Files are identified by their path relative to ``source``. Following Spark's convention, names that start
    with a dot or an underscore are ignored.
    """
    if load_id in list_landed_loads(spark, store):
        raise LoadAlreadyLandedError([load_id])
    base_dir, file_sizes = filesystem.list_data_files(spark, source)
    relative_path = F.substr("path", F.lit(len(base_dir) + 1)).alias("source_file")
    non_empty_df = spark.read.load(
        source, format="binaryFile", recursiveFileLookup=True
    ).select(relative_path, "content")
    # Spark's readers skip empty files, so add them explicitly.
    empty_files = pa.table(
        {
            "source_file": pa.array(
                [file for file, size in file_sizes.items() if not size], pa.string()
            )
        }
    )
    files_df = non_empty_df.unionByName(
        spark.createDataFrame(empty_files).withColumn("content", F.lit(b""))
    )
    archive_files(files_df.withColumn("load_id", F.lit(load_id).cast("long")), store)


def archive_files(files_df: DataFrame, store: str) -> list[int]:
    """Archive rows of ``load_id``, ``source_file`` and binary ``content``, and return the landed load IDs.

    Each load's manifest is written to a separate partition and committed atomically with its contents.
    """
    part = F.col("part")
    exploded_df = files_df.withColumns(_integrity_columns()).withColumn(
        "part", F.explode(F.lit([_CONTENTS, _MANIFEST]))
    )
    archive_df = exploded_df.withColumn(
        "content", F.when(part == _CONTENTS, F.col("content"))
    )
    return land_loads(
        archive_df.select(*schemas.ARCHIVE.names), store, subfolders=["part"]
    )


def read_archived_files(spark: SparkSession, store: str) -> DataFrame:
    """Read the ``load_id``, ``source_file`` and ``content`` of every archived file."""
    return _read_part(spark, store, _CONTENTS).select(*FILE_KEY, "content")


def verify_archive(spark: SparkSession, store: str) -> DataFrame:
    """Recompute each archived file's size and checksum and validate them against the manifest.

    ``passed`` is false if either value differs, or if the file is missing from the contents or the manifest.
    """
    text = F.decode("content", "ISO-8859-1")
    line_ending_counts = {
        name: (F.length(text) - F.length(F.replace(text, F.lit(ending)))).cast("long")
        for name, ending in (("carriage_returns", "\r"), ("line_feeds", "\n"))
    }
    actual_df = read_archived_files(spark, store).withColumns(
        _integrity_columns() | line_ending_counts
    )
    integrity_struct = F.struct(*_integrity_columns())
    manifest_df = _read_part(spark, store, _MANIFEST).select(
        *FILE_KEY, integrity_struct.alias("promised")
    )
    joined_df = actual_df.select(
        *FILE_KEY, "byte_count", *line_ending_counts, "checksum"
    ).join(manifest_df, FILE_KEY, "full")
    return joined_df.withColumn(
        "passed", integrity_struct.eqNullSafe(F.col("promised"))
    ).drop("promised")


def restore_delivery(spark: SparkSession, store: str, folder: str, load_id: int) -> int:
    """Restore a load's original files to a new directory and return the file count.

    Executors write through Arrow, so ``folder`` must be on a shared disk, HDFS or an Arrow-supported object store.
    """
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    target_uri = folder if ":/" in folder else os.path.abspath(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(
                batch["source_file"].to_pylist(), batch["content"]
            ):
                if ".." in name.split("/"):
                    raise ValueError(f"{name} would lie outside {folder}")
                arrow_fs.create_dir(f"{root}/{name}".rpartition("/")[0])
                with arrow_fs.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["source_file"])

    files_df = read_archived_files(spark, store).filter(F.col("load_id") == load_id)
    return files_df.mapInArrow(write_files, "source_file string").count()


def _integrity_columns() -> dict[str, Column]:
    return {
        "byte_count": F.length("content").cast("long"),
        "checksum": F.sha2("content", 256),
    }


def _read_part(spark: SparkSession, store: str, part: str) -> DataFrame:
    return scan_parquet(spark, store, schemas.ARCHIVE).filter(F.col("part") == part)
