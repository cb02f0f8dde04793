"""Read text as one row per line, from plain or gzipped files or from a Parquet table of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.numbering import add_row_numbers
from starmill.session import clone_session, shuffle_partitions
from starmill.sources import filesystem
from starmill.sources.parquet import is_parquet, scan_parquet

# Columns that identify and order runs (chunks of consecutive lines).
RUN_COLUMNS = ("source_file", "block_start", "run")

_RUN_BITS = 16
_MIN_SPLIT_BYTES = 1024 * 1024

# The lower 33 bits of monotonically_increasing_id() hold the row index within its partition.
_ROW_INDEX_MASK = 2**33 - 1

# A gzipped file up to this size costs no more to process than one split of an uncompressed file.
_ARCHIVE_BYTES_PER_TASK = 32 * 1024 * 1024


def read_text(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read UTF-8 files as ``line_text`` rows, in runs of at most 2**16 lines ordered by ``position``.

    Lines are split on LF or CRLF by default, or exactly on ``line_ending`` if given.
    """
    return (
        _scan_text(spark, path, line_ending)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            _line_text(line_ending),
        )
        .withColumn("run", F.shiftright("position", _RUN_BITS))
    )


def read_text_with_header_flag(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read ``line_text`` as in :func:`read_text`, with ``line_no`` 1 for each file's first line and null otherwise.

    This takes one scan and no shuffle. No two files share a partition, so a file's first line is the first row
    of the partition that starts at byte 0.
    """
    total_bytes = sum(
        filesystem.get_size_bytes(spark, matched_path)
        for matched_path in filesystem.glob(spark, path)
    )
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism, _MIN_SPLIT_BYTES
    )
    split_bytes = str(min(bytes_per_core, spark._jconf.filesMaxPartitionBytes()))
    one_file_per_task_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": None,
    }
    # A scan is partitioned using the config of the session that created it, regardless of which session runs it.
    text_df = _scan_text(
        clone_session(spark, one_file_per_task_conf), path, line_ending
    )
    is_first_in_partition = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    )
    line_no = F.when(
        is_first_in_partition & (F.col("_metadata.file_block_start") == 0), 1
    )
    caller_session_df = spark.sql("SELECT 0 AS line_no, '' AS line_text LIMIT 0")
    return caller_session_df.union(text_df.select(line_no, _line_text(line_ending)))


def read_text_balanced(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Distribute the runs from :func:`read_text` evenly across partitions, keeping each intact and ordered.

    Gzip is not splittable, so one task decompresses a whole file. If a gzipped file is large enough to cause
    skew, the lines are repartitioned so the whole cluster can parse them; other sources need no shuffle.
    """
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    gzip_bytes = F.when(F.col("path").endswith(".gz"), F.col("length"))
    max_gzip_bytes, total_bytes = files_df.agg(
        F.max(gzip_bytes), F.sum("length")
    ).first()
    lines_df = read_text(spark, path, line_ending)
    if max_gzip_bytes and max_gzip_bytes > min(
        _ARCHIVE_BYTES_PER_TASK, 2 * total_bytes / shuffle_partitions(spark)
    ):
        lines_df = lines_df.repartition(*RUN_COLUMNS).sortWithinPartitions(
            *RUN_COLUMNS, "position"
        )
    return lines_df.drop("position")


def read_lines(
    spark: SparkSession,
    path: str,
    numbered: bool = True,
    line_ending: str | None = None,
) -> DataFrame:
    """Read a Parquet table of lines as is, or text files as ``source_file``, ``line_no`` and ``line_text``.

    Numbering lines materializes one intermediate table, which also restores parallelism after single-task
    gzip decompression. Pass ``numbered=False`` if only the text is needed.
    """
    if is_parquet(spark, path):
        return scan_parquet(spark, path)
    lines_df = read_text(spark, path, line_ending)
    if not numbered:
        return lines_df.select("source_file", "line_text")
    lines_df = add_row_numbers(
        lines_df, RUN_COLUMNS, "line_no", restart_by=["source_file"]
    )
    return lines_df.select("source_file", "line_no", "line_text")


def _scan_text(spark: SparkSession, path: str, line_ending: str | None) -> DataFrame:
    return spark.read.text(path, lineSep=line_ending or "\n", recursiveFileLookup=True)


def _line_text(line_ending: str | None) -> Column:
    line = F.col("value")
    without_trailing_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return (line if line_ending else without_trailing_cr).alias("line_text")
