"""Feed ingestion jobs: load raw record lines into Bronze batches and append them to Silver."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.drift import union_all
from starmill.operators.numbering import number_within_partitions, apply_run_offsets
from starmill.session import run_concurrently
from starmill.sources import batches, feed, filesystem, inference
from starmill.sources.lines import RUN_COLUMNS, read_lines, read_text_balanced
from starmill.sources.parquet import append_table, write_table
from starmill.sources.scratch import materialize

log = logging.getLogger(__name__)


def split_feed(
    spark: SparkSession,
    feed_path: str,
    bronze_path: str,
    batch_rows: int = batches.BATCH_ROWS,
    first_batch: int = batches.FIRST_BATCH,
    line_ending: str | None = None,
    maps: Collection[str] = (),
) -> DataFrame:
    """Split the parseable records of gzipped or plain feed files into numbered Parquet batches, preserving order.

    Files are processed in filename order. Each record key becomes a column, and the schema is inferred over
    the whole feed so that all its batches share it. ``maps`` lists the objects with dynamic keys to read as
    maps. Returns the new batches read back from storage. Bronze is append-only, so ``first_batch`` must be
    greater than every existing batch ID.
    """
    if conflicting_ids := [
        batch_id
        for batch_id, _ in batches.list_batches(spark, bronze_path)
        if batch_id >= first_batch
    ]:
        raise FileExistsError(
            f"{bronze_path} holds batches up to {conflicting_ids[-1]}; start after them"
        )
    lines_df = read_text_balanced(spark, feed_path, line_ending)
    parsed_df = number_within_partitions(feed.parse_accepted_records(lines_df))
    numbered_df, schema = run_concurrently(
        spark,
        lambda: apply_run_offsets(parsed_df, RUN_COLUMNS, "number"),
        lambda: inference.infer_record_schema(parsed_df, batches.BATCH_COLUMNS, maps),
    )
    batched_df = numbered_df.select(
        *batches.batch_columns(F.col("number"), batch_rows, first_batch), "record"
    )
    bronze_df = batches.write_batch_partitions(
        feed.apply_inferred_schema(batched_df, schema), bronze_path
    )
    return bronze_df.filter(F.col("batch_id") >= first_batch)


def quarantine_feed(
    spark: SparkSession, feed_path: str, quarantine_path: str
) -> DataFrame:
    """Quarantine the lines rejected by strict JSON parsing, with reasons, so that none is silently dropped."""
    return write_table(
        feed.get_rejected_lines(read_lines(spark, feed_path)), quarantine_path
    )


def profile_feed(
    spark: SparkSession, feed_path: str, report_path: str, maps: Collection[str] = ()
) -> DataFrame:
    """Profile a feed that has no declared schema and return the field profile.

    Writes the profile (``fields``) and a schema covering all records (``schema.json``) under ``report_path``.
    """
    records_df = feed.parse_json_records(read_lines(spark, feed_path, numbered=False))
    shapes_df = materialize(inference.count_value_shapes(records_df), "shapes")
    schema = inference.infer_schema_from_shapes(
        shapes_df, schemas.BRONZE_LINES.names, maps
    )
    filesystem.write_marker(spark, f"{report_path}/schema.json", schema.json())
    return write_table(inference.profile_fields(shapes_df), f"{report_path}/fields")


def append_batches(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    first: int = batches.FIRST_BATCH,
    last: int = batches.LAST_BATCH,
    allow_gaps: bool = False,
) -> None:
    """Append an inclusive range of batches to Silver unchanged, with one scan and write per layout.

    If a batch is missing and ``allow_gaps`` is not set, the preceding batches are appended and
    :class:`MissingBatchError` is raised, so the job can resume from there. This is not idempotent: rerunning
    a range appends duplicates. The batch stream avoids that.
    """
    batch_ids = range(first, last + 1)
    layout_dfs = batches.read_batch_layouts(spark, bronze_path, batch_ids)
    existing_ids_df = union_all(*(df.select("batch_id") for df in layout_dfs))
    missing_id = (
        None if allow_gaps else batches.first_missing_batch(existing_ids_df, batch_ids)
    )
    if missing_id is not None:
        layout_dfs = batches.read_batch_layouts(
            spark, bronze_path, range(first, missing_id)
        )
    for df in layout_dfs:
        append_table(df, silver_path)
    if missing_id is not None:
        raise batches.MissingBatchError(missing_id)
    log.info("appended batches %d to %d to %s", first, last, silver_path)
