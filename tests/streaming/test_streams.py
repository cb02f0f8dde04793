"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.cleaning import loads_to_silver
from starmill.operators.marts import MARTS, REVIEWERS
from starmill.plans.refresh import upsert_silver
from starmill.sources.batches import write_batch_partitions
from starmill.sources.bronze import land_loads
from starmill.sources.parquet import append_table, read_table, scan_parquet, scan_table
from starmill.sources.versioned import read_current
from starmill.sqltext import load_sql
from starmill.streaming import ingest, monitoring
from starmill.streaming.marts import maintain_mart
from starmill.streaming.runner import Stream
from tests.helpers import assert_matches_sql, assert_rows_equal, loads

SINGLE_BATCH_FILTERS = ["true"]
INCREMENTAL_BATCH_FILTERS = ["load_id <= 1", "load_id = 2", "false", "load_id >= 3"]


@pytest.fixture
def stream(spark, tmp_path) -> Stream:
    return Stream(
        spark, *(str(tmp_path / name) for name in ("source", "target", "checkpoint"))
    )


class FailBeforeCommitStream(Stream):
    """A stream that fails after writing a micro-batch but before committing it to the checkpoint."""

    def each_batch(self, rows, write, **options):
        def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            write(batch_df, batch_id)
            raise OSError("made to fail")

        return super().each_batch(rows, write_and_fail, **options)


def run(
    job, stream: Stream, rows: DataFrame, batch_filters: list[str], crash: bool = False
) -> None:
    """For each filter, land the matching loads and restart ``job``; ``crash`` injects a failed attempt first."""
    for batch_filter in batch_filters:
        if land_loads(rows.filter(batch_filter), stream.source) and crash:
            with pytest.raises(StreamingQueryException, match="made to fail"):
                job(FailBeforeCommitStream(**vars(stream))).awaitTermination()
        job(stream).awaitTermination()


@pytest.mark.parametrize("declared", [True, False])
def test_ingests_batches_into_silver_exactly_once(
    spark, stream, awkward_folder, declared
):
    batches_df = read_table(spark, awkward_folder, "feed_batches")
    for batch_filter in ("batch_id < 3", "batch_id >= 3", "false"):
        write_batch_partitions(batches_df.filter(batch_filter), stream.source)
        ingest.ingest_new_batches(
            replace(stream, max_files=2), batches_df.schema if declared else None
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(stream.target).select(*batches_df.columns), batches_df
    )


def test_single_file_batch_id_is_parsed_from_filename(spark, stream):
    Path(stream.source).mkdir()
    pq.write_table(pa.table({"review_id": ["r"]}), f"{stream.source}/batch_007.parquet")
    ingest.ingest_new_batches(stream).awaitTermination()
    assert_rows_equal(scan_table(spark, stream.target), [("r", 7)])


def test_bronze_to_silver_casts_loads_incrementally(spark, stream, awkward_folder):
    run(
        ingest.bronze_to_silver,
        stream,
        read_table(spark, awkward_folder, "bronze_reviews"),
        ["false", *INCREMENTAL_BATCH_FILTERS],
    )
    silver_df = spark.read.parquet(stream.target).filter(
        F.col("ingestion_timestamp").isNotNull()
    )
    expected_sql = f"SELECT * EXCLUDE (landed_at) FROM ({load_sql('typed_loads')})"
    assert_matches_sql(
        silver_df.drop("ingestion_timestamp"), expected_sql, awkward_folder
    )


def test_stream_started_on_empty_source_processes_first_load(spark, stream):
    Path(stream.source).mkdir()
    query = ingest.bronze_to_silver(replace(stream, interval="100 milliseconds"))
    try:
        land_loads(loads(spark, [{"load_id": 7}]), stream.source)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        spark.read.parquet(stream.target).select("review_id", "load_id"), [("n0", 7)]
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_incremental_mart_matches_full_rebuild(spark, stream, awkward_folder, mart):
    bronze_df = read_table(spark, awkward_folder, "bronze_reviews")
    run(
        partial(maintain_mart, mart=mart),
        stream,
        bronze_df,
        INCREMENTAL_BATCH_FILTERS,
        crash=mart is REVIEWERS,
    )
    assert_rows_equal(
        read_current(spark, stream.target, mart.key),
        mart.compute(loads_to_silver(bronze_df)),
    )


@pytest.mark.parametrize(
    ("waves", "crash"),
    [(SINGLE_BATCH_FILTERS, False), (INCREMENTAL_BATCH_FILTERS, True)],
)
def test_deduplication_keeps_first_record_per_review_id(spark, stream, waves, crash):
    rows = [("a", 3, "1"), ("a", 1, "5"), ("a", 1, "5"), ("A", 2, "x"), ("A", 3, "1")]
    rows += [(None, 1, "5"), ("", 3, None)]
    bronze_df = loads(
        spark, [dict(zip(("review_id", "load_id", "star_rating"), row)) for row in rows]
    )
    run(ingest.distinct_reviews, stream, bronze_df, waves, crash)
    deduplicated_df = scan_parquet(
        spark, stream.target, schemas.FIRST_DELIVERIES
    ).select("review_id", "load_id", "star_rating")
    assert_rows_equal(deduplicated_df, [("a", 1, "5"), ("A", 2, "x"), ("", 3, None)])


@pytest.mark.parametrize(
    ("waves", "crash"),
    [(SINGLE_BATCH_FILTERS, False), (INCREMENTAL_BATCH_FILTERS, True)],
)
def test_alerts_once_per_product_on_first_threshold_breach(spark, stream, waves, crash):
    rating_histories = {
        "recovers": ["1" * 4 + "5" * 12, "5" * 40, "1" * 40],
        "slowly": ["1" * 14 + "x", "", "5"],
        "just below": ["5" * 13, "1" * 4, ""],
        None: ["1" * 20, "", ""],
    }
    rows = [
        {"product_id": product_id, "load_id": load_id, "star_rating": rating}
        for product_id, history in rating_histories.items()
        for load_id, ratings in enumerate(history, 1)
        for rating in ratings
    ]
    run(monitoring.rejection_alerts, stream, loads(spark, rows), waves, crash)
    alerts_df = scan_parquet(spark, stream.target, schemas.REJECTION_ALERTS)
    assert_rows_equal(alerts_df, [("recovers", 1, 16, 4), ("slowly", 3, 15, 14)])


def test_load_split_across_micro_batches_has_one_metrics_row(spark, stream):
    on_time = {"review_date": "2023-11-17"}
    late = {"review_date": "2023-11-16"}
    malformed = {"review_id": None, "star_rating": "five", "review_date": "2024-3-4"}
    bronze_df = loads(
        spark, [on_time, late, malformed, {"star_rating": None, "review_date": None}]
    ).repartition(3)
    run(
        monitoring.monitor_loads,
        replace(stream, max_files=1),
        bronze_df,
        SINGLE_BATCH_FILTERS,
    )
    assert_rows_equal(
        read_current(spark, stream.target, ["load_id"]), [(1, 4, 1, 1, 1, 1)]
    )


@pytest.mark.parametrize("job", [ingest.distinct_reviews, monitoring.rejection_alerts])
def test_jobs_requiring_complete_loads_reject_max_files(stream, job):
    with pytest.raises(ValueError, match="whole loads"):
        job(replace(stream, max_files=1))


def test_stream_target_rejects_new_checkpoint_and_batch_writes(spark, stream, tmp_path):
    run(ingest.bronze_to_silver, stream, loads(spark, [{}]), SINGLE_BATCH_FILTERS)
    with pytest.raises(FileExistsError, match="no progress to resume"):
        ingest.bronze_to_silver(replace(stream, checkpoint=str(tmp_path / "lost")))
    with pytest.raises(FileExistsError, match="belongs to a stream"):
        append_table(spark.read.parquet(stream.target), stream.target)
    with pytest.raises(FileExistsError, match="belongs to a stream"):
        upsert_silver(spark.read.parquet(stream.target), stream.target)
