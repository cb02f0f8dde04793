"""Test that incremental jobs are idempotent and match a full rebuild regardless of load order."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.cleaning import loads_to_silver
from starmill.operators.marts import MONTHLY, PRODUCTS
from starmill.plans import refresh
from starmill.plans.compaction import compact_table
from starmill.plans.gold import (
    build_gold,
    read_silver,
    silver_table,
    write_product_mart,
)
from starmill.plans.workflow import LayerPaths
from starmill.session import temporary_settings
from starmill.sources import versioned
from starmill.sources.gold import mart_table, read_mart, write_mart
from starmill.sources.parquet import read_reviews, read_table, write_table
from starmill.sources.versioned import VersionedTable
from starmill.sqltext import load_sql
from tests.helpers import (
    INGESTION_TIMESTAMP,
    assert_matches_sql,
    assert_rows_equal,
    snapshot_files,
    loads,
    physical_plan,
    silver,
)


def test_upsert_keeps_entire_row_of_latest_version(spark, tmp_path):
    newer_row = {
        "ingestion_timestamp": INGESTION_TIMESTAMP + dt.timedelta(microseconds=1)
    }
    refresh.upsert_silver(
        silver(spark, [{"total_votes": 9}, {"total_votes": 1}, newer_row]),
        str(tmp_path),
    )
    updates = [
        newer_row | {"star_rating": None},
        {"total_votes": 2, "star_rating": 1},
        {"total_votes": 9},
        {},
    ]
    refresh.upsert_silver(silver(spark, updates), str(tmp_path))
    assert_rows_equal(
        read_silver(spark, str(tmp_path)).select(
            "review_id", "star_rating", "total_votes"
        ),
        [("r0", None, 0), ("r1", 1, 2), ("r2", 5, 0), ("r3", 5, 0)],
    )


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path, awkward_folder):
    bronze_df = read_table(spark, awkward_folder, "bronze_reviews")
    later_df, earlier_df = (
        loads_to_silver(bronze_df.filter(predicate))
        for predicate in ("load_id > 2", "load_id <= 2")
    )
    for df in (later_df, read_reviews(spark, awkward_folder), earlier_df, later_df):
        refresh.upsert_silver(df, str(tmp_path))
    assert_matches_sql(
        read_silver(spark, str(tmp_path)), load_sql("upsert_silver"), awkward_folder
    )
    assert (
        spark.read.parquet(str(max(tmp_path.glob("_versions/changes-*")))).count() == 0
    )


def test_product_mart_refresh_applies_each_load_exactly_once(
    spark, tmp_path, awkward_folder
):
    gold_path = str(tmp_path)
    bronze_df = read_table(spark, awkward_folder, "bronze_reviews")
    write_product_mart(read_reviews(spark, awkward_folder), gold_path)
    assert refresh.refresh_product_mart(
        bronze_df.filter("load_id = 10"), gold_path
    ) == [10]
    assert refresh.refresh_product_mart(bronze_df, gold_path) == [-1, 2, 2**40]
    assert refresh.refresh_product_mart(bronze_df, gold_path) == []
    assert_matches_sql(
        read_mart(spark, gold_path, PRODUCTS),
        load_sql("refresh_product_metrics"),
        awkward_folder,
    )


def test_batch_and_incremental_jobs_can_alternate_on_same_tables(
    spark, tmp_path, awkward_folder
):
    paths = LayerPaths(str(tmp_path))
    bronze_df = read_table(spark, awkward_folder, "bronze_reviews")
    write_table(read_reviews(spark, awkward_folder), paths.silver)
    refresh.merge_loads(bronze_df.filter("load_id <= 2"), paths.silver)
    rebuilt_df = PRODUCTS.compute(
        read_silver(spark, paths.silver).union(
            loads_to_silver(bronze_df.filter("load_id > 2"))
        )
    )
    for _ in range(2):
        build_gold(spark, paths.silver, paths.gold)
        assert refresh.refresh_product_mart(bronze_df, paths.gold) == [10, 2**40]
        assert_rows_equal(read_mart(spark, paths.gold, PRODUCTS), rebuilt_df)
    refresh.merge_loads(bronze_df, paths.silver)
    compacted_df = compact_table(spark, paths.silver, str(tmp_path / "compacted"))
    assert_matches_sql(compacted_df, load_sql("upsert_silver"), awkward_folder)


def test_reading_merged_silver_shuffles_only_changed_keys(
    spark, tmp_path, no_broadcast
):
    write_table(silver(spark, [{}] * 50), str(tmp_path))
    for rating in (1, 2):
        updates = [
            {
                "star_rating": rating,
                "ingestion_timestamp": INGESTION_TIMESTAMP + dt.timedelta(days=rating),
            }
        ] * 5
        refresh.upsert_silver(silver(spark, updates), str(tmp_path))
    merged_df = read_silver(spark, str(tmp_path))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", physical_plan(merged_df)) == [
        "1"
    ]
    assert_rows_equal(merged_df.groupBy("star_rating").count(), [(2, 5), (5, 45)])


def test_initial_merge_shuffles_each_review_once(
    spark, tmp_path, no_broadcast, shuffles
):
    empty_id_rows = [{"review_id": "", "total_votes": votes} for votes in range(2_500)]
    write_table(
        silver(
            spark, [{}, {}, {}, {"review_id": "r1", "total_votes": 4}, *empty_id_rows]
        ),
        str(tmp_path),
    )
    shuffles.clear()
    refresh.upsert_silver(
        silver(spark, [{"total_votes": 7}, {"review_id": "new"}]), str(tmp_path)
    )
    # One shuffle buckets the rows; the other carries only each task's top-ranked row for a hot key.
    assert sum("review_body" in columns for columns in shuffles) == 2
    table = silver_table(spark, str(tmp_path))
    expected_changes = [("", 2_499), ("r0", 7), ("r1", 4), ("new", 0)]
    assert_rows_equal(
        table.read().select("review_id", "total_votes"), [*expected_changes, ("r2", 0)]
    )
    assert_rows_equal(
        table.changes_since(0).select("review_id", "total_votes"), expected_changes
    )


def test_initial_merge_reads_back_only_changed_rows(spark, tmp_path, monkeypatch):
    written_dfs = []

    def capture_write(df, path):
        written_dfs.append(df)
        return write_table(df, path)

    write_table(silver(spark, [{}] * 200), str(tmp_path))
    monkeypatch.setattr(versioned, "write_table", capture_write)
    refresh.upsert_silver(
        silver(spark, [{"total_votes": 7}, {"review_id": "new"}]), str(tmp_path)
    )
    (changes_df,) = written_dfs
    assert "Join" not in physical_plan(changes_df)
    files = [
        row[0] for row in changes_df.select(F.input_file_name()).distinct().collect()
    ]
    assert_rows_equal(
        spark.read.parquet(*files).select("review_id"), [("r0",), ("new",)]
    )


@pytest.mark.parametrize(
    "stored, offered, changed",
    [
        (
            [None, None, "", "twice", "twice", "kept", "stale"],
            ["stale", "new"],
            [None, "twice", "stale", "new"],
        ),
        ([None, "kept"], [], []),
        ([], [None, "new", "new"], [None, "new"]),
        ([], [], []),
    ],
)
def test_initial_merge_reports_incoming_and_duplicate_ids_as_changes(
    spark, tmp_path, stored, offered, changed
):
    older_row = {
        "ingestion_timestamp": INGESTION_TIMESTAMP - dt.timedelta(days=1),
        "review_body": "Older.",
    }
    write_table(
        silver(spark, [{"review_id": key, "review_body": None} for key in stored]),
        str(tmp_path),
    )
    refresh.upsert_silver(
        silver(spark, [older_row | {"review_id": key} for key in offered]),
        str(tmp_path),
    )
    table = silver_table(spark, str(tmp_path))
    body_by_id = dict.fromkeys(offered, "Older.") | dict.fromkeys(stored)
    assert (
        table.read().columns == table.changes_since(0).columns == schemas.SILVER.names
    )
    assert_rows_equal(
        table.read().select("review_id", "review_body"), body_by_id.items()
    )
    assert_rows_equal(
        table.changes_since(0).select("review_id", "review_body"),
        [(key, body_by_id[key]) for key in changed],
    )


def test_initial_merge_discards_output_of_failed_attempt(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("made to fail")

    write_table(silver(spark, [{}]), str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made to fail"
        ):
            patch.setattr(VersionedTable, "_commit", fail_commit)
            refresh.upsert_silver(silver(spark, [{"review_id": "new"}]), str(tmp_path))
        refresh.upsert_silver(silver(spark, [{"total_votes": 7}]), str(tmp_path))
    assert_rows_equal(
        read_silver(spark, str(tmp_path)).select("review_id", "total_votes"),
        [("r0", 7)],
    )


@pytest.mark.parametrize("commits, votes", [(0, 0), (1, 7)])
def test_failed_initial_merge_leaves_table_consistent(
    spark, tmp_path, monkeypatch, commits, votes
):
    remaining_commits = [VersionedTable._commit] * commits

    def commit_or_fail(*args):
        if not remaining_commits:
            raise OSError("made to fail")
        remaining_commits.pop()(*args)

    write_table(silver(spark, [{}, {}]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(VersionedTable, "_commit", commit_or_fail)
        refresh.upsert_silver(silver(spark, [{"total_votes": 7}]), str(tmp_path))
    assert_rows_equal(
        read_silver(spark, str(tmp_path)).select("total_votes"), [(votes,), (0,)]
    )
    refresh.upsert_silver(silver(spark, [{"total_votes": 7}]), str(tmp_path))
    assert_rows_equal(
        read_silver(spark, str(tmp_path)).select("total_votes"), [(7,), (0,)]
    )


def test_refresh_months_rejects_stream_managed_mart_before_writing(spark, tmp_path):
    reviews_df = silver(spark, [{}])
    mart_table(spark, str(tmp_path), MONTHLY).upsert(MONTHLY.compute(reviews_df))
    files_before = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError, match="belongs to a stream"):
        refresh.refresh_months(reviews_df, reviews_df, str(tmp_path))
    assert snapshot_files(tmp_path) == files_before


def test_failed_refresh_does_not_mark_load_as_applied(spark, tmp_path, monkeypatch):
    def fail_upsert(*_, **__):
        raise OSError("made to fail")

    write_product_mart(silver(spark, [{}]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(VersionedTable, "upsert", fail_upsert)
        refresh.refresh_product_mart(loads(spark, [{}]), str(tmp_path))
    assert refresh.refresh_product_mart(loads(spark, [{}]), str(tmp_path)) == [1]
    assert read_mart(spark, str(tmp_path), PRODUCTS).first().total_reviews == 2


def test_refresh_months_overwrites_only_affected_partitions(spark, tmp_path):
    history_df = silver(
        spark, [{"review_date": f"2020-{month:02d}-15"} for month in (1, 2, 3)]
    )
    new_df = silver(
        spark,
        [
            {"review_date": date, "star_rating": 2}
            for date in ("2020-01-31", "2020-04-01", None)
        ],
    )
    write_mart(MONTHLY, MONTHLY.compute(history_df), str(tmp_path))
    february_partition = tmp_path / MONTHLY.name / "review_year=2020" / "review_month=2"
    files_before = snapshot_files(february_partition)
    for _ in range(2):
        assert (
            len(refresh.refresh_months(history_df.union(new_df), new_df, str(tmp_path)))
            == 2
        )
        assert_rows_equal(
            read_mart(spark, str(tmp_path), MONTHLY),
            MONTHLY.compute(history_df.union(new_df)),
        )
    assert files_before and snapshot_files(february_partition) == files_before


def test_refresh_months_handles_many_non_contiguous_partitions(spark, tmp_path):
    reviews_df = silver(
        spark,
        [
            {"review_date": f"{year}-0{month}-15"}
            for year in range(1950, 2020)
            for month in (1, 2)
        ],
    )
    new_df = reviews_df.filter(F.month("review_date") == 1)
    refresh.refresh_months(reviews_df, new_df, str(tmp_path))
    assert_rows_equal(read_mart(spark, str(tmp_path), MONTHLY), MONTHLY.compute(new_df))
