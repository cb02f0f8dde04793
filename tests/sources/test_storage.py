"""Tests for Bronze storage, numbered batches, and partitioned, versioned and intermediate tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill import schemas
from starmill.session import temporary_settings
from starmill.sources import batches, bronze, scratch
from starmill.sources.lines import read_lines
from starmill.sources.parquet import write_partitioned, write_table
from starmill.sources.versioned import VersionedTable, read_current
from tests.helpers import (
    assert_rows_equal,
    snapshot_files,
    collect_rows,
    table,
    write_reviews_tsv,
    write_lines,
)


def with_injected_failure(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.repartition(2).filter(
        F.raise_error(F.concat(F.lit("made to fail "), F.rand())).isNull()
    )


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    for name in ("a.txt", "b.txt.gz"):
        write_lines(tmp_path / name, (f"{name} {n}" for n in range(1, 3_001)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = collect_rows(read_lines(spark, str(tmp_path)))
    assert len(lines) == 6_000
    assert all(text == f"{Path(file).name} {line_no}" for file, line_no, text in lines)


def test_land_raw_preserves_lines_and_prevents_duplicate_loads(spark, tmp_path):
    lines = ["header", "", " \t", 'broken "line', "é📚", "é📚"]
    bronze_path = str(tmp_path / "bronze")
    source_path = write_lines(tmp_path / "in" / "load.tsv", lines)
    assert bronze.land_raw(spark, source_path, bronze_path, load_id=7) == [7]
    files_before = snapshot_files(tmp_path)
    with pytest.raises(bronze.LoadAlreadyLandedError):
        bronze.land_raw(spark, source_path, bronze_path, load_id=7)
    assert (
        bronze.land_raw(spark, source_path, bronze_path, load_id=7, skip_landed=True)
        == []
    )
    assert snapshot_files(tmp_path) == files_before
    landed_df = bronze.read_landed_lines(spark, bronze_path).drop("source_file")
    assert_rows_equal(landed_df, [(7, n, text) for n, text in enumerate(lines, 1)])


def test_land_loads_commits_nothing_on_duplicate_or_failure(spark, tmp_path):
    def make_loads_df(*load_ids):
        return table(
            spark,
            schemas.BRONZE_LINES,
            [(load_id, "file", 1, "text") for load_id in load_ids],
        )

    bronze_path = str(tmp_path)
    bronze.land_loads(make_loads_df(1), bronze_path)
    with pytest.raises(bronze.LoadAlreadyLandedError, match=r"\[1\]"):
        bronze.land_loads(make_loads_df(1, 2), bronze_path)
    with pytest.raises(Exception, match="made to fail"):
        bronze.land_loads(with_injected_failure(make_loads_df(2, 3)), bronze_path)
    assert bronze.list_landed_loads(spark, bronze_path) == [1]
    assert bronze.land_loads(make_loads_df(1, 2), bronze_path, skip_landed=True) == [2]


def test_read_loads_reads_all_loads_or_single_partition(spark, tmp_path):
    bronze_path = str(tmp_path / "loads")
    for load_id in (1, 2):
        bronze.land_fields(
            spark,
            write_reviews_tsv(tmp_path / f"{load_id}.tsv", [{"star_rating": "4.7"}]),
            bronze_path,
            load_id,
        )
    assert bronze.read_loads(spark, bronze_path).schema == schemas.BRONZE_LOADS
    assert_rows_equal(
        bronze.read_loads(spark, f"{bronze_path}/load_id=2").select(
            "load_id", "star_rating"
        ),
        [(2, "4.7")],
    )


@pytest.mark.parametrize("count", [0, 20, 25])
def test_rows_are_batched_in_sort_order(spark, tmp_path, count):
    batches_df = batches.write_batches(
        spark.range(count).repartition(4), str(tmp_path), ["id"], batch_rows=10
    )
    assert_rows_equal(batches_df, [(n // 10 + 1, n % 10 + 1, n) for n in range(count)])


def test_range_scan_reads_only_requested_batches_and_raises_if_missing(spark, tmp_path):
    batches.write_batches(spark.range(25), str(tmp_path), ["id"], batch_rows=10)
    range_df = batches.scan_batch_range(spark, str(tmp_path), 2, 3)
    assert range_df.count() == 15 and not any(
        "batch_id=1" in file for file in range_df.inputFiles()
    )
    with pytest.raises(batches.MissingBatchError, match="batch 4"):
        batches.scan_batch_range(spark, str(tmp_path), 2, 5)


def test_root_directory_name_is_not_parsed_as_batch_id(spark, tmp_path):
    batches.write_batches(spark.range(1), str(tmp_path / "batch_2024"), ["id"])
    assert (
        batches.scan_batch_range(spark, str(tmp_path / "batch_2024"), 1, 1).count() == 1
    )


def test_scan_batches_merges_schemas(spark, tmp_path):
    for batch_id, columns in enumerate(
        [{"stars": [4]}, {"stars": [5]}, {"stars": [2.5], "new": ["x"]}], 1
    ):
        pq.write_table(pa.table(columns), tmp_path / f"batch_{batch_id:03d}.parquet")
    merged_df = batches.scan_batches(spark, str(tmp_path)).select(
        "batch_id", "stars", "new"
    )
    assert_rows_equal(merged_df, [(1, 4.0, None), (2, 5.0, None), (3, 2.5, "x")])


def test_output_file_count_scales_with_partition_size(spark, tmp_path):
    skewed_df = spark.range(8_000).withColumn(
        "month", F.when(F.col("id") < 6_000, 0).otherwise(F.col("id") % 10 + 1)
    )
    assert_rows_equal(
        write_partitioned(skewed_df, str(tmp_path), ["month"], "id"), skewed_df
    )
    file_counts = {
        partition_dir.name: len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("month=*")
    }
    assert file_counts.pop("month=0") >= 5 and max(file_counts.values()) <= 2


def test_upserts_match_dict_updates_before_and_after_compaction(spark, tmp_path):
    versioned = VersionedTable(spark, str(tmp_path), ["k"], fold_every=3)
    expected = {}
    for value, keys in enumerate([["a", None], ["b", None], ["b"], [], ["a", "c"]]):
        changes = dict.fromkeys(keys, value)
        versioned.upsert(table(spark, "k string, v int", changes.items()))
        expected |= changes
        assert_rows_equal(read_current(spark, str(tmp_path), ["k"]), expected.items())
    assert_rows_equal(versioned.read(version=1), [("a", 0), (None, 0)])
    active_dirs = {Path(file).parent.name for file in versioned.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in versioned.superseded_folders()}
    assert (
        superseded_dirs
        == {path.name for path in tmp_path.glob("_versions/*")} - active_dirs
    )


def test_small_upserts_defer_compaction_of_large_snapshot(spark, tmp_path):
    versioned = VersionedTable(
        spark, str(tmp_path), ["id"], fold_every=2, max_changes=4
    )
    versioned.upsert(spark.range(200_000).withColumn("v", F.lit(0)))
    snapshot_counts = []
    for value in range(1, 5):
        versioned.upsert(spark.range(1).withColumn("v", F.lit(value)))
        snapshot_counts.append(len(list(tmp_path.glob("_versions/snapshot-*"))))
        assert_rows_equal(
            versioned.read().agg(F.count("*"), F.sum("v")), [(200_000, value)]
        )
    assert snapshot_counts == [1, 1, 1, 2]


def test_upsert_that_triggers_compaction_is_idempotent(spark, tmp_path):
    versioned = VersionedTable(spark, str(tmp_path), ["id"], fold_every=1)
    for version in (1, 2, 2):
        versioned.upsert(
            spark.range(version, version + 2).withColumn("v", F.lit(version)), version
        )
    assert_rows_equal(versioned.read(), [(1, 1), (2, 2), (3, 2)])


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    versioned = VersionedTable(spark, str(tmp_path), ["k"])
    initial_df, updated_df = (
        table(spark, "k string, v int", [("a", value)]) for value in (1, 2)
    )
    versioned.upsert(initial_df)
    with pytest.raises(Exception, match="made to fail"):
        versioned.upsert(with_injected_failure(updated_df))
    assert_rows_equal(versioned.read(), initial_df)
    versioned.upsert(updated_df)
    assert_rows_equal(versioned.read(), updated_df)


def test_unversioned_table_is_initial_snapshot_until_overwritten(spark, tmp_path):
    path = str(tmp_path / "it's plain")
    schema = "k string, v int"
    write_table(table(spark, schema, [("a", 0), ("b", 0), (None, 0)]), path)
    versioned = VersionedTable(spark, path, ["k"])
    versioned.upsert(
        table(spark, schema, [("a", 1)]),
        deleted=table(spark, "k string", [(None,)]),
        loads=[7],
    )
    for _ in range(2):
        assert_rows_equal(read_current(spark, path, ["k"]), [("a", 1), ("b", 0)])
        assert versioned.loads() == [7]
        versioned.fold()
    write_table(table(spark, schema, [("c", 2)]), path)
    assert_rows_equal(read_current(spark, path, ["k"]), [("c", 2)])
    assert versioned.loads() == []


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        scope_dir = Path(scratch.get_scratch_root(spark))
        assert all(
            str(scope_dir) in file
            for file in scratch.materialize(unscoped_df, "inside").inputFiles()
        )
    assert scope_dir.parent == Path(checkpoint_dir) and not scope_dir.exists()
    assert unscoped_df.count() == 3 and all(
        checkpoint_dir in file for file in unscoped_df.inputFiles()
    )
