"""Test jobs under cluster conditions: mid-task failures with retries, and concurrent actions."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.numbering import add_global_row_numbers
from starmill.session import run_concurrently
from starmill.sources import bronze, scratch
from tests.helpers import assert_rows_equal


def fail_first_task_attempt(df: DataFrame, marker_path: Path) -> DataFrame:
    """Pass rows through unchanged, then touch ``marker_path`` and fail on each task's first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("made to fail")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_skip_or_duplicate_row_numbers(
    spark, tmp_path, no_broadcast
):
    numbered_df = add_global_row_numbers(
        fail_first_task_attempt(
            spark.range(50_000, numPartitions=4), tmp_path / "lost"
        ),
        ["id"],
        "number",
    )
    assert_rows_equal(numbered_df, [(n, n + 1) for n in range(50_000)])
    assert (tmp_path / "lost").exists()


def test_task_retries_write_each_row_exactly_once(spark, tmp_path):
    df = spark.range(50_000, numPartitions=2).withColumn("load_id", F.col("id") % 3)
    assert bronze.land_loads(
        fail_first_task_attempt(df, tmp_path / "lost"), str(tmp_path / "store")
    ) == [0, 1, 2]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "store")), df)
    assert (tmp_path / "lost").exists()


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_path(spark, "table")


def test_local_mode_materializes_without_setting_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", None)
    assert scratch.materialize(spark.range(3), "table").count() == 3


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=30)

    def append_to_property(suffix: str) -> str:
        sc.setLocalProperty("trial", sc.getLocalProperty("trial") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("trial")

    sc.setLocalProperty("trial", "inherited ")
    assert run_concurrently(
        spark, partial(append_to_property, "a"), partial(append_to_property, "b")
    ) == ["inherited a", "inherited b"]


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
