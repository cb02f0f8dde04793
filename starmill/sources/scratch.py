"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmill.session import temporary_settings
from starmill.sources.filesystem import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_SETTING = "spark.starmill.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_process_temp_dir()


@cache
def _create_process_temp_dir() -> str:
    """Create a local temporary directory that is removed at process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory of the active :func:`scratch_scope`, or else the application's scratch directory."""
    scope_dir = spark.conf.get(_SCOPE_SETTING, None)
    return (
        scope_dir
        or f"{get_checkpoint_dir(spark)}/starmill-{spark.sparkContext.applicationId}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary directory that is removed on exit.

    DataFrames are lazy and may read those tables, so they must be written or collected inside the block. The
    scope applies to the whole session, including other threads.
    """
    with temporary_folder(spark, get_checkpoint_dir(spark), "starmill") as temp_dir:
        with temporary_settings(spark, {_SCOPE_SETTING: temp_dir.path}):
            yield


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under :func:`get_scratch_root`."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new table in ``output_dir`` (default: :func:`get_scratch_root`) and read it back.

    This truncates lineage, allows downstream column pruning, and gives the planner the table's actual size.
    """
    spark = rows.sparkSession
    path = f"{output_dir}/{label}" if output_dir else new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
