"""Read and write the marts under a Gold root, and register them as SQL views."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.marts import MARTS, PRODUCTS, GoldMarts, Mart
from starmill.session import run_concurrently
from starmill.sources import filesystem
from starmill.sources.parquet import write_partitioned, write_table
from starmill.sources.versioned import VersionedTable, read_current

# Marker file for a release that passed validation.
ACCEPTED_MARKER = "_ACCEPTED"

_RELEASES_DIR = "releases"


def mart_path(root: str, mart: Mart) -> str:
    """Return the path of a mart under a Gold root."""
    return f"{root}/{mart.name}"


def mart_table(spark: SparkSession, root: str, mart: Mart) -> VersionedTable:
    """Return a stored mart as a versioned table that supports row-level updates."""
    return VersionedTable(spark, mart_path(root, mart), mart.key)


def rejections_path(root: str) -> str:
    """Return the path of the product mart's exact rejection counts. Overwriting the mart also deletes them."""
    return f"{mart_path(root, PRODUCTS)}/_exact/rejections"


def release_path(root: str, release_number: int) -> str:
    """Return the Gold root of a release under a serving root."""
    return f"{root}/{_RELEASES_DIR}/{release_number:06d}"


def get_latest_release(spark: SparkSession, root: str) -> int:
    """Return the highest release number, including incomplete releases, or 0 if there is none."""
    return max(
        (
            int(path.split("/")[-1])
            for path in filesystem.glob(spark, f"{root}/{_RELEASES_DIR}/[0-9]*")
        ),
        default=0,
    )


def served_release(spark: SparkSession, root: str) -> int:
    """Return the highest accepted release number, or 0 if there is none."""
    markers = filesystem.glob(spark, f"{root}/{_RELEASES_DIR}/*/{ACCEPTED_MARKER}")
    return max((int(marker.split("/")[-2]) for marker in markers), default=0)


def write_mart(
    mart: Mart, rows: DataFrame, root: str, keep_other_folders: bool = False
) -> DataFrame:
    """Overwrite a mart and read it back. With ``keep_other_folders``, overwrite only the partitions in ``rows``."""
    path = mart_path(root, mart)
    if mart.folders:
        return write_partitioned(
            rows, path, mart.folders, mart.id_column, keep_other_folders
        )
    return write_table(rows, path)


def write_marts(
    reviews_df: DataFrame, root: str, marts: tuple[Mart, ...] = MARTS
) -> list[DataFrame]:
    """Compute and overwrite marts concurrently, and read them back.

    Each mart scans only three narrow columns, which is cheaper than caching Silver to share one scan.
    """
    write_tasks = (
        partial(write_mart, mart, mart.compute(reviews_df), root) for mart in marts
    )
    return run_concurrently(reviews_df.sparkSession, *write_tasks)


def read_mart(spark: SparkSession, root: str, mart: Mart) -> DataFrame:
    """Read a mart, including any year and month partition columns. A serving root resolves to its served release."""
    path = mart_path(_resolve_served_root(spark, root), mart)
    return read_current(
        spark, path, mart.key, mart.schema if mart.folders else None
    ).drop("rejections")


def read_marts(spark: SparkSession, root: str) -> GoldMarts:
    """Read all three marts, from the same release if ``root`` is a serving root."""
    root = _resolve_served_root(spark, root)
    return GoldMarts(*(read_mart(spark, root, mart) for mart in MARTS))


def _resolve_served_root(spark: SparkSession, root: str) -> str:
    release_number = served_release(spark, root)
    return release_path(root, release_number) if release_number else root


def register_marts(spark: SparkSession, root: str) -> GoldMarts:
    """Register the marts as the temp views ``v_products``, ``v_monthly`` and ``v_reviewers``, and return them."""
    for mart, df in read_marts(spark, root).by_mart().items():
        df.createOrReplaceTempView(mart.view)
    return GoldMarts(*(spark.table(mart.view) for mart in MARTS))
