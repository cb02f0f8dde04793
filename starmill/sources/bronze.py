"""Append-only Bronze store with one immutable partition per load."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.sources import filesystem
from starmill.sources.lines import read_lines
from starmill.sources.parquet import COMPRESSION, is_parquet, scan_parquet
from starmill.sources.tsv import scan_tsv

log = logging.getLogger(__name__)


class LoadAlreadyLandedError(Exception):
    """Raised when a load ID already exists in the store."""

    def __init__(self, load_ids: Iterable[int]):
        self.load_ids = sorted(load_ids)
        super().__init__(f"loads already landed: {self.load_ids}")


def _parse_load_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def list_landed_loads(spark: SparkSession, store: str) -> list[int]:
    """Return the store's sorted load IDs, parsed from its partition directory names."""
    return sorted(map(_parse_load_id, filesystem.glob(spark, f"{store}/load_id=*")))


def land_loads(
    df: DataFrame, store: str, skip_landed: bool = False, subfolders: Sequence[str] = ()
) -> list[int]:
    """Write ``df`` unchanged, partitioned by ``load_id``, and return the newly landed load IDs.

    If any load has already landed, the whole write is rejected; set ``skip_landed`` to write only the new loads.
    ``subfolders`` lists additional partition columns within each load.
    """
    is_landed = F.col("load_id").isin(list_landed_loads(df.sparkSession, store))
    if skip_landed:
        return _write_loads_atomically(df.filter(~is_landed), store, subfolders)
    if duplicate_loads := df.filter(is_landed).select("load_id").distinct().collect():
        raise LoadAlreadyLandedError(row.load_id for row in duplicate_loads)
    return _write_loads_atomically(df, store, subfolders)


def _write_loads_atomically(
    df: DataFrame, store: str, subfolders: Sequence[str] = ()
) -> list[int]:
    """Write to a hidden staging directory, then commit each load atomically by renaming it into place."""
    spark = df.sparkSession
    with filesystem.temporary_folder(spark, store, "_landing") as staging_dir:
        df.write.partitionBy("load_id", *subfolders).parquet(
            f"{staging_dir.path}/loads", compression=COMPRESSION
        )
        new_load_ids = list_landed_loads(spark, f"{staging_dir.path}/loads")
        for load_id in new_load_ids:
            staging_dir.publish(
                f"loads/load_id={load_id}", f"{store}/load_id={load_id}"
            )
    log.info("landed loads %s in %s", new_load_ids, store)
    return new_load_ids


def land_raw(
    spark: SparkSession,
    source: str,
    store: str,
    load_id: int | None = None,
    skip_landed: bool = False,
    line_ending: str | None = None,
) -> list[int]:
    """Land raw text as one row per line, without parsing it or modifying the source.

    ``source`` is either the text files for ``load_id`` or a table of lines with a ``load_id`` column.
    A lone carriage return is preserved within its line, unless it is the ``line_ending``.
    """
    if load_id is None:
        lines_df = read_lines(spark, source, numbered=False)
        if "load_id" not in lines_df.columns:
            raise ValueError(f"{source} does not name its loads; give a load_id")
        return land_loads(
            lines_df.select(*schemas.BRONZE_LINES.names), store, skip_landed
        )
    if load_id in list_landed_loads(spark, store):
        if skip_landed:
            return []
        raise LoadAlreadyLandedError([load_id])
    lines_df = read_lines(spark, source, line_ending=line_ending).withColumn(
        "load_id", F.lit(load_id).cast("long")
    )
    return _write_loads_atomically(lines_df.select(*schemas.BRONZE_LINES.names), store)


def land_fields(
    spark: SparkSession, source: str, store: str, load_id: int, **options: str
) -> None:
    """Land TSV files as one load of untyped fields, the format read by streaming and refresh jobs."""
    if load_id in list_landed_loads(spark, store):
        raise LoadAlreadyLandedError([load_id])
    audit_columns = {
        "load_id": F.lit(load_id).cast("long"),
        "landed_at": F.current_timestamp(),
    }
    _write_loads_atomically(
        scan_tsv(spark, source, **options).withColumns(audit_columns), store
    )


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Read loads of untyped fields from a whole store, one ``load_id=`` partition, or an equivalent table."""
    store, _, folder = path.rstrip("/").rpartition("/")
    if folder.startswith("load_id="):
        return read_loads(spark, store).filter(
            F.col("load_id") == _parse_load_id(folder)
        )
    return scan_parquet(spark, path, schemas.BRONZE_LOADS)


def read_bronze_reviews(
    spark: SparkSession,
    path: str,
    schema: StructType | None = schemas.BRONZE,
    **options: str,
) -> DataFrame:
    """Read untyped reviews from any Bronze format: source files, landed lines or landed fields.

    ``schema`` and ``options`` are passed to :func:`scan_tsv` and are ignored for data already split into fields.
    """
    if is_parquet(spark, path) and "line_text" not in scan_parquet(spark, path).columns:
        return read_loads(spark, path).select(*schemas.REVIEW_COLUMNS)
    return scan_tsv(spark, path, schema, **options)


def read_landed_lines(spark: SparkSession, store: str) -> DataFrame:
    """Read all lines written by :func:`land_raw`."""
    return scan_parquet(spark, store, schemas.BRONZE_LINES)
