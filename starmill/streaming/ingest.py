"""Streaming ingestion from Bronze to Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from starmill import schemas
from starmill.operators.cleaning import drop_missing_ids, to_silver
from starmill.operators.drift import union_all
from starmill.sources.batches import batch_id_from_path, read_by_layout
from starmill.sources.parquet import resolve_layout_path
from starmill.streaming.runner import Stream

INPUT_COLUMNS = ("customer_id", "product_id", "star_rating", "review_date")


def ingest_new_batches(
    stream: Stream, schema: StructType | None = None
) -> StreamingQuery:
    """Append Bronze batches not yet recorded in the checkpoint to the Silver directory, unchanged.

    An explicit ``schema`` must be compatible with all batches. Without one, the stream tracks only file paths
    and writes each layout with its own columns and types, so it tolerates schema drift.
    """

    def append_layouts(files: DataFrame, batch_number: int) -> None:
        paths = sorted(file.path for file in files.collect())
        for df in read_by_layout(files.sparkSession, paths) if paths else ():
            stream.append_batch(
                df, batch_number, resolve_layout_path(df, stream.target)
            )

    if schema is None:
        return stream.each_batch(stream.read_file_names(), append_layouts)
    batches = stream.read(schema, "batch_id")
    return stream.append(
        batches.withColumn("batch_id", F.coalesce("batch_id", batch_id_from_path()))
    )


def bronze_to_silver(stream: Stream) -> StreamingQuery:
    """Cast incoming loads to the Silver schema and append them, keeping each row's ``load_id``."""
    return stream.append(
        to_silver(stream.read_loads()).select(*schemas.STREAMED_SILVER.names)
    )


def distinct_reviews(
    stream: Stream, fields: Sequence[str] = INPUT_COLUMNS
) -> StreamingQuery:
    """Deduplicate on ``review_id``, appending the ``load_id`` and ``fields`` of each ID's first occurrence.

    The state holds no review data, only each ID with the timestamps of the first and last micro-batch containing
    it; an ID is new while the two are equal. Its earliest record is then selected from that micro-batch, which
    may span several loads. Both steps combine duplicate IDs map-side before the shuffle.
    """
    loads = drop_missing_ids(stream.read_loads(whole=True))
    batch_times_by_id = loads.select(
        "review_id", F.current_timestamp().alias("batch_time")
    ).groupBy("review_id")
    id_flags = batch_times_by_id.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    records = loads.select("review_id", F.struct("load_id", *fields).alias("delivery"))

    def append_new_reviews(batch_df: DataFrame, batch_number: int) -> None:
        reviews = batch_df.groupBy("review_id").agg(
            F.bool_or("is_new").alias("is_new"), F.min("delivery").alias("first")
        )
        stream.append_batch(
            reviews.filter("is_new").select("review_id", "first.*"), batch_number
        )

    return stream.each_batch(
        union_all(id_flags, records), append_new_reviews, large_state=True
    )
