"""Streaming jobs that update marts incrementally."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from starmill.operators.cleaning import loads_to_silver
from starmill.operators.marts import Mart
from starmill.sources.versioned import VersionedTable
from starmill.streaming.runner import Stream


def maintain_mart(stream: Stream, mart: Mart) -> StreamingQuery:
    """Incrementally update any of the three marts as loads arrive.

    The stream runs the same aggregation as the batch job. Exact totals are kept in the state store, and each
    micro-batch upserts only the changed rows as the next version of the mart table.
    """
    table = VersionedTable(stream.spark, stream.target, mart.key)
    return stream.each_batch(
        mart.compute(loads_to_silver(stream.read_loads())),
        table.upsert,
        large_state=True,
    )
