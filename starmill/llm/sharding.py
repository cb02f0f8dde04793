"""A reproducible shuffle into shards, in which every row's place can be computed rather than looked up.

Rows are numbered from 0 in an order that depends only on their content. A Feistel permutation of those numbers
is the shuffled order, which is dealt to the shards in turn. All of it runs in the JVM, with one shuffle of the rows.
Only those of a very common key take a second, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.arithmetic import trunc_div
from starmill.llm.permutations import permute, unpermute
from starmill.llm.rows import content_hash, find_hot_keys, running_offsets
from starmill.sources.scratch import materialize

SHARDS = 16
ROWS_PER_FILE = 100_000


def assign_shards(
    rows: DataFrame,
    shards: int = SHARDS,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's global ``row_number``, its ``shard`` and its ``slot`` in that shard, all from 0.

    Slots have no gaps, and the shards' row counts are at most one apart. Another ``seed`` gives another
    shuffle of the same row numbers.

    Every row gets a place of its own, whatever it holds: nulls, empty or very long texts, or the same as
    another row. Rows with an equal or null ``key`` are ordered by their other columns, and by many tasks if
    that value is very common. No rows give no rows. Columns named like the three new ones are replaced, and
    all others kept.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(*key).alias("hash"),
        content_hash(rows).alias("tie"),
    )
    numbered = running_offsets(_salt_hot_keys(wrapped), F.lit(1), ["hash", "tie"])
    placed = numbered.withColumn(
        "place", permute(F.col("offset"), F.col("total"), F.lit(seed))
    )
    added = {
        "row_number": F.col("offset"),
        "shard": (F.col("place") % shards).cast("int"),
        "slot": trunc_div(F.col("place"), shards),
    }
    kept = {
        name: F.col("row")[name] for name in rows.columns if name.lower() not in added
    }
    return placed.select(*(value.alias(name) for name, value in (kept | added).items()))


def row_number_at(
    shard: Column, slot: Column, total_rows: int, shards: int = SHARDS, seed: int = 0
) -> Column:
    """The ``row_number`` that :func:`assign_shards` puts at a place, such as the one where a training run stopped."""
    return unpermute(slot.cast("long") * shards + shard, F.lit(total_rows), F.lit(seed))


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Store the result of :func:`assign_shards` in a new folder, as ``shard=<n>/part=<m>`` in the order of slots.

    Each part is one file of ``rows_per_file`` consecutive slots, so a large shard is written by many tasks.
    A column named ``part`` is replaced.
    """
    parts = sharded.withColumn("part", trunc_div(F.col("slot"), rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.parquet(path, partitionBy=["shard", "part"])


def _salt_hot_keys(wrapped: DataFrame) -> DataFrame:
    """Give each row of a hot key a ``hash`` of its own, from its content and its number among identical rows.

    Which of those rows gets which number depends on how they were read, but no result can show that.
    """
    hot = find_hot_keys(wrapped, "hash").collect()
    if not hot:
        return wrapped
    is_hot = F.col("hash").isin([key["hash"] for key in hot])
    # Stored, the serials stay the same when a task is repeated.
    crowded = materialize(
        wrapped.filter(is_hot).withColumn("serial", F.monotonically_increasing_id()),
        "crowded",
    )
    copies = running_offsets(
        crowded.withColumn("serial", F.xxhash64("serial")),
        F.lit(1),
        ["serial"],
        ["tie"],
    )
    return wrapped.filter(~is_hot).unionByName(
        copies.select("row", F.xxhash64("tie", "offset").alias("hash"), "tie")
    )
