"""Tests that shard assignment is balanced, contiguous, deterministic and invertible, and uses no Python UDFs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from starmill.llm.permutations import FEISTEL_ROUNDS
from starmill.llm.sharding import assign_shards, row_number_at, write_shards
from starmill.session import temporary_settings
from tests.helpers import assert_rows_equal, physical_plan, collect_rows
from tests.llm.corpora import PYTHON_OPERATOR_PATTERN

ADDED_COLUMNS = ("row_number", "shard", "slot")


def reference_permuted_index(index: int, num_rows: int, seed: int) -> int:
    radix = math.isqrt(num_rows - 1) + 1
    while True:
        left, right = divmod(index, radix)
        for round_index in range(FEISTEL_ROUNDS):
            round_hash = 42
            for value, width in ((seed, 8), (round_index, 4), (right, 8)):
                round_hash = xxhash.xxh64_intdigest(
                    value.to_bytes(width, "little"), round_hash
                )
            left, right = right, (left + round_hash - (round_hash >> 63 << 64)) % radix
        if (index := left * radix + right) < num_rows:
            return index


def test_row_numbers_map_to_shard_positions_and_back(spark):
    sharded_df = assign_shards(spark.range(1_003).toDF("doc_id"), shards=16, seed=5)
    restored_row_number = row_number_at(
        F.col("shard"), F.col("slot"), 1_003, shards=16, seed=5
    )
    expected = [
        (n, *divmod(reference_permuted_index(n, 1_003, seed=5), 16), n)
        for n in range(1_003)
    ]
    assert_rows_equal(
        sharded_df.select("row_number", "slot", "shard", restored_row_number), expected
    )
    positions = [16 * slot + shard for _, slot, shard, _ in expected]
    assert (
        sorted(positions) == list(range(1_003))
        and abs(np.corrcoef(positions, range(1_003))[0, 1]) < 0.1
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).select(
        (F.col("id") % 100).alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    baseline = sorted(collect_rows(assign_shards(df)))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(collect_rows(assign_shards(df.repartition(7)))) == baseline
    assert sorted(collect_rows(assign_shards(df, seed=1))) != baseline


def test_shards_edge_case_rows_and_preserves_columns(odd):
    sharded_df = assign_shards(odd, shards=5)
    assert not re.search(PYTHON_OPERATOR_PATTERN, physical_plan(sharded_df))
    assert_rows_equal(
        sharded_df.select("slot", "shard"), [divmod(n, 5) for n in range(odd.count())]
    )
    assert_rows_equal(sharded_df.drop(*ADDED_COLUMNS), odd.drop(*ADDED_COLUMNS))


@pytest.mark.parametrize(("doc_id", "text"), [("null", "string(id)"), ("7", "'copy'")])
def test_hot_key_is_distributed_and_sharded_deterministically(
    spark, no_broadcast, doc_id, text
):
    df = spark.range(12_000).selectExpr(
        f"if(id % 2 = 0, {doc_id}, id) AS doc_id",
        f"if(id % 2 = 0, {text}, string(id)) AS text",
    )
    sharded_df = assign_shards(df, shards=5)
    assert not re.search(PYTHON_OPERATOR_PATTERN, physical_plan(sharded_df))
    actual = collect_rows(
        sharded_df.select("doc_id", "text", "slot", "shard", F.spark_partition_id())
    )
    assert max(Counter(row[4] for row in actual).values()) < 3_000
    assert sorted(row[2:4] for row in actual) == [divmod(n, 5) for n in range(12_000)]
    assert Counter(row[:2] for row in actual) == Counter(collect_rows(df))
    resharded_df = assign_shards(df.repartition(3), shards=5).select(
        "doc_id", "text", "slot", "shard"
    )
    assert set(collect_rows(resharded_df)) == {row[:4] for row in actual}


def test_empty_input_returns_no_rows(empty):
    assert_rows_equal(assign_shards(empty), [])


def test_output_files_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), shards=2),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").rglob("*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert slots == [
            list(range(start, min(start + 10, 25))) for start in (0, 10, 20)
        ]
