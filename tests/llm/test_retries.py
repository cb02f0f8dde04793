"""Tests that sampling and shard assignment are deterministic when tasks fail midway and are retried."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.llm import mixing
from starmill.llm.sharding import assign_shards
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents
from tests.test_resilience import fail_first_task_attempt


def mix_and_shard(df: DataFrame) -> DataFrame:
    packing = mixing.pack_documents(df, block_words=8)
    pieces_df = mixing.mix_sources(
        packing, mixing.standard_targets(packing.source_sizes)
    )
    return assign_shards(mixing.mixed_documents(df, pieces_df))


def test_task_retries_produce_same_mix_and_shards(spark, tmp_path):
    df = documents(
        spark, [(n, f"{n} " * (n % 13), "aa", f"s{n % 3}") for n in range(200)]
    ).repartition(3)
    assert_rows_equal(
        mix_and_shard(fail_first_task_attempt(df, tmp_path / "lost")), mix_and_shard(df)
    )
    assert (tmp_path / "lost").exists()
