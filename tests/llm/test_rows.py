"""Tests for running offsets, salted joins and permutations, covering correctness and data skew."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from starmill.llm.permutations import permute, unpermute
from starmill.llm.rows import salted_join, running_offsets, scan_texts
from tests.helpers import collect_rows, rows_per_task, table


def test_offsets_match_running_sums_without_partition_skew(spark, no_broadcast):
    df = spark.range(6_000).select(
        F.xxhash64("id").alias("hash"), F.least("id", F.lit(2)).alias("group"), "id"
    )
    offsets_df = running_offsets(df, F.col("id") % 7, ["hash"], ["group"])
    hot_key_rows = sorted(
        collect_rows(
            offsets_df.filter("group = 2").select(
                "hash", F.col("id") % 7, "offset", "total"
            )
        )
    )
    *offsets, total = accumulate(
        (amount for _, amount, _, _ in hot_key_rows), initial=0
    )
    assert [row[2:] for row in hot_key_rows] == [(offset, total) for offset in offsets]
    assert max(rows_per_task(offsets_df)) < 6_000 / 3


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, no_broadcast):
    left_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 500)
    )
    right_df = table(
        spark,
        "key long, value string",
        [(-1, "hot"), (1, "one"), (1, "again"), (None, "null")],
    )
    joined_df = salted_join(left_df, right_df, "key", "id", "left")
    assert sorted(collect_rows(joined_df)) == sorted(
        collect_rows(left_df.join(right_df, "key", "left"))
    )
    assert max(rows_per_task(joined_df)) < 90_000 / 3


def test_scan_returns_one_result_per_row_and_distributes_duplicates(
    spark, no_broadcast
):
    doc_id = F.when(F.col("id") % 2 == 0, F.col("id"))
    df = spark.range(90_000).select(
        doc_id.alias("doc_id"), F.when(doc_id.isNull(), "a b").alias("text")
    )
    scan = scan_texts(
        df,
        F.transform(F.split("text", " "), lambda word: F.struct(word.alias("word"))),
        "words",
    )
    result_df = scan.per_row(
        scan.found.distinct().groupBy("document").agg(F.count("word").alias("words"))
    )
    assert dict(collect_rows(result_df.groupBy("words").count())) == {
        2: 45_000,
        None: 45_000,
    }
    assert max(rows_per_task(result_df)) < 90_000 / 3


def test_permutation_is_invertible_for_every_size(spark):
    index = F.col("index")
    size = F.col("id")
    key = F.lit(7)
    indices_df = spark.range(1, 130).withColumn(
        "index", F.explode(F.sequence(F.lit(0), size - 1))
    )
    positions_by_size = defaultdict(list)
    for n, original, permuted, restored in collect_rows(
        indices_df.withColumn("place", permute(index, size, key)).withColumn(
            "back", unpermute(F.col("place"), size, key)
        )
    ):
        positions_by_size[n].append(permuted)
        assert restored == original
    assert all(
        sorted(positions) == list(range(n))
        for n, positions in positions_by_size.items()
    )


def test_very_large_permutation_stays_in_range(spark):
    size, key = F.lit(3 * 10**12 + 1), F.lit(0)
    permuted_df = spark.range(0, 3 * 10**12, 10**10).withColumn(
        "place", permute(F.col("id"), size, key)
    )
    assert (
        permuted_df.filter(
            (F.col("place") < size)
            & (unpermute(F.col("place"), size, key) == F.col("id"))
        ).count()
        == 300
    )
