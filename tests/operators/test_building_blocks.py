"""Test joins, row numbering, sampling and connected components for correctness and skew handling."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmill.operators.components import connected_components
from starmill.operators.joins import salted_join, semi_join, anti_join
from starmill.operators.numbering import add_global_row_numbers, rank_top_k
from starmill.operators.sampling import draw_sample
from tests.helpers import (
    assert_rows_equal,
    physical_plan,
    collect_rows,
    rows_per_task,
    table,
)


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = table(spark, "k string", [("a",), ("b",), (None,)])
    right_df = table(spark, "k string", [("a",), (None,)] * 2)
    assert_rows_equal(semi_join(left_df, right_df, ["k"]), [("a",), (None,)])
    assert_rows_equal(anti_join(left_df, right_df, ["k"]), [("b",)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, no_broadcast, how
):
    facts_df = spark.range(120_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 500)
    )
    counts_df = facts_df.groupBy("key").count().filter(F.col("key") != 7)
    joined_df = salted_join(
        facts_df, counts_df, key="key", size="count", spread_by="id", how=how
    )
    assert sorted(collect_rows(joined_df)) == sorted(
        collect_rows(facts_df.join(counts_df, "key", how))
    )
    assert max(rows_per_task(joined_df)) < 120_000 / 3


def test_global_row_numbers_are_ordered_across_partitions(spark, no_broadcast):
    numbered_df = add_global_row_numbers(
        spark.range(5_000).repartition(5), [F.desc("id")], "number"
    )
    assert dict(collect_rows(numbered_df)) == {n: 5_000 - n for n in range(5_000)}
    assert len(rows_per_task(numbered_df)) > 1


def test_rank_top_k_avoids_global_sort(spark):
    top_df = rank_top_k(spark.range(1_000, numPartitions=4), [F.desc("id")], 2)
    assert collect_rows(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in physical_plan(
        top_df
    ) and "Exchange" not in physical_plan(top_df)


@pytest.mark.parametrize("size", [500, 5_000])
def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark, size):
    df = spark.range(40_000)
    sample = {n for (n,) in collect_rows(draw_sample(df, "id", size))}
    assert len(sample) == size
    assert sample == {
        n
        for (n,) in collect_rows(
            draw_sample(df.repartition(7), "id", size, population=41_000)
        )
    }
    assert sample != {n for (n,) in collect_rows(draw_sample(df, "id", size, seed=1))}
    assert sum(sample) / size == pytest.approx(20_000, abs=4 * 11_547 / size**0.5)


@pytest.mark.parametrize("population", [0, 200_000, 10**9])
def test_sample_is_independent_of_population_estimate(spark, population):
    df = spark.range(40_000)
    assert collect_rows(
        draw_sample(df, "id", 5_000, population=population)
    ) == collect_rows(draw_sample(df, "id", 5_000))


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    assert_rows_equal(
        draw_sample(table(spark, "k string", [("a",), (None,)]), "k", 5_000),
        [("a",), (None,)],
    )


def test_connected_components_handles_long_chain_star_and_isolated_pair(spark):
    chain = [f"link{n}" for n in random.Random(0).sample(range(300), 300)]
    star = ["hub", *(f"spoke{n}" for n in range(200))]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in star),
        ("a", "b"),
        ("b", "a"),
        ("loop", "loop"),
    ]
    components = defaultdict(list)
    for node, label in collect_rows(
        connected_components(table(spark, "left string, right string", edges))
    ):
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ["a", "b"]])
    )
    assert all(label in nodes for label, nodes in components.items())
