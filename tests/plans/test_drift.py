"""Test that feed batches with schema drift reach Silver and Gold intact via batch or streaming ingestion."""

from __future__ import annotations

import pytest

from starmill.operators.drift import union_batches
from starmill.plans import feed, gold
from starmill.plans.compaction import compact_table
from starmill.sources.batches import write_batch_partitions
from starmill.sources.parquet import append_table, read_table, scan_table_layouts
from starmill.streaming.ingest import ingest_new_batches
from starmill.streaming.runner import Stream
from tests.helpers import assert_rows_equal, sample_data_dir, silver, table


@pytest.mark.parametrize(
    "route",
    [[(99, 102)], [(99, 99), (100, 102)], [(101, 102), (99, 100)], "stream"],
    ids=str,
)
def test_ingestion_preserves_rows_columns_and_types_of_both_schemas(
    spark, tmp_path, route
):
    config = Stream(
        spark, *(str(tmp_path / name) for name in ("bronze", "silver", "progress"))
    )
    source_dfs = (
        read_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("feed_batches", "feed_batches_v2")
    )
    batch_dfs = [df.filter("batch_id BETWEEN 99 AND 102") for df in source_dfs]
    for df in batch_dfs:
        write_batch_partitions(df, config.source)
        if route == "stream":
            ingest_new_batches(config).awaitTermination()
    for first_batch, last_batch in [] if route == "stream" else route:
        feed.append_batches(
            spark, config.source, config.target, first_batch, last_batch
        )

    stored_types = sorted(
        sorted(df.dtypes) for df in scan_table_layouts(spark, config.target)
    )
    assert stored_types == sorted(sorted(df.dtypes) for df in batch_dfs)
    expected_df = union_batches(*batch_dfs)
    assert_rows_equal(
        gold.read_silver(spark, config.target).select(*expected_df.columns), expected_df
    )
    products_df = gold.build_gold_from_batches(
        spark, config.target, str(tmp_path / "gold")
    ).products
    expected_counts_df = (
        expected_df.dropna(subset="review_id")
        .groupBy("asin")
        .agg({"star_rating": "count"})
    )
    assert_rows_equal(products_df.select("asin", "total_reviews"), expected_counts_df)


def test_gold_merges_schemas_with_different_product_key_columns(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    append_table(silver(spark, [{"product_id": "a"}]), silver_path)
    append_table(
        table(
            spark,
            "asin string, reviewerid string, star_rating double",
            [("a", "c2", 2.5)],
        ),
        silver_path,
    )
    marts = gold.build_gold(spark, silver_path, str(tmp_path / "gold")).marts
    assert_rows_equal(marts.products.select("asin", "sum_rating"), [("a", 7)])
    assert_rows_equal(marts.reviewers.select("reviewerID"), [("c1",), ("c2",)])
    assert compact_table(spark, silver_path, str(tmp_path / "compacted")).count() == 2
