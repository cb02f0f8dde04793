"""Test feed ingestion into Bronze batches and Silver. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.plans import feed, gold, queries, silver
from starmill.session import temporary_settings
from starmill.sources.batches import MissingBatchError, write_batch_partitions
from starmill.sources.feed import scan_json_lines
from starmill.sqltext import load_sql
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    sample_data_dir,
    table,
    write_lines,
)


def test_split_feed_batches_records_in_order_with_one_column_per_key(spark, tmp_path):
    lines = [
        '{"asin": "a", "edition": {"pages": 9}}',
        "",
        "{'asin': 'bare literal'}",
        "({'asin': 'b', 'votes': [1, 2]})",
        '{"asin": "cut',
        " {} ",
        "dict(asin='call')",
        '{"asin": "first", "asin": "c"}',
        '[{"asin": "in an array"}]',
        '{"asin": "c"}',
    ]
    bronze_df = feed.split_feed(
        spark,
        write_lines(tmp_path / "feed.json.gz", lines),
        str(tmp_path / "out"),
        batch_rows=2,
    )
    assert bronze_df.columns == ["batch_id", "record_no", "asin", "edition", "votes"]
    assert_rows_equal(
        bronze_df,
        [
            (1, 1, "a", {"pages": 9}, None),
            (1, 2, "b", None, [1, 2]),
            (2, 1, None, None, None),
            (2, 2, "c", None, None),
            (3, 1, "c", None, None),
        ],
    )


@pytest.mark.parametrize("suffix", ["json", "json.gz"])
def test_split_feed_fills_batches_in_order_across_partitions(
    spark, tmp_path, no_broadcast, suffix
):
    lines = [
        line
        for n in range(150_000)
        for line in [json.dumps({"n": n})] + ["noise"] * (n % 97 == 0)
    ]
    write_lines(tmp_path / "in" / f"a.{suffix}", lines[:100])
    write_lines(tmp_path / "in" / f"b.{suffix}", lines[100:])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        bronze_df = feed.split_feed(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (
        bronze_df.filter(
            "n = (batch_id - 1) * 100000 + record_no - 1 AND record_no <= 100000"
        ).count()
        == 150_000
    )
    assert bronze_df.count() == 150_000


@pytest.mark.parametrize(
    ("lines", "expected"), [([], []), (["noise"], []), (["{}", "{}"], [(1, 1), (1, 2)])]
)
def test_split_feed_handles_input_with_no_fields(spark, tmp_path, lines, expected):
    assert_rows_equal(
        feed.split_feed(
            spark, write_lines(tmp_path / "feed.gz", lines), str(tmp_path / "out")
        ),
        expected,
    )


def test_inferred_schema_reads_all_records_losslessly(spark, tmp_path):
    records = [
        {"n": 1, "e": {"a": [1]}, "mixed": "5"},
        {"n": 2.5, "e": {"b": "x"}, "mixed": 5},
    ]
    path = write_lines(tmp_path / "feed.json", map(json.dumps, records))
    feed.profile_feed(spark, path, str(tmp_path / "report"))
    schema = StructType.fromJson(
        json.loads((tmp_path / "report" / "schema.json").read_text())
    )
    parsed_df = (
        scan_json_lines(spark, path, schema).orderBy("line_no").select(*schema.names)
    )
    assert list(map(json.loads, parsed_df.toJSON().collect())) == records


def test_inferred_schema_handles_deep_nesting_and_metadata_column_collisions(
    spark, tmp_path
):
    nested_json = '{"a":' * 1_200 + "7" + "}" * 1_200
    path = write_lines(
        tmp_path / "feed.json",
        [f'{{"line_no": "x", "deep": {nested_json}}}', '{"line_no": "y"}'],
    )
    profile_df = feed.profile_feed(spark, path, str(tmp_path / "report"))
    assert_rows_equal(
        profile_df, [("line_no", "string", 2, 0), ("deep", "object", 1, 1)]
    )
    schema = StructType.fromJson(
        json.loads((tmp_path / "report" / "schema.json").read_text())
    )
    parsed_df = scan_json_lines(spark, path, schema).selectExpr(
        "line_no", "line_no_2", "deep IS NOT NULL"
    )
    assert_rows_equal(parsed_df, [(1, "x", True), (2, "y", False)])


@pytest.mark.parametrize("depth", [300, 990, 1_200, 50_000])
def test_split_feed_preserves_deeply_nested_value_alongside_typed_fields(
    spark, tmp_path, depth
):
    nested_json = "[" * depth + "7" + "]" * depth
    line = f'{{"asin": "a", "e": {{"n": 1, "deep": {nested_json}}}}}'
    path = write_lines(tmp_path / "feed.gz", [line, line.replace("7", "7,")])
    bronze_df = feed.split_feed(spark, path, str(tmp_path / "out"))
    assert_rows_equal(
        bronze_df.selectExpr("asin", "e.n", """replace(to_json(e.deep), '"')"""),
        [("a", 1, nested_json)],
    )
    assert_rows_equal(
        feed.quarantine_feed(spark, path, str(tmp_path / "skipped")).select("line_no"),
        [(2,)],
    )


def test_split_feed_stores_record_with_oversized_integer(spark, tmp_path):
    path = write_lines(tmp_path / "feed.gz", [f'{{"asin": "a", "n": {"9" * 5_000}}}'])
    assert_rows_equal(
        feed.split_feed(spark, path, str(tmp_path / "out")), [(1, 1, "a", float("inf"))]
    )


def test_split_feed_stores_record_with_ten_thousand_keys(spark, tmp_path):
    path = write_lines(
        tmp_path / "feed.json",
        [json.dumps({f"key{n}": n for n in range(10_001)}), "{}"],
    )
    bronze_df = feed.split_feed(spark, path, str(tmp_path / "batches"))
    assert len(bronze_df.columns) == 10_003
    assert_rows_equal(bronze_df.select("key0", "key10000"), [(0, 10_000), (None, None)])


def test_object_with_dynamic_keys_can_be_declared_as_map(spark, tmp_path):
    records = ({"e": {"voters": {f"u{n}": {"up": n}}}} for n in range(999))
    path = write_lines(tmp_path / "feed.json", map(json.dumps, records))
    bronze_df = feed.split_feed(
        spark, path, str(tmp_path / "batches"), maps=["e.voters"]
    )
    assert dict(bronze_df.dtypes)["e"] == "struct<voters:map<string,struct<up:bigint>>>"
    assert (
        bronze_df.filter(
            "e.voters[concat('u', record_no - 1)].up = record_no - 1"
        ).count()
        == 999
    )


def test_split_feed_does_not_overwrite_or_return_existing_batches(spark, tmp_path):
    bronze_path = str(tmp_path / "out")
    feed.split_feed(
        spark,
        write_lines(tmp_path / "long.gz", ['{"n": 1}'] * 3),
        bronze_path,
        batch_rows=1,
    )
    second_feed_path = write_lines(tmp_path / "short.gz", ['{"n": 2}'])
    with pytest.raises(FileExistsError, match="up to 3"):
        feed.split_feed(spark, second_feed_path, bronze_path)
    assert_rows_equal(
        feed.split_feed(spark, second_feed_path, bronze_path, first_batch=4),
        [(4, 1, 2)],
    )


def test_quarantine_preserves_raw_lines_and_line_numbers(spark, tmp_path):
    path = write_lines(tmp_path / "feed.json.gz", ["{}", " noise ", "", " noise "])
    quarantined_df = feed.quarantine_feed(
        spark, path, str(tmp_path / "quarantine")
    ).drop("source_file")
    assert_rows_equal(
        quarantined_df,
        [(2, "unreadable", " noise "), (3, "blank", ""), (4, "unreadable", " noise ")],
    )


def test_append_preserves_existing_rows_and_stops_at_missing_batch(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    write_batch_partitions(
        table(
            spark,
            "batch_id long, review_id string",
            [(1, None), (2, "b"), (3, "c"), (5, "e")],
        ),
        bronze_path,
    )
    feed.append_batches(spark, bronze_path, silver_path, 1, 2)
    with pytest.raises(MissingBatchError, match="batch 4"):
        feed.append_batches(spark, bronze_path, silver_path, 2, 5)
    assert_rows_equal(
        spark.read.parquet(silver_path).select("batch_id", "review_id"),
        [(1, None), (2, "b"), (2, "b"), (3, "c")],
    )


def test_append_handles_nested_schema_drift(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    for batch_id, edition_fields in enumerate(
        ["pages: long", "pages: long, binding: string", "pages: string"], 1
    ):
        write_batch_partitions(
            table(
                spark,
                f"batch_id long, edition struct<{edition_fields}>",
                [(batch_id, None)],
            ),
            bronze_path,
        )
        feed.append_batches(spark, bronze_path, silver_path, batch_id, batch_id)
    silver_df = gold.read_silver(spark, silver_path)
    assert (
        silver_df.count() == 3
        and dict(silver_df.dtypes)["edition"] == "struct<pages:string,binding:string>"
    )


def test_mixed_type_votes_and_flags_convert_to_silver(spark, tmp_path):
    records = [
        {"votes": votes, "verified": flag}
        for votes, flag in (([1, 2], True), ("none", 1), ([True], False))
    ]
    path = write_lines(
        tmp_path / "feed.gz",
        (json.dumps(record | {"review_id": "r"}) for record in records),
    )
    feed.split_feed(spark, path, str(tmp_path / "bronze"))
    silver_df = silver.batches_to_silver(
        spark, [str(tmp_path / "bronze")], str(tmp_path / "silver")
    )
    expected = [(1, 2, "Y"), (None, None, None), (None, None, "N")]
    assert_rows_equal(
        silver_df.select("helpful_votes", "total_votes", "verified_purchase"), expected
    )


@pytest.mark.parametrize("typed_first", [True, False])
def test_marts_aggregate_feeds_with_type_drift(spark, tmp_path, typed_first):
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    review = {
        "review_id": "r",
        "asin": "a",
        "reviewerID": "c",
        "review_date": "2021-03-04",
    }
    for first_batch, ratings in enumerate(
        [[5, 1], [2.5, "4", "five", None, True, [3]]], 1
    ):
        lines = (
            json.dumps(review | {"star_rating": rating, "votes": [rating]})
            for rating in ratings
        )
        path = write_lines(tmp_path / f"{first_batch}.gz", lines)
        assert len(
            feed.split_feed(spark, path, bronze_path, first_batch=first_batch).collect()
        ) == len(ratings)
    if typed_first:
        votes_df = (
            silver.batches_to_silver(spark, [bronze_path], silver_path)
            .select("helpful_votes")
            .dropna()
        )
        assert_rows_equal(votes_df, [(5,), (1,), (2,), (4,)])
    else:
        feed.append_batches(spark, bronze_path, silver_path, 1, 2)
    products_df = gold.build_gold(
        spark, silver_path, str(tmp_path / "gold")
    ).marts.products
    assert_rows_equal(
        products_df.select("asin", "total_reviews", "sum_rating"), [("a", 4, 12)]
    )


def test_both_batch_schemas_convert_to_silver(spark, awkward_folder):
    for data_dir in (sample_data_dir("sf0.01"), awkward_folder):
        silver_df = queries.batches_to_silver(spark, data_dir)
        assert (
            silver_df.schema == schemas.SILVER
            and silver_df.select("ingestion_timestamp").dropna().distinct().count() == 1
        )
        assert_matches_sql(
            silver_df.drop("ingestion_timestamp"), load_sql("typed_batches"), data_dir
        )
