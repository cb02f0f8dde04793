"""Tests for feed line classification, typed parsing and schema inference. All lines are synthetic."""

from __future__ import annotations

import json
import random
from contextlib import suppress

from pyspark.sql.types import StructType

from starmill.sources import feed, inference
from tests.helpers import (
    assert_rows_equal,
    physical_plan,
    collect_rows,
    table,
    write_lines,
)

RECORD_SCHEMA = "s string, n double, b boolean, v array<long>, e struct<k:string>"

LINES_BY_KIND = {
    "json_object": [
        "{}",
        ' {"a": 1}\t',
        '{"a": 1, "a": 2}',
        ' {"a": 1}',
        '{"a": 1e999}',
        '{"": {"b": []}}',
    ],
    "blank": ["", " \t", "　"],
    "not_an_object": [
        '[{"a": 5}]',
        '"text"',
        "7",
        "true",
        "null",
        '[{"a": 1, "a": 2}]',
    ],
    "python_literal": [
        "{'a': 3, 'b': True}",
        "({'a': 4})",
        '({"a": 4})',
        '{"a": None}',
        '{"a": 1,}',
        "{1: (2, 3)}",
    ],
    "unreadable": [
        "{bad",
        '{"a": 1',
        '{"a": 1},',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}] [1',
        '{"a": NaN}',
        '{"a": 01}',
        "{'a': true}",
        "{'a': set()}",
        "{1, 2}",
        "[{'a': 1}]",
        "dict(a=6)",
        "INFO feed restarted",
        "(" * 500,
        "-" * 100_000 + "1",
        "{'a': " + "9" * 400 + " + 1j}",
    ],
}


def make_lines_df(spark, lines):
    return table(spark, "line_no long, line_text string", enumerate(lines))


def test_every_line_is_parsed_or_rejected_with_reason(spark):
    expected = {line: kind for kind, lines in LINES_BY_KIND.items() for line in lines}
    lines_df = make_lines_df(spark, expected)
    assert (
        dict(collect_rows(feed.classify_lines(lines_df).select("line_text", "kind")))
        == expected
    )
    combined_df = (
        feed.parse_json_records(lines_df)
        .select("line_no")
        .union(feed.get_rejected_lines(lines_df).select("line_no"))
    )
    assert sorted(collect_rows(combined_df)) == [(n,) for n in range(len(expected))]


def test_parsing_does_not_execute_code(spark, tmp_path):
    # Synthetic code injection payload that would create a file if executed.
    payload = f"open({str(tmp_path / 'attacked')!r}, 'w')"
    rejected_df = feed.get_rejected_lines(
        make_lines_df(spark, [payload, f"({{'a': {payload}}})"])
    )
    assert collect_rows(rejected_df.select("reason")) == [("unreadable",)] * 2
    assert not (tmp_path / "attacked").exists()


def test_type_mismatch_nulls_only_affected_column(spark, tmp_path):
    expected_by_line = {
        r'{"s": "a\tb é📚", "n": 4, "b": false}': ("a\tb é📚", 4.0, False, None, None),
        '{"s": 5, "n": "5", "b": "true", "v": "1", "e": "x"}': (
            None,
            None,
            None,
            None,
            None,
        ),
        '{"s": ["x"], "n": true, "b": 1, "v": {}, "e": []}': (
            None,
            None,
            None,
            None,
            None,
        ),
        '{"S": "upper", "n": 1, "n": 25e-1}': (None, 2.5, None, None, None),
        '{"v": [1, 2.0, "3", null, 9223372036854775808, 1e0]}': (
            None,
            None,
            None,
            [1, *[None] * 5],
            None,
        ),
        '{"s": "", "v": [], "e": {"k": 3, "other": 1}}': (
            "",
            None,
            None,
            [],
            {"k": None},
        ),
    }
    schema = StructType.fromDDL(RECORD_SCHEMA)
    df = feed.scan_json_lines(
        spark, write_lines(tmp_path / "feed.json.gz", ["", *expected_by_line]), schema
    )
    assert_rows_equal(
        df.drop("source_file"),
        [(n, *values) for n, values in enumerate(expected_by_line.values(), 2)],
    )


def test_infers_schema_when_none_is_given(spark, tmp_path):
    path = write_lines(
        tmp_path / "feed.json",
        ['{"a": 1, "A": "x"}', '{"line_no": true, "A": "y", "A": "z"}'],
    )
    df = feed.scan_json_lines(spark, path, schema=None).drop("source_file")
    assert df.columns == ["line_no", "a", "A_2", "line_no_2"]
    assert_rows_equal(df, [(1, 1, "x", None), (2, None, "z", True)])


def test_python_literals_follow_json_type_rules(spark, tmp_path):
    path = write_lines(
        tmp_path / "feed.txt",
        [
            r"{'asin': 'it\'s \x41', 'star_rating': 4, 'votes': [1, True], 'verified': False}",
            "({'asin': 'first', 'asin': 'last', 'star_rating': True, 'votes': (1, 2), 'edition': {'binding': 'b'}})",
            "{'asin': b'bytes', 'star_rating': -2.5, 'votes': [2.0, 3], 'verified': None}",
            '{"asin": "plain JSON"}',
        ],
    )
    df = feed.flatten_reviews(feed.scan_literal_lines(spark, path))
    assert_rows_equal(
        df.select(
            "asin", "star_rating", "helpful_votes", "total_votes", "verified", "binding"
        ),
        [
            ("it's A", 4.0, 1, None, False, None),
            ("last", None, None, None, None, "b"),
            (None, -2.5, None, 3, None, None),
        ],
    )


def test_each_parser_appears_once_in_physical_plan(spark, tmp_path):
    records_df = feed.scan_json_lines(
        spark, write_lines(tmp_path / "feed.json", ["{}"])
    )
    plan = physical_plan(feed.flatten_reviews(records_df).filter("asin > ''"))
    assert (
        plan.count("columnNameOfCorruptRecord") == 1
        and plan.count(") ArrowEvalPython") == 1
    )


def random_line(rng: random.Random) -> str:
    """Generate a JSON line with duplicate keys and mixed types, sometimes corrupted by an inserted fragment."""

    def generate_object(depth: int) -> str:
        keys = rng.choices(
            ["s", "n", "b", "v", "e", "k", "S", "\\u0073", "values", "fault"],
            k=rng.randrange(5),
        )
        return (
            "{" + ", ".join(f'"{key}": {generate_value(depth)}' for key in keys) + "}"
        )

    def generate_value(depth: int) -> str:
        if depth and rng.random() < 0.35:
            json_array = (
                "["
                + ",".join(generate_value(depth - 1) for _ in range(rng.randrange(4)))
                + "]"
            )
            return rng.choice([json_array, generate_object(depth - 1)])
        return rng.choice(
            [
                '"5"',
                '""',
                '"é\\n📚"',
                '"NaN"',
                "5",
                "-3",
                "2.0",
                "1e2",
                str(2**63),
                "true",
                "null",
            ]
        )

    text = generate_object(depth=2)
    fragment = rng.choice(
        ["}", "]", ",", '"', " ", "\t", "{}", '],"x":[5', "]}}", "/**/"]
    )
    offset = rng.choice([0, len(text), rng.randrange(len(text))])
    return text[:offset] + fragment + text[offset:] if rng.random() < 0.3 else text


def test_parsing_random_lines_matches_reference_parser(spark):
    def value_if_type(value, *allowed_types):
        return value if type(value) in allowed_types else None

    rng, expected = random.Random(0), []
    lines = [random_line(rng) for _ in range(6_000)]
    for line_no, line in enumerate(lines):
        with suppress(ValueError):
            get_field = json.loads(line).get
            number, votes, edition = (
                value_if_type(get_field("n"), int, float),
                value_if_type(get_field("v"), list),
                value_if_type(get_field("e"), dict),
            )
            record = {
                "s": value_if_type(get_field("s"), str),
                "n": None if number is None else float(number),
                "b": value_if_type(get_field("b"), bool),
                "v": votes
                and [
                    None if vote == 2**63 else value_if_type(vote, int)
                    for vote in votes
                ],
                "e": (
                    None
                    if edition is None
                    else {"k": value_if_type(edition.get("k"), str)}
                ),
            }
            expected.append((line_no, record))
    assert_rows_equal(
        feed.parse_json_records(
            make_lines_df(spark, lines), StructType.fromDDL(RECORD_SCHEMA)
        ),
        expected,
    )
    rejected_line_nos = {
        line_no
        for (line_no,) in collect_rows(
            feed.get_rejected_lines(make_lines_df(spark, lines)).select("line_no")
        )
    }
    assert rejected_line_nos == set(range(len(lines))) - {
        line_no for line_no, _ in expected
    }


def test_fields_are_profiled_over_all_records(spark):
    lines = [
        '{"long": 1, "wide": 1, "mixed": 1, "never": null, "list": [1], "object": {"a": 1}, "twice": "x", "twice": 2}',
        '{"long": -2, "wide": 1.0, "mixed": [1], "list": ["a"], "object": {"b": [true]}, "Long": true}',
        '{"huge": 9223372036854775808}',
        "{}",
        "{'ignored': 1}",
    ]
    profile_df = inference.profile_fields(
        inference.count_value_shapes(
            feed.parse_json_records(make_lines_df(spark, lines))
        )
    )
    assert_rows_equal(
        profile_df,
        [
            ("long", "long", 2, 2),
            ("Long", "boolean", 1, 3),
            ("wide", "double", 2, 2),
            ("huge", "double", 1, 3),
            ("mixed", "string", 2, 2),
            ("never", "string", 0, 4),
            ("list", "array", 2, 2),
            ("object", "object", 2, 2),
            ("twice", "long", 1, 3),
        ],
    )


def test_inferred_schema_handles_special_and_colliding_field_names(spark, tmp_path):
    lines = [
        '{"a": 1, "A": "x", "b.c d": {"e`f": [1], "G": 1, "g": 2}, "": true}',
        '{"b.c d": {"e`f": [2.5]}, "id": 3}',
    ]
    records_df = feed.parse_json_records(make_lines_df(spark, lines))
    schema = inference.infer_record_schema(records_df, reserved=["id"])
    feed.apply_inferred_schema(records_df, schema).write.parquet(
        str(tmp_path / "typed")
    )
    assert spark.read.parquet(str(tmp_path / "typed")).orderBy("line_no").drop(
        "line_no"
    ).toArrow().to_pylist() == [
        {
            "_2": True,
            "a": 1,
            "A_2": "x",
            "b.c d": {"e`f": [1.0], "g": 2, "G_2": 1},
            "id_2": None,
        },
        {
            "_2": None,
            "a": None,
            "A_2": None,
            "b.c d": {"e`f": [2.5], "g": None, "G_2": None},
            "id_2": 3,
        },
    ]
