"""Validate feed queries on full tables against a line-by-line reference parser."""

from __future__ import annotations

import ast
import json
from contextlib import suppress

import pytest

from starmill.plans.queries import quarantine_feed_lines
from starmill.sources.parquet import read_table
from starmill.sources.queries import recover_literal_records, scan_json_lines
from tests.helpers import assert_rows_equal, sample_data_dir, collect_rows


def reference_parse_line(line: str) -> tuple[str, object]:
    with suppress(ValueError):
        value = json.loads(line)
        return "json_object" if isinstance(value, dict) else "not_an_object", value
    with suppress(ValueError, SyntaxError):
        if isinstance(value := ast.literal_eval(line.strip()), dict):
            return "python_literal", value
    return "unreadable" if line.strip() else "blank", None


def flatten_record(record: dict) -> tuple:
    def value_if_type(value, *allowed_types):
        return value if type(value) in allowed_types else None

    rating = value_if_type(record.get("star_rating"), int, float)
    votes = [*(value_if_type(record.get("votes"), list) or []), None, None]
    return (
        *(
            value_if_type(record.get(key), str)
            for key in ("review_id", "asin", "reviewerID")
        ),
        None if rating is None else float(rating),
        value_if_type(record.get("review_date"), str),
        *(value_if_type(vote, int) for vote in votes[:2]),
        value_if_type(record.get("verified"), bool),
        value_if_type(
            (value_if_type(record.get("edition"), dict) or {}).get("binding"), str
        ),
        value_if_type(record.get("review_body"), str),
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def feed(request, spark, awkward_folder):
    data_dir = (
        awkward_folder if request.param == "awkward" else sample_data_dir("sf0.1")
    )
    return data_dir, [
        (line_no, line, *reference_parse_line(line))
        for line_no, line in collect_rows(read_table(spark, data_dir, "feed_lines"))
    ]


@pytest.mark.parametrize(
    ("query", "wanted"),
    [(scan_json_lines, "json_object"), (recover_literal_records, "python_literal")],
)
def test_parsed_records_match_reference_parser(spark, feed, query, wanted):
    data_dir, parsed_lines = feed
    expected = [
        (line_no, *flatten_record(record))
        for line_no, _, kind, record in parsed_lines
        if kind == wanted
    ]
    assert expected
    assert_rows_equal(query(spark, data_dir), expected)


def test_quarantined_lines_match_reference_parser(spark, feed):
    data_dir, parsed_lines = feed
    expected = [
        (line_no, kind, line)
        for line_no, line, kind, _ in parsed_lines
        if kind != "json_object"
    ]
    assert_rows_equal(quarantine_feed_lines(spark, data_dir), expected)
