"""Tests for TSV ingestion and export. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import random
import re

import pytest

from starmill import schemas
from starmill.session import build_session, temporary_settings
from starmill.sources import tsv
from starmill.sources.bronze import land_raw
from tests.helpers import (
    assert_rows_equal,
    day,
    physical_plan,
    collect_rows,
    table,
    write_lines,
)

NUM_COLUMNS = len(schemas.REVIEW_COLUMNS)


def split_by_hand(line: str) -> tuple[str | None, ...]:
    fields, remaining = [], line + "\t"
    while remaining:
        closing_quote = remaining.find('"', 1) if remaining.startswith('"') else 0
        if closing_quote < 0:
            fields.append(remaining[1:-1])
            break
        end = remaining.index("\t", closing_quote)
        fields.append(
            remaining[1:closing_quote]
            if closing_quote and end == closing_quote + 1
            else remaining[:end]
        )
        remaining = remaining[end + 1 :]
    return tuple(field or None for field in (fields + [""] * NUM_COLUMNS)[:NUM_COLUMNS])


def reference_parse_lines(lines: list[str]) -> list[tuple]:
    return [split_by_hand(line) for line in lines if line.strip(" \t")]


@pytest.fixture(scope="module")
def random_lines() -> list[str]:
    rng, tokens = random.Random(0), [
        *"\t\t\t\t aé📚\\#,'\r\x00\x01\x0b\x1f\x85\ufffe",
        '"',
        '"',
        '""',
    ]
    return [
        "",
        *(
            "".join(rng.choices(tokens, k=rng.choice([1, 2, 3, 6, 12, 90])))
            for _ in range(8_000)
        ),
    ]


def test_scan_tsv_matches_reference_parser_for_files_and_bronze(
    spark, tmp_path, random_lines
):
    source_path = str(tmp_path / "in")
    bronze_path = str(tmp_path / "bronze")
    write_lines(
        tmp_path / "in" / "more" / "one.tsv.gz", ["header", *random_lines[:100]]
    )
    write_lines(tmp_path / "in" / "two.tsv", ["", *random_lines[100:]])
    land_raw(spark, source_path, bronze_path, load_id=1)
    for path in (source_path, bronze_path):
        df = tsv.scan_tsv(spark, path)
        assert not re.search("Python|Exchange", physical_plan(df))
        assert_rows_equal(
            df,
            reference_parse_lines([line.removesuffix("\r") for line in random_lines]),
        )


def test_scan_tsv_works_when_session_is_reused_with_new_settings(spark, tmp_path):
    reused_session = build_session(settings={"spark.task.maxFailures": "7"})
    assert (
        tsv.scan_tsv(
            reused_session, write_lines(tmp_path / "one.tsv", ["header", "a"])
        ).count()
        == 1
    )


def test_split_lines_matches_reference_parser(spark, random_lines):
    lines_df = table(
        spark, "line_no long, line_text string", enumerate(["header", *random_lines], 1)
    )
    assert_rows_equal(tsv.split_lines(lines_df), reference_parse_lines(random_lines))


def test_skips_one_header_per_file_regardless_of_partitioning(spark, tmp_path):
    for file_index in range(30):
        write_lines(
            tmp_path / f"{file_index}.tsv", ["same"] * (2 if file_index else 3_001)
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.maxPartitionNum": "2",
    }
    with temporary_settings(spark, settings):
        df = tsv.scan_tsv(spark, str(tmp_path))
        assert (
            df.sparkSession is spark and df.count() == df.coalesce(1).count() == 3_029
        )


@pytest.mark.parametrize(
    ("escape", "field"), [("\\", '"a\t\\"b\\""'), ('"', '"a\t""b"""')]
)
def test_supports_custom_escape_and_line_ending(spark, tmp_path, escape, field):
    (tmp_path / "old.tsv").write_bytes(f'"x"\t\tX\r{field}\t1\n2\r'.encode())
    df = tsv.scan_tsv(
        spark, str(tmp_path), schema=None, line_ending="\r", escape=escape
    )
    assert df.columns == ["x0", "_c1", "X2"]
    assert_rows_equal(df, [('a\t"b"', "1\n2", None)])


def test_infers_columns_from_header_with_quoting_disabled(spark, tmp_path):
    path = write_lines(tmp_path / "other.tsv", ["a\tb.c\td", '1\t"open\t3', "4\tshort"])
    df = tsv.scan_tsv(spark, path, schema=None, quote="")
    assert df.columns == ["a", "b.c", "d"]
    assert_rows_equal(df, [("1", '"open', "3"), ("4", "short", None)])


def test_tolerates_lines_with_excess_delimiters(spark, tmp_path):
    lines = ["header", "a" + "\t" * 300_000, '"b"' + "\t" * 300_000]
    lines_df = table(spark, "line_no long, line_text string", enumerate(lines, 1))
    for df in (
        tsv.scan_tsv(spark, write_lines(tmp_path / "wide.tsv", lines)),
        tsv.split_lines(lines_df),
    ):
        assert_rows_equal(df, map(split_by_hand, "ab"))


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    rng, tokens = random.Random(0), [
        '""',
        "\r\n",
        *'\t"\n\r\\ #a📚\ufeff\u2028\xa0\x00\x1a\x85',
    ]
    values = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(6_000)]
    rows = [
        *zip(values[::2], values[1::2]),
        (None, None),
        ("", ""),
        ("a", "b"),
        ("x" * 60_000, "null"),
    ]
    tsv.write_tsv(
        table(spark, "a string, b string", rows).repartition(3), str(tmp_path)
    )
    assert_rows_equal(
        tsv.read_tsv_export(spark, str(tmp_path)),
        [(a or None, b or None) for a, b in rows],
    )

    csv_reader_rows = []
    for path in tmp_path.glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, delimiter="\t", strict=True)
        assert header == ["a", "b"]
        csv_reader_rows += records
    assert_rows_equal(csv_reader_rows, [(a or "", b or "") for a, b in rows])


def test_export_overwrites_previous_output(spark, tmp_path):
    for value in (1, -2):
        tsv.write_tsv(
            table(spark, "n int, d date", [(value, day("0987-06-05"))]), str(tmp_path)
        )
    assert collect_rows(tsv.read_tsv_export(spark, str(tmp_path), ["n", "d"])) == [
        ("-2", "0987-06-05")
    ]
