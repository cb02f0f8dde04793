"""Edge case tests for parsing, rounding and date expressions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starmill.functions.arithmetic import floor_div, rounded_mean
from starmill.functions.dates import (
    first_month_index,
    month_index,
    period_label,
    utc_date,
    year_and_month,
)
from starmill.functions.parsing import text_to_date, text_to_int
from starmill.functions.ratings import rejection_pct
from starmill.session import temporary_settings
from tests.helpers import day, collect_rows, table

VALID_INTEGERS = {
    "4": 4,
    "4.7": 4,
    "-4.7": -4,
    " 3 ": 3,
    "\t3\r\n": 3,
    "+4": 4,
    "2.": 2,
    ".5": 0,
    "-.5": 0,
    "0000000000000000005": 5,
    "4.99999999999999999999": 4,
    "2147483647.9": 2**31 - 1,
    "-2147483648.9": -(2**31),
}
INVALID_INTEGERS = [
    None,
    "",
    " ",
    ".",
    "+",
    "1e0",
    "1,204",
    "five",
    "５",
    " 3",
    "3 4",
    "4d",
    "NaN",
    "2147483648",
]
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-13-01",
    "2024-3-4",
    " 2024-03-04",
    "2024-03-04\n",
    "2024-03-04 10:00",
]


def round_half_up(number: Decimal) -> float:
    return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_plain_decimals_and_strict_iso_dates(spark, ansi):
    int_cases = VALID_INTEGERS | dict.fromkeys(INVALID_INTEGERS)
    date_cases = {
        text: day(text) for text in ("2024-02-29", "0001-01-01", "9999-12-31")
    } | dict.fromkeys(INVALID_DATES)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for parse, expected in ((text_to_int, int_cases), (text_to_date, date_cases)):
            input_df = table(spark, "text string", [(text,) for text in expected])
            assert (
                dict(collect_rows(input_df.select("text", parse(F.col("text")))))
                == expected
            )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    cases = [(total, n) for n in range(1, 81) for total in range(-n, 5 * n + 1)] + [
        (2**62 + 1, 2**60)
    ]
    means_df = table(spark, "total long, n long", cases).select(
        rounded_mean(F.col("total"), F.col("n"))
    )
    assert [mean for (mean,) in collect_rows(means_df)] == [
        round_half_up(Decimal(total) / n) for total, n in cases
    ]


def test_rejection_pct_rounds_shortest_repr_of_double(spark):
    cases = [(low, n) for n in range(1, 201) for low in range(n + 1)]
    rates_df = table(spark, "low long, n long", cases).select(
        rejection_pct(F.col("low"), F.col("n"))
    )
    actual = dict(zip(cases, (rate for (rate,) in collect_rows(rates_df))))
    assert actual == {
        (low, n): round_half_up(Decimal(repr(low / n * 100))) for low, n in cases
    }
    assert actual[23, 160] == 14.37


def test_metrics_are_null_when_rating_count_is_zero(spark):
    unrated_df = table(spark, "total long, n long", [(None, 0), (0, 0)])
    metrics_df = unrated_df.select(
        rounded_mean(F.col("total"), F.col("n")),
        rejection_pct(F.col("total"), F.col("n")),
    )
    assert collect_rows(metrics_df) == [(None, None)] * 2


def test_floor_div_rounds_negative_numbers_down(spark):
    assert collect_rows(spark.range(-7, 8).select(floor_div(F.col("id"), 3))) == [
        (n // 3,) for n in range(-7, 8)
    ]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_date_ignores_session_time_zone(spark, zone):
    iso_strings = (
        "1969-12-31T23:59:59.500000",
        "2024-01-01T00:00:00",
        "2024-01-01T23:59:59",
    )
    timestamps = [dt.datetime.fromisoformat(f"{text}+00:00") for text in iso_strings]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        dates_df = table(spark, "at timestamp", [(ts,) for ts in timestamps]).select(
            utc_date(F.col("at"))
        )
        assert collect_rows(dates_df) == [(ts.date(),) for ts in timestamps]


def test_month_index_round_trips_to_year_and_month(spark):
    dates_df = table(spark, "d date", [(day("0987-01-31"),), (day("2021-12-01"),)])
    months_df = dates_df.select(month_index(F.col("d")).alias("index"))
    labels_df = months_df.select("index", period_label(*year_and_month(F.col("index"))))
    assert collect_rows(labels_df) == [
        (987 * 12, "987-01"),
        (first_month_index(day("2021-12-01")), "2021-12"),
    ]
    with pytest.raises(ValueError, match="first day"):
        first_month_index(day("2021-12-02"))
