"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.arithmetic import floor_div, trunc_div

# No genuine review is older than this; earlier dates are placeholders.
EARLIEST_REVIEW_DATE = dt.date(1990, 1, 1)

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), _SECONDS_PER_DAY).cast("int")
    )


def has_plausible_date() -> Column:
    """Return whether a Silver row's review date is between 1990 and its ingestion date."""
    return F.col("review_date").between(
        EARLIEST_REVIEW_DATE, utc_date(F.col("ingestion_timestamp"))
    )


def month_index(date: Column) -> Column:
    """Return the months since the start of year 0, so that month intervals can be computed by subtraction."""
    return F.year(date) * 12 + F.month(date) - 1


def first_month_index(first_day: dt.date) -> int:
    """Return the :func:`month_index` of a date, which must be the first day of a month."""
    if first_day.day != 1:
        raise ValueError(f"{first_day} is not the first day of a month")
    return first_day.year * 12 + first_day.month - 1


def year_and_month(index: Column) -> tuple[Column, Column]:
    """Convert a :func:`month_index` to ``review_year`` and ``review_month`` columns."""
    return (
        trunc_div(index, 12).cast("int").alias("review_year"),
        (index % 12 + 1).cast("int").alias("review_month"),
    )


def period_label(year: Column, month: Column) -> Column:
    """Format a year and month as a chart label, such as ``2021-03``."""
    return F.concat(
        year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )
