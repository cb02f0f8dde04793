"""Column profiling for Silver, to surface data-quality issues that no declared rule covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField

from starmill import schemas
from starmill.operators.drift import union_all

_BLANK_PATTERN = r"\A[ \t\r\n]*\z"


def profile_silver(
    reviews: DataFrame, columns: Sequence[str] = schemas.REVIEW_COLUMNS
) -> DataFrame:
    """Profile string, integer and date columns: non-null, null, blank and distinct counts, min, max and mode.

    All statistics are exact and computed in one scan. Counts are partially aggregated before the shuffle, and
    values are returned as strings. Ties for the mode resolve to the smallest value.
    """
    unpivoted_df = reviews.select(
        F.inline(
            F.array(*(_to_sortable_value(reviews.schema[name]) for name in columns))
        )
    )
    value_counts_df = unpivoted_df.groupBy("column_name", "number", "text").agg(
        F.count("*").alias("rows")
    )
    column_names_df = reviews.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )

    is_not_null = F.col("text").isNotNull()
    row_count = F.col("rows")
    value = F.when(is_not_null, F.struct("number", "text"))
    mode = F.min(F.when(is_not_null, F.struct(-row_count, "number", "text", row_count)))

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    return (
        union_all(value_counts_df, column_names_df)
        .groupBy("column_name")
        .agg(
            count_rows_where(is_not_null).alias("filled_rows"),
            count_rows_where(~is_not_null).alias("null_rows"),
            count_rows_where(F.col("text").rlike(_BLANK_PATTERN)).alias("blank_rows"),
            F.count("text").alias("distinct_values"),
            F.min(value)["text"].alias("min_value"),
            F.max(value)["text"].alias("max_value"),
            mode["text"].alias("top_value"),
            F.coalesce(mode["rows"], F.lit(0)).alias("top_rows"),
        )
    )


def _to_sortable_value(field: StructField) -> Column:
    """Build a struct of the column name, a ``number`` sort key for integers and dates, and the value as ``text``."""
    value = F.col(field.name)
    match field.dataType:
        case DateType():
            sort_key = F.unix_date(value)
        case IntegralType():
            sort_key = value
        case _:
            sort_key = F.lit(None)
    name = F.lit(field.name).alias("column_name")
    return F.struct(
        name, sort_key.cast("long").alias("number"), value.cast("string").alias("text")
    )
