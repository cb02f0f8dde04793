"""Line-level lineage: which tables each source line reached and why it was excluded from the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.cleaning import cast_integers, parse_review_date
from starmill.operators.drift import union_all
from starmill.operators.marts import MONTHLY, PRODUCTS, REVIEWERS, GoldMarts
from starmill.sources import tsv
from starmill.sources.parquet import write_table

# Outcomes of lines that contain a review but are excluded from at least one table.
AUDITED_OUTCOMES = ("no_id", "unrated", "undated")

# Line outcomes included in each table's count.
OUTCOMES_BY_TABLE = {
    "silver": ("unrated", "undated", "counted"),
    PRODUCTS.name: ("undated", "counted"),
    REVIEWERS.name: ("undated", "counted"),
    MONTHLY.name: ("counted",),
}


def classify_line_outcomes(lines: DataFrame) -> DataFrame:
    """Label each Bronze line with its outcome in the ``fate`` column.

    The outcome is ``header``, ``blank``, ``no_id``, ``unrated``, ``undated`` or ``counted``.
    """
    outcome = (
        F.when(tsv.is_header(), "header")
        .when(tsv.is_blank(), "blank")
        .when(F.isnull("review_id"), "no_id")
        .when(F.isnull("star_rating"), "unrated")
        .when(F.isnull("review_date"), "undated")
        .otherwise("counted")
    )
    fields = tsv.split_fields(
        lines, schemas.REVIEW_COLUMNS, keep=schemas.BRONZE_LINES.names
    )
    return parse_review_date(cast_integers(fields)).select(
        *schemas.BRONZE_LINES.names, outcome.alias("fate")
    )


def trace_lines(lines: DataFrame, report_path: str) -> DataFrame:
    """Write a lineage report under ``report_path`` and return its outcome totals.

    The ``lines`` table holds lines with an outcome in ``AUDITED_OUTCOMES``. The ``fates`` table holds the
    totals for all lines: ``line_count`` and ``first_line_no`` per load, file and outcome.
    """
    classified_df = classify_line_outcomes(lines)
    write_table(
        classified_df.filter(F.col("fate").isin(*AUDITED_OUTCOMES)),
        f"{report_path}/lines",
    )
    outcome_totals = classified_df.groupBy("load_id", "source_file", "fate").agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
    return write_table(outcome_totals, f"{report_path}/fates")


def check_line_totals(
    outcome_totals: DataFrame, silver: DataFrame, marts: GoldMarts
) -> DataFrame:
    """Reconcile each table's ``traced`` line count with its ``stored`` row or rating count.

    ``passed`` is true when the counts match.
    """
    tables = F.array_compact(
        F.array(
            *(
                F.when(F.col("fate").isin(*outcomes), name)
                for name, outcomes in OUTCOMES_BY_TABLE.items()
            )
        )
    )
    counts = union_all(
        outcome_totals.select(
            F.explode(tables).alias("table_name"), F.col("line_count").alias("traced")
        ),
        silver.agg(F.lit("silver").alias("table_name"), F.count("*").alias("stored")),
        *(
            df.agg(
                F.lit(mart.name).alias("table_name"),
                F.sum(mart.count_column).alias("stored"),
            )
            for mart, df in marts.by_mart().items()
        ),
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("traced", "stored")
    )
    return (
        counts.groupBy("table_name")
        .agg(*sums)
        .withColumn("passed", F.col("traced") == F.col("stored"))
    )
