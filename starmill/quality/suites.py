"""Validation suites that combine all of a layer's checks into one report. Run them before using the layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.operators.drift import union_all
from starmill.operators.marts import MONTHLY, PRODUCTS, REVIEWERS, GoldMarts
from starmill.quality import rules
from starmill.quality.keys import check_unique_key
from starmill.quality.structure import check_schema, has_columns


def audit_table(
    table_name: str,
    df: DataFrame,
    schema: StructType,
    key_columns: Sequence[str],
    row_rules: Mapping[str, Column],
) -> DataFrame:
    """Count ``violations`` of a table's schema (``columns``), key (``unique_key``) and each row-level rule.

    Extra columns are allowed. If a declared column is missing or has the wrong type, the other checks are skipped.
    """

    def summarize_check(report: DataFrame, rule: str, violations: Column) -> DataFrame:
        return report.select(F.lit(rule).alias("rule"), violations.alias("violations"))

    schema_violations = F.count_if(F.col("status").isin("missing", "mistyped"))
    reports = [summarize_check(check_schema(df, schema), "columns", schema_violations)]
    if has_columns(df, schema):
        reports.append(
            summarize_check(
                check_unique_key(df, key_columns), "unique_key", F.col("repeated_keys")
            )
        )
        reports.append(
            rules.count_violations(df, row_rules).select("rule", "violations")
        )
    passed = F.col("violations") == 0
    return union_all(*reports).select(
        F.lit(table_name).alias("table_name"), "*", passed.alias("passed")
    )


def audit_silver(silver: DataFrame) -> DataFrame:
    """Run :func:`audit_table` on Silver."""
    return audit_table(
        "silver", silver, schemas.SILVER, ["review_id"], rules.silver_rules()
    )


def audit_marts(marts: GoldMarts) -> DataFrame:
    """Run :func:`audit_table` on each of the three marts and union the reports."""
    row_rules = {
        PRODUCTS: rules.product_rules(),
        MONTHLY: rules.monthly_rules(),
        REVIEWERS: rules.reviewer_rules(),
    }
    reports = (
        audit_table(mart.name, df, mart.schema, mart.key, row_rules[mart])
        for mart, df in marts.by_mart().items()
    )
    return union_all(*reports)
