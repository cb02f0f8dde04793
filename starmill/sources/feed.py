"""Parse the record feed, whose lines usually, but not always, contain one JSON object each.

A ``record`` is parsed with an explicit schema, or as a variant if none is given. With a schema, a JSON type
mismatch nulls only the affected field or element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from starmill import schemas
from starmill.functions import literals
from starmill.functions.records import (
    to_json_keyed_type,
    parse_conforming_json,
    with_parsed_record,
)
from starmill.sources.inference import infer_record_schema
from starmill.sources.lines import read_lines

VARIANT_RECORD_TYPE = VariantType()

# Ignore leading Unicode whitespace and the four ASCII separator control characters.
_LEADING_BRACE_PATTERN = r"\A[\p{IsWhite_Space}\x1c-\x1f]*\{"

# With an empty schema, the parser only validates syntax.
_EMPTY_SCHEMA = StructType()


def classify_lines(
    lines_df: DataFrame, record_type: DataType = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Add each line's ``kind`` and, for JSON objects and Python dict literals, its parsed ``record``."""
    record = F.coalesce("_regular", parse_conforming_json(F.col("_json"), record_type))
    return (
        _parse_with_fallback(lines_df, record_type, record_type)
        .withColumn("record", record)
        .drop("_regular", "_json")
    )


def parse_json_records(
    lines_df: DataFrame, record_type: DataType = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Parse a ``record`` from each line that is exactly one strict JSON object."""
    return _parse_records(
        lines_df.filter(_has_json_object_prefix()),
        record_type,
        F.col("kind") == literals.JSON_OBJECT,
    )


def parse_literal_records(
    lines_df: DataFrame, record_type: DataType = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Parse a ``record`` from each non-JSON line that is a Python dict literal, optionally in parentheses."""
    literals_df = _parse_with_fallback(lines_df, _EMPTY_SCHEMA, record_type).filter(
        F.col("kind") == literals.PYTHON_LITERAL
    )
    return literals_df.select(
        *_origin(lines_df),
        parse_conforming_json(F.col("_json"), record_type).alias("record"),
    )


def parse_accepted_records(
    lines_df: DataFrame, record_type: DataType = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Parse the records Bronze accepts: lines starting with a brace must be JSON; others may be Python literals."""
    allowed_kind = F.when(_starts_with_brace(), literals.JSON_OBJECT).otherwise(
        literals.PYTHON_LITERAL
    )
    return _parse_records(
        lines_df.filter(_has_json_object_prefix() | ~_starts_with_brace()),
        record_type,
        F.col("kind") == allowed_kind,
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the untrimmed lines that :func:`parse_json_records` skips, each with a rejection ``reason``."""
    rejected_df = _parse_with_fallback(lines_df, _EMPTY_SCHEMA, _EMPTY_SCHEMA).filter(
        F.col("kind") != literals.JSON_OBJECT
    )
    return rejected_df.select(
        *_origin(lines_df), F.col("kind").alias("reason"), "line_text"
    )


def apply_inferred_schema(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Expand the variant ``record`` into typed columns. ``schema`` must be inferred from the same records."""
    # Parsing only visits the keys a record contains, whereas a cast would search the record for every column.
    return _expand_record(
        records_df.withColumn(
            "record",
            F.from_json(F.to_json("record"), to_json_keyed_type(schema)).cast(schema),
        )
    )


def scan_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None = schemas.FEED_RECORD,
    numbered: bool = True,
) -> DataFrame:
    """Read gzipped or plain JSON lines, or a table of such lines, as typed rows.

    With ``schema=None``, the schema is inferred in an initial pass over all records.
    """
    lines_df = read_lines(spark, path, numbered)
    if schema is None:
        schema = infer_record_schema(
            parse_json_records(lines_df), reserved=_origin(lines_df)
        )
    return _expand_record(parse_json_records(lines_df, schema))


def scan_literal_lines(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.FEED_RECORD,
    numbered: bool = True,
) -> DataFrame:
    """Read records written as Python literals, typed as in :func:`scan_json_lines`."""
    return _expand_record(
        parse_literal_records(read_lines(spark, path, numbered), schema)
    )


def flatten_reviews(records_df: DataFrame) -> DataFrame:
    """Flatten line-numbered feed reviews, extracting columns from the ``votes`` array and ``edition`` struct."""
    return records_df.select(
        "line_no",
        "review_id",
        "asin",
        "reviewerID",
        "star_rating",
        "review_date",
        F.get("votes", 0).alias("helpful_votes"),
        F.get("votes", 1).alias("total_votes"),
        "verified",
        "edition.binding",
        "review_body",
    )


def _starts_with_brace() -> Column:
    return F.col("line_text").rlike(_LEADING_BRACE_PATTERN)


def _has_json_object_prefix() -> Column:
    """Return a cheap prefilter that matches every JSON object and avoids most expensive parse failures."""
    return F.col("line_text").rlike(_LEADING_BRACE_PATTERN + r'\s*["}]')


def _parse_with_fallback(
    lines_df: DataFrame, primary_type: DataType, fallback_type: DataType
) -> DataFrame:
    """Add ``kind`` and either the JVM-parsed ``_regular`` record or the ``_json`` from the fallback parser.

    Only the text of lines that fail to parse in the JVM is sent to Python.
    """
    text = F.col("line_text")
    fallback = F.col("_second")
    return (
        with_parsed_record(
            lines_df, F.when(_has_json_object_prefix(), text), primary_type, "_regular"
        )
        .withColumn(
            "_second",
            literals.reparse_record(
                F.when(F.col("_regular").isNull(), text),
                to_json_keyed_type(fallback_type),
            ),
        )
        .withColumns(
            {
                "kind": F.coalesce(fallback["kind"], F.lit(literals.JSON_OBJECT)),
                "_json": fallback["json"],
            }
        )
        .drop("_second")
    )


def _origin(lines_df: DataFrame) -> list[str]:
    return [name for name in lines_df.columns if name != "line_text"]


def _parse_records(
    lines_df: DataFrame, record_type: DataType, wanted: Column
) -> DataFrame:
    return (
        classify_lines(lines_df, record_type).filter(wanted).drop("line_text", "kind")
    )


def _expand_record(records_df: DataFrame) -> DataFrame:
    # Use one generator instead of an expression per field to keep the query plan small for wide schemas.
    fields = (
        [F.inline(F.array("record"))]
        if records_df.schema["record"].dataType.fields
        else []
    )
    return records_df.select(
        *(name for name in records_df.columns if name != "record"), *fields
    )
