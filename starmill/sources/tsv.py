"""TSV review files: permissive parsing of raw input, and an export format that round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmill import schemas
from starmill.functions.names import quoted
from starmill.sources.lines import read_text_with_header_flag
from starmill.sources.parquet import is_parquet, scan_parquet

# Quotes are escaped by doubling and backslashes are literal. The explicit line separator prevents carriage
# returns inside values from being normalized.
_EXPORT_FORMAT = {
    "sep": "\t",
    "encoding": "UTF-8",
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline values make exported files unsplittable. Each is read by a single task, so cap the file size.
_EXPORT_ROWS_PER_FILE = 500_000


def scan_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = schemas.BRONZE,
    line_ending: str | None = None,
    **options: str,
) -> DataFrame:
    """Read raw TSV files, or a Bronze table of their lines, as string columns.

    Each file's header and lines containing only spaces and tabs are skipped. The remaining lines are parsed by
    :func:`split_fields`, which receives ``options``. With ``schema=None``, column names come from the header.
    """
    if is_parquet(spark, path):
        return split_lines(scan_parquet(spark, path), schema, **options)
    return split_lines(
        read_text_with_header_flag(spark, path, line_ending), schema, **options
    )


def split_lines(
    lines: DataFrame, schema: StructType | None = schemas.BRONZE, **options: str
) -> DataFrame:
    """Parse rows of ``line_no`` and ``line_text`` into string columns, as described in :func:`scan_tsv`."""
    names = (
        schema.names
        if schema
        else _parse_header_names(lines.filter(is_header()), options)
    )
    return split_fields(lines.filter(~is_header() & ~is_blank()), names, **options)


def is_header() -> Column:
    """Return a predicate that matches the first line of each file."""
    return F.col("line_no").eqNullSafe(1)


def is_blank() -> Column:
    """Return a predicate that matches lines that are empty or contain only spaces and tabs."""
    return F.btrim("line_text", F.lit(" \t")) == ""


def split_fields(
    lines: DataFrame,
    names: Sequence[str],
    quote: str = '"',
    escape: str = "",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split ``line_text`` on tabs into the columns ``names`` by position, passing through the ``keep`` columns.

    Missing and empty fields become null, extra fields are dropped, and nothing is trimmed. ``quote`` is only
    special at the start of a field, in which case the value is:

    - the text up to the next quote, including tabs, if that quote is followed by a tab or the end of the line;
    - the rest of the line, if there is no closing quote;
    - otherwise the raw text, including quotes, up to the first tab after the closing quote.

    ``quote=""`` disables quoting. Inside quotes, ``escape`` escapes a quote or another escape character.
    """
    line = F.col("line_text")
    fields = F.split(line, "\t", len(names) + 1)
    if quote:
        has_quoted_field = line.startswith(quote) | line.contains(f"\t{quote}")
        fields = F.when(
            has_quoted_field, _split_quoted(line, len(names), quote, escape)
        ).otherwise(fields)
    # The explode blocks predicate pushdown, which would repeat the split for each downstream filter.
    split_df = lines.select(*keep, F.explode(F.array(fields)).alias("_fields"))
    return split_df.selectExpr(
        *keep,
        *(
            f"nullif(get(_fields, {i}), '') {quoted(name)}"
            for i, name in enumerate(names)
        ),
    )


def _split_quoted(line: Column, num_fields: int, quote: str, escape: str) -> Column:
    quote_re = re.escape(quote)
    escape_re = re.escape(escape)
    content_re = (
        f"(?:{escape_re}[{quote_re}{escape_re}]|[^{quote_re}])*+"
        if escape
        else f"[^{quote_re}]*+"
    )
    field_re = f"\t({quote_re}{content_re}(?:{quote_re}[^\t]*)?|[^\t]*)"
    quoted_field_re = rf"\A{quote_re}({content_re}){quote_re}?\z"

    def unquote(field: Column) -> Column:
        content = F.regexp_extract(field, quoted_field_re, 1)
        if escape:
            content = F.regexp_replace(
                content, f"{escape_re}([{quote_re}{escape_re}])", "$1"
            )
        return F.when(
            field.startswith(quote) & field.rlike(quoted_field_re), content
        ).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(field_re), 1)
    return F.transform(F.slice(fields, 1, num_fields), unquote)


def _parse_header_names(headers: DataFrame, options: dict[str, str]) -> Sequence[str]:
    """Parse column names from one header. Empty and duplicate names are numbered by position."""
    header = headers.select("line_text").first()
    if header is None:
        return schemas.REVIEW_COLUMNS
    default_names = [f"_c{i}" for i in range(header.line_text.count("\t") + 1)]
    header_df = headers.sparkSession.range(1).select(
        F.lit(header.line_text).alias("line_text")
    )
    names = [
        name or default
        for name, default in zip(
            split_fields(header_df, default_names, **options).first(), default_names
        )
    ]
    lowercase_names = [name.lower() for name in names]
    return [
        name if lowercase_names.count(name.lower()) == 1 else f"{name}{i}"
        for i, name in enumerate(names)
    ]


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with UTF-8 TSV files, each with a header.

    Dates are formatted as ``yyyy-MM-dd``. Nulls and empty strings are both written as empty fields.
    """
    writer = df.write.mode("overwrite").options(
        maxRecordsPerFile=_EXPORT_ROWS_PER_FILE, **_EXPORT_FORMAT
    )
    writer.csv(path, emptyValue="", nullValue="", dateFormat="yyyy-MM-dd")


def read_tsv_export(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read files written by :func:`write_tsv` as string columns, named by ``columns`` or by the header."""
    schema = _text_schema(columns) if columns else None
    return spark.read.options(**_EXPORT_FORMAT).csv(path, schema, multiLine=True)


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
