"""Strict parsing of JSON records with Spark's built-in parser.

Spark's parser is lenient in two ways that no option disables: it ignores trailing content after the first value,
and it coerces any value in a string field, so that 5 and "5" are indistinguishable. This module prevents both.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Field metadata key that stores the original JSON key of a renamed column.
RECORD_KEY = "record_key"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_record(
    lines: DataFrame, text: Column, record_type: DataType, output_col: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is exactly one JSON value matching ``record_type``.

    The text is wrapped in an envelope that ends with a random sentinel key. The parser reaches the
    sentinel, with no extra keys or values in the envelope, only if the text is a single value.
    """
    sentinel = secrets.token_hex(8)
    payload_type = MapType(
        StringType(), ArrayType(to_json_keyed_type(record_type, text_as=VariantType()))
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{sentinel}":{{"values":['),
            text,
            F.lit(f'],"{sentinel}":null}}}}'),
        ),
        StructType().add(sentinel, payload_type).add("fault", StringType()),
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
    )
    parsed = F.col(output_col)
    values = parsed[sentinel]["values"]
    is_valid = (
        parsed["fault"].isNull()
        & (F.map_keys(parsed[sentinel]) == F.lit(["values", sentinel]))
        & (F.array_size(values) == 1)
    )
    # Cast through binary: any variant casts to string, but only a string variant casts to binary.
    record = (
        F.get(values, 0)
        .try_cast(to_json_keyed_type(record_type, text_as=BinaryType()))
        .cast(record_type)
    )
    return lines.withColumn(output_col, envelope).withColumn(
        output_col, F.when(is_valid, record)
    )


def parse_conforming_json(text: Column, record_type: DataType) -> Column:
    """Parse JSON text as ``record_type``, assuming every value already matches its field's type."""
    if isinstance(record_type, VariantType):
        return F.try_parse_json(text)
    return F.from_json(
        text, to_json_keyed_type(record_type), _STRICT_JSON_OPTIONS
    ).cast(record_type)


def get_json_key(field: StructField) -> str:
    """Return the case-sensitive JSON key that maps to a field."""
    return field.metadata.get(RECORD_KEY, field.name)


def to_json_keyed_type(
    data_type: DataType, text_as: DataType | None = None
) -> DataType:
    """Return ``data_type`` with fields renamed to their JSON keys, and string values typed as ``text_as`` if given."""
    match data_type:
        case StringType():
            return text_as or data_type
        case ArrayType():
            return ArrayType(to_json_keyed_type(data_type.elementType, text_as))
        case MapType():
            return MapType(
                data_type.keyType, to_json_keyed_type(data_type.valueType, text_as)
            )
        case StructType():
            return StructType(
                [
                    StructField(
                        get_json_key(f), to_json_keyed_type(f.dataType, text_as)
                    )
                    for f in data_type
                ]
            )
        case _:
            return data_type
