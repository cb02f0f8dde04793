"""Unions of DataFrames with schema drift in their columns and types."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from starmill.functions.names import quoted


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Shared columns must have the same types."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_batches(*batch_dfs: DataFrame) -> DataFrame:
    """Union batches under a merged schema, matching columns and nested fields by name.

    On a type conflict, integers widen to bigint, other numeric types to double, and anything else to string.
    These casts cannot fail, and the resulting types do not depend on batch order.
    """
    merged_schema = reduce(_common_type, (df.schema for df in batch_dfs))
    conformed_dfs = (
        df.select(
            *_cast_fields(lambda name: F.col(quoted(name)), df.schema, merged_schema)
        )
        for df in batch_dfs
    )
    return reduce(DataFrame.union, conformed_dfs)


def _common_type(left: DataType, right: DataType) -> DataType:
    match left, right:
        case _ if left == right:
            return left
        case (NullType(), non_null_type) | (non_null_type, NullType()):
            return non_null_type
        case IntegralType(), IntegralType():
            return LongType()
        case NumericType(), NumericType():
            return DoubleType()
        case ArrayType(), ArrayType():
            return ArrayType(_common_type(left.elementType, right.elementType))
        case StructType(), StructType():
            fields: dict[str, StructField] = {}
            for field in (*left, *right):
                existing_field = fields.get(field.name.lower(), field)
                merged_type = _common_type(existing_field.dataType, field.dataType)
                fields[field.name.lower()] = StructField(
                    existing_field.name, merged_type
                )
            return StructType(list(fields.values()))
        case _:
            return StringType()


def _cast_fields(
    get_field: Callable[[str], Column], source_type: StructType, target_type: StructType
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source_type}
    columns = []
    for field in target_type:
        source = source_fields.get(field.name.lower())
        value, data_type = (
            (get_field(source.name), source.dataType)
            if source
            else (F.lit(None), NullType())
        )
        columns.append(
            _cast_to_type(value, data_type, field.dataType).alias(field.name)
        )
    return columns


def _cast_to_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: _cast_to_type(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case StructType(), StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_cast_fields(value.getField, source_type, target_type)),
            )
        case (ArrayType() | StructType() | MapType()), StringType():
            return F.to_json(value)
        case _:
            return value.cast(target_type)
