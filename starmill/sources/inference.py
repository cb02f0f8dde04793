"""Infer the schema of a record feed from all of its records.

Records are first reduced to their distinct value shapes (variant schema strings), and then to (path, kind)
rows. Only these rows are merged, so no aggregation buffer grows with the number of keys.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starmill.functions.records import RECORD_KEY

# Spark traverses schemas recursively and overflows the stack at a few hundred levels. Values nested beyond
# this depth are preserved in place as variants; shallower fields keep their inferred types.
MAX_INFERENCE_DEPTH = 32

# Maps Spark's variant type names to the JSON value kinds reported by this module.
_VARIANT_TYPE_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "ARRAY": "array",
    "OBJECT": "object",
}
_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
}

# Tokenizes a shape such as OBJECT<a: ARRAY<BIGINT>, `b c`: DECIMAL(2,1)>.
_SHAPE_TOKEN_PATTERN = re.compile(
    r"(?P<key>(?:`[^`]*`)+|\w+): |(?P<kind>[A-Z]+)(?P<opens><)?|>"
)

# The sequence of keys leading to a value, with None for any element of an array or map.
KeyPath = tuple[str | None, ...]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_value_shapes(records_df: DataFrame) -> DataFrame:
    """Count records by top-level ``field_name`` and value ``shape``.

    ``filled_records`` counts non-null values; ``opened_records`` counts each record once, at its first field.
    """
    fields_df = records_df.lateralJoin(
        records_df.sparkSession.tvf.variant_explode_outer(F.col("record").outer())
    )
    # Each record has exactly one first field, or one null row if it is empty, so this pass also counts records.
    return fields_df.groupBy(
        F.col("key").alias("field_name"), F.schema_of_variant("value").alias("shape")
    ).agg(
        F.count_if(~F.is_variant_null("value")).alias("filled_records"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("opened_records"),
    )


def profile_fields(shapes_df: DataFrame) -> DataFrame:
    """Return the ``field_type`` and the non-null and null record counts for each top-level key.

    ``shapes_df`` is the materialized output of :func:`count_value_shapes`. A mix of longs and doubles widens
    to double. Any other mix, or a key that is always null, is reported as string.
    """
    total_records = shapes_df.agg(F.sum("opened_records")).first()[0] or 0
    kind_by_type = F.create_map(
        *(F.lit(name) for pair in _VARIANT_TYPE_KINDS.items() for name in pair)
    )
    kinds = F.sort_array(
        F.collect_set(
            F.try_element_at(kind_by_type, F.regexp_extract("shape", "[A-Z]+", 0))
        )
    )
    common_type = F.when(
        (F.size(kinds) == 1) | (kinds == F.lit(["double", "long"])), F.get(kinds, 0)
    )
    return (
        shapes_df.dropna(subset="field_name")
        .groupBy("field_name")
        .agg(
            common_type.otherwise("string").alias("field_type"),
            F.sum("filled_records").alias("filled_records"),
        )
        .withColumn("null_records", total_records - F.col("filled_records"))
    )


def infer_schema_from_shapes(
    shapes_df: DataFrame, reserved: Iterable[str] = (), map_paths: Collection[str] = ()
) -> StructType:
    """Infer a schema, including nested fields, that can read and store all records with these shapes.

    Mixed-type values stay variants to avoid data loss. A key that collides case-insensitively with a ``reserved``
    name or another key gets a numeric suffix, and the original key is stored in the column metadata.

    ``map_paths`` lists the dot-separated paths of objects with dynamic keys, such as voter IDs.
    These become maps. Any other object becomes a struct with a field for every observed key.
    """

    def extract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"path": pa.list_(pa.string()), "kind": pa.string()})
        for batch in batches:
            path_kinds = {
                pair
                for row in batch.to_pylist()
                for pair in _iter_field_paths(
                    row["field_name"], row["shape"], map_paths
                )
            }
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "kind": kind} for path, kind in path_kinds], schema
            )

    paths_df = (
        shapes_df.select("field_name", "shape")
        .dropna()
        .mapInArrow(extract_paths, "path array<string>, kind string")
    )
    root = _SchemaNode()
    for path, kind in paths_df.distinct().collect():
        node = root
        for key in path:
            node = node.members[key]
        node.kinds.add(kind)
    return _infer_struct_type(root, reserved)


def infer_record_schema(
    records_df: DataFrame, reserved: Iterable[str] = (), map_paths: Collection[str] = ()
) -> StructType:
    """Infer the schema of all records in a single pass; see :func:`infer_schema_from_shapes`."""
    return infer_schema_from_shapes(count_value_shapes(records_df), reserved, map_paths)


@dataclass
class _SchemaNode:
    """A schema tree node holding the value kinds observed at one path and its child nodes."""

    kinds: set[str] = field(default_factory=set)
    members: dict[str | None, _SchemaNode] = field(
        default_factory=lambda: defaultdict(_SchemaNode)
    )


def _iter_field_paths(
    key: str, shape: str, map_paths: Collection[str]
) -> Iterator[tuple[KeyPath, str]]:
    path, container_stack = [key], []
    for token in _SHAPE_TOKEN_PATTERN.finditer(shape):
        if name := token["key"]:
            unquoted = name[1:-1].replace("``", "`") if name.startswith("`") else name
            path[-1] = None if container_stack[-1] == "map" else unquoted
        elif token["kind"]:
            kind = (
                "null"
                if token["kind"] == "VOID"
                else _VARIANT_TYPE_KINDS.get(token["kind"], "variant")
            )
            if (
                kind == "object"
                and ".".join(name for name in path if name is not None) in map_paths
            ):
                kind = "map" if container_stack[-1:] != ["map"] else kind
            if len(path) <= MAX_INFERENCE_DEPTH:
                yield tuple(path), (
                    "variant"
                    if token["opens"] and len(path) == MAX_INFERENCE_DEPTH
                    else kind
                )
            if token["opens"]:
                path.append(None)
                container_stack.append(kind)
        else:
            path.pop()
            container_stack.pop()


def _infer_data_type(node: _SchemaNode) -> DataType:
    match sorted(node.kinds - {"null"}):
        case []:
            return StringType()
        case ["double", "long"]:
            return DoubleType()
        case ["array"]:
            return ArrayType(_infer_data_type(node.members[None]))
        case ["map"]:
            return MapType(StringType(), _infer_data_type(node.members[None]))
        case ["object"] if node.members:
            return _infer_struct_type(node)
        case [kind] if kind in _SCALAR_TYPES:
            return _SCALAR_TYPES[kind]
        case _:
            return VariantType()


def _infer_struct_type(node: _SchemaNode, reserved: Iterable[str] = ()) -> StructType:
    used_names = {"", *(name.lower() for name in reserved)}
    fields = []
    # When keys differ only in case, the lowercase key sorts first and keeps its name.
    for key in sorted(node.members, key=lambda key: (key.lower(), key.swapcase())):
        name, suffix = key, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.lower())
        metadata = None if name == key else {RECORD_KEY: key}
        fields.append(
            StructField(name, _infer_data_type(node.members[key]), metadata=metadata)
        )
    return StructType(fields)
