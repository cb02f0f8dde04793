"""Fallback parser for the few feed lines that Spark's JSON parser rejects. Input is never executed."""

from __future__ import annotations

import ast
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

# Feed line classifications.
JSON_OBJECT = "json_object"
BLANK = "blank"
NOT_AN_OBJECT = "not_an_object"
PYTHON_LITERAL = "python_literal"
UNREADABLE = "unreadable"

# Parsers are recursive, so values nested deeper than this are passed through as raw JSON strings.
_MAX_PARSE_DEPTH = 100

# Longer integers fit no numeric column type except double, and may exceed Python's int conversion limit.
_MAX_INTEGER_DIGITS = 40

_STRING_OR_BRACKET = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|(?P<opens>[\[{])|(?P<closes>[\]}])'
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reparse_record(text: Column, record_type: DataType) -> Column:
    """Return a struct of the line's ``kind`` and, for objects and dict literals, ``json`` matching ``record_type``.

    Besides Python literals, this handles valid JSON with duplicate keys, type mismatches, non-ASCII
    surrounding whitespace, or a nesting depth or number length beyond the limits of Spark's parser.
    """

    def reparse_batch(lines: pa.Array) -> pa.Array:
        results = [
            None if line is None else _reparse_line(line, record_type)
            for line in lines.to_pylist()
        ]
        return pa.array(
            results, pa.struct([("kind", pa.string()), ("json", pa.string())])
        )

    # Mark the UDF non-deterministic to prevent filter pushdown, which would parse each line twice.
    udf = F.arrow_udf(reparse_batch, "kind string, json string").asNondeterministic()
    return udf(text.cast("binary"))


def _reparse_line(line: bytes, record_type: DataType) -> tuple[str, str | None]:
    try:
        text = line.decode().strip()
        if not text:
            return BLANK, None
        try:
            kind, value = JSON_OBJECT, _load_json(_quote_deep_values(text))
        except ValueError:
            kind, value = PYTHON_LITERAL, _parse_dict_literal(text)
        return (
            (kind, _to_json(_conform_to_type(value, record_type)))
            if isinstance(value, dict)
            else (NOT_AN_OBJECT, None)
        )
    except (ValueError, SyntaxError, TypeError, OverflowError, RecursionError):
        return UNREADABLE, None


def _load_json(text: str) -> object:
    return json.loads(text, parse_constant=_reject_constant, parse_int=_parse_integer)


def _parse_integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= _MAX_INTEGER_DIGITS else float(digits)


def _quote_deep_values(text: str) -> str:
    """Quote JSON values nested deeper than ``_MAX_PARSE_DEPTH``, validating each level separately first."""
    if text.count("[") + text.count("{") <= _MAX_PARSE_DEPTH:
        return text
    open_positions = []
    level_stack = [[]]
    read_pos = 0
    result = []
    copy_pos = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token["opens"]:
            level_stack[-1] += [text[read_pos : token.start()], " null "]
            level_stack.append([])
            open_positions.append(read_pos := token.start())
        elif token["closes"] and open_positions:
            _load_json("".join(level_stack.pop()) + text[read_pos : token.end()])
            start = open_positions.pop()
            read_pos = token.end()
            if len(open_positions) == _MAX_PARSE_DEPTH:
                result += [text[copy_pos:start], json.dumps(text[start:read_pos])]
                copy_pos = read_pos
    if open_positions:
        raise ValueError("a bracket is never closed")
    return "".join(result) + text[copy_pos:]


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_dict_literal(text: str) -> dict:
    try:
        tree = ast.parse(text, mode="eval")
    except MemoryError as error:
        # The parser also raises MemoryError for an expression chain too long to be a literal.
        if "too complex" not in str(error):
            raise
        raise SyntaxError(str(error)) from error
    has_call = "(" in text[1:] and any(
        isinstance(node, ast.Call) for node in ast.walk(tree)
    )
    if has_call or not isinstance(tree.body, ast.Dict):
        raise ValueError("not a dict literal")
    return ast.literal_eval(tree)


def _conform_to_type(value: object, data_type: DataType) -> object:
    """Recursively replace values that don't match ``data_type`` with None. Booleans don't count as numbers."""
    match data_type, value:
        case (VariantType(), _) | (BooleanType(), bool()):
            return value
        case _, bool():
            return None
        case StructType(), dict():
            return {
                field.name: _conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case MapType(), dict():
            return {
                key: _conform_to_type(item, data_type.valueType)
                for key, item in value.items()
            }
        case ArrayType(), list():
            return [_conform_to_type(item, data_type.elementType) for item in value]
        case IntegralType(), int():
            return value if -(2**63) <= value < 2**63 else None
        case (FractionalType(), int() | float()) | (
            StringType() | DateType() | TimestampType(),
            str(),
        ):
            return value
        case _:
            return None


def _to_json(value: object) -> str:
    """Serialize a value to strict JSON. Tuples, sets and other non-JSON types become ``{"python": text}``."""
    match value:
        case dict():
            keys = (
                json.dumps(key if isinstance(key, str) else repr(key)) for key in value
            )
            members = dict(zip(keys, map(_to_json, value.values())))
            return (
                "{"
                + ",".join(f"{key}:{member}" for key, member in members.items())
                + "}"
            )
        case list():
            return "[" + ",".join(map(_to_json, value)) + "]"
        case float():
            return repr(value).replace("inf", "1e999")
        case str() | int() | None:
            return json.dumps(value)
        case _:
            return json.dumps({"python": repr(value)})
