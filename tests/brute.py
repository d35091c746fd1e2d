"""Brute-force references computed in plain Python from the raw JSON text."""

from __future__ import annotations

import json


def is_json_object(text) -> bool:
    if text is None:
        return False
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def value_rows(v) -> int:
    """Rows one JSON value yields when flattened: product over objects, sum over arrays."""
    if isinstance(v, dict):
        n = 1
        for x in v.values():
            n *= value_rows(x)
        return n
    if isinstance(v, list):
        return max(1, sum(value_rows(x) for x in v))
    return 1


def line_rows(text) -> int:
    """0 for a blank line, 1 for a line that is not a JSON object, else the flattened row count."""
    if text is None or text.strip(" \t\n\r\f\v") == "":
        return 0
    if not is_json_object(text):
        return 1
    return value_rows(json.loads(text))


def typed_rows(value, dtype) -> int:
    """Rows one JSON value yields when flattened under its inferred Spark type.

    Where documents disagree on a value's kind, inference makes it a string, which
    flattens to one row whatever its shape.
    """
    from pyspark.sql import types as T

    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return 1
        n = 1
        for f in dtype.fields:
            n *= typed_rows(value.get(f.name), f.dataType)
        return n
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return 1
        return max(1, sum(typed_rows(x, dtype.elementType) for x in value))
    return 1
