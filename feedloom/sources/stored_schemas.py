"""A stored schema per feed that grows with each day's lines.

Merging a day reads that day's lines only. One aggregate merges the shapes of
its documents on the executors and adds a small row per feed and day to the
stored table. A feed's schema is the union of these rows. A union doesn't
depend on order or repetition, so days can be merged late, in any order, or
again. Types only ever widen: a column that was typed once never loses values.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import read_table, scratch_dir
from feedloom.sources.json_docs import parse_json_column
from feedloom.sources.json_schema import json_object_flag, normalize_inferred, raw_type, repeated_keys

DAY_TYPES = "feed string, batch_day string, type string"
PATH_TYPES = "feed string, path string, type string, first_day string, type_since string"
#: A control character, which JSON text never holds as such.
MARK = "\x01"


def _with_visible_fractions(body: Column) -> Column:
    """JSON text in which fractions of zero, as in 250.0, are others: a variant would hold such a number as a whole one."""
    text = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    marked = F.regexp_replace(body, text + r"|\.0++(?![0-9])", f"$1{MARK}")
    return F.when(body.contains(".0"), F.replace(F.replace(marked, F.lit(f'"{MARK}'), F.lit('"')), F.lit(MARK), F.lit(".5"))).otherwise(body)


def merge_day_lines(lines: DataFrame, path: str) -> None:
    """Add the shapes of ``lines`` (feed, batch_day, body) to the schemas stored at ``path``."""
    with repeated_keys(lines.sparkSession):
        documents = lines.where(json_object_flag(F.col("body"))).select("feed", "batch_day", _with_visible_fractions(F.col("body")).alias("b"))
        types = documents.groupBy("feed", "batch_day").agg(F.expr("schema_of_variant_agg(try_parse_json(b))").alias("type"))
        types.coalesce(1).write.mode("append").parquet(path)


def union(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both: null fits everything, and what doesn't fit together is a variant."""
    a, b = _number(a), _number(b)
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = union(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(name, fields[name]) for name in sorted(fields)])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(union(a.elementType, b.elementType))
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        if isinstance(a, T.DoubleType) or isinstance(b, T.DoubleType):
            return T.DoubleType()
        return T.DecimalType(max(t.precision if isinstance(t, T.DecimalType) else 19 for t in (a, b)), 0)
    return T.VariantType()


def _number(dtype: T.DataType) -> T.DataType:
    return normalize_inferred(dtype) if isinstance(dtype, T.NumericType) else dtype


def _nodes(dtype: T.DataType, path: tuple[str, ...] = ()) -> Iterator[tuple[str, T.DataType]]:
    """Every path of keys with the type of its value, that of the innermost elements for an array."""
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if path:
        yield "/".join(path), dtype
    for f in dtype.fields if isinstance(dtype, T.StructType) else ():
        yield from _nodes(f.dataType, (*path, f.name))


def _type_name(dtype: T.DataType) -> str:
    return "decimal" if isinstance(_number(dtype), T.DecimalType) else normalize_inferred(dtype).simpleString()


def _day_types(spark: SparkSession, path: str, feed: str | None = None) -> dict[str, dict[str, T.DataType]]:
    """The stored type of each feed's days, in order of the days."""
    rows = spark.read.schema(DAY_TYPES).parquet(path)
    rows = rows.where(F.col("feed") == feed) if feed is not None else rows
    days: dict[str, dict[str, T.DataType]] = {}
    for r in rows.distinct().orderBy("feed", "batch_day").collect():
        of_feed, dtype = days.setdefault(r["feed"], {}), raw_type(r["type"])
        of_feed[r["batch_day"]] = union(of_feed.get(r["batch_day"], T.NullType()), dtype)
    return days


def stored_schema(spark: SparkSession, path: str, feed: str) -> T.StructType:
    """The schema of all of a feed's days merged so far; without any, one without fields."""
    merged = functools.reduce(union, _day_types(spark, path, feed).get(feed, {}).values(), T.StructType([]))
    return normalize_inferred(merged)


def read_with_stored_schema(lines: DataFrame, path: str, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Nested rows of a feed's ``lines`` (body), typed by the stored schema. Only these lines are read."""
    return parse_json_column(lines, "body", stored_schema(lines.sparkSession, path, feed), keep=keep or [])


def stored_paths(spark: SparkSession, path: str) -> DataFrame:
    """Type and history of every path of keys that leads to plain values.

    ``first_day`` is the first day that holds the path, ``type_since`` the day
    from which on all days up to then give its present type. Paths with nulls
    or empty arrays only are strings, as are those whose values don't fit
    together; nothing beneath such a path is listed. The rows that come to the
    driver are one type per feed and day, not data.
    """
    found = []
    for feed, days in _day_types(spark, path).items():
        merged, types, first, since = T.StructType([]), {}, {}, {}
        for day, dtype in days.items():
            for name, _ in _nodes(dtype):
                first.setdefault(name, day)
            before, merged = merged, union(merged, dtype)
            if merged == before:
                continue
            leaves: dict[str, T.DataType] = {}
            for name, leaf in _nodes(merged):
                if not isinstance(leaf, T.StructType):
                    leaves[name] = union(leaves.get(name, T.NullType()), leaf)
            now = {name: _type_name(leaf) for name, leaf in leaves.items()}
            since = {name: since[name] if types.get(name) == kind else day for name, kind in now.items()}
            types = now
        found += [(feed, name, kind, first[name], since[name]) for name, kind in types.items()]
    return spark.createDataFrame(found, PATH_TYPES)


def stored_feed_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths and types of every feed, from a stored table into which all days of ``feed_lines`` are merged."""
    path = scratch_dir(spark, "feed_schemas")
    merge_day_lines(read_table(spark, tables_dir, "feed_lines"), path)
    return stored_paths(spark, path)
