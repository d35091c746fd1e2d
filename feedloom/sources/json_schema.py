"""Distributed JSON schema inference for a column of JSON text.

The schema is found with one aggregate over the data (``schema_of_variant_agg``
merges the shape of every document on the executors; only the merged type
string, one per group, reaches the driver). The merged variant type is then
mapped to the types Spark's JSON reader would infer:

* fields are sorted by name, case-sensitively
* whole numbers are ``bigint``; whole numbers beyond 64 bits stay ``decimal(p,0)``
* any number with a fraction or exponent is ``double``
* a field whose kinds conflict (object and text, number and text, ...) is ``string``
* a field that is only ever ``null`` (or an array holding only nulls) is ``string``
"""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Variant type keywords that have no direct DDL counterpart, and what JSON
# inference makes of them.
_KEYWORDS = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}


def _variant_type_to_ddl(text: str, keywords: dict[str, str] = _KEYWORDS) -> str:
    """Rewrite a ``schema_of_variant`` type string as DDL, leaving quoted names alone."""
    out: list[str] = []
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if ch == "`":
            j = i + 1
            while j < n:
                if text[j] == "`":
                    if j + 1 < n and text[j + 1] == "`":
                        j += 2
                        continue
                    break
                j += 1
            out.append(text[i : j + 1])
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < n and (text[j].isalnum() or text[j] == "_"):
                j += 1
            word = text[i:j]
            out.append(keywords.get(word.upper(), word))
            i = j
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def _java_order(name: str) -> bytes:
    # Spark sorts inferred fields with Java string order, i.e. by UTF-16 code units.
    return name.encode("utf-16-be")


def normalize_inferred(dt: T.DataType) -> T.DataType:
    """Map a merged variant type onto the types of Spark JSON inference."""
    if isinstance(dt, T.StructType):
        fields = [
            T.StructField(f.name, normalize_inferred(f.dataType), True)
            for f in sorted(dt.fields, key=lambda f: _java_order(f.name))
        ]
        return T.StructType(fields)
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(normalize_inferred(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return dt
    if isinstance(dt, T.DecimalType):
        return T.DoubleType() if dt.scale > 0 else (T.LongType() if dt.precision <= 18 else dt)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(dt, (T.BooleanType, T.StringType)):
        return dt
    return T.StringType()


def variant_type_to_struct(text: str | None) -> T.StructType:
    """Convert one merged variant type string to a StructType (empty if not an object).

    Many groups share a type string, so each distinct string is parsed once.
    """
    if not text or not text.strip().upper().startswith("OBJECT"):
        return T.StructType([])
    return _parse_object_type(text)


@functools.lru_cache(maxsize=4096)
def _parse_object_type(text: str) -> T.StructType:
    dt = T.DataType.fromDDL(_variant_type_to_ddl(text))
    result = normalize_inferred(dt)
    return result if isinstance(result, T.StructType) else T.StructType([])


@functools.lru_cache(maxsize=4096)
def raw_type(text: str) -> T.DataType:
    """A merged variant type string as it is: ``void`` where all values are null, ``variant`` where they don't fit together."""
    return T.DataType.fromDDL(_variant_type_to_ddl(text, {"OBJECT": "STRUCT"}))


def json_object_flag(body: Column) -> Column:
    """True when the text parses as one JSON object (arrays, scalars, broken text and text after the object are not)."""
    # The key reader stops after the first value. Inside a list or an object, anything that follows shows.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone & closed, F.lit(False))


@contextlib.contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Variant parsing planned inside accepts objects that repeat a key (the last value counts), as ``from_json`` does."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def infer_object_schema(df: DataFrame, body: str) -> T.StructType:
    """Schema of all JSON-object documents in column ``body`` (one aggregate job)."""
    with repeated_keys(df.sparkSession):
        docs = df.where(json_object_flag(F.col(body)))
        row = docs.agg(F.expr(f"schema_of_variant_agg(try_parse_json(`{body}`))").alias("t")).first()
    return variant_type_to_struct(row["t"] if row else None)


def infer_object_schemas(df: DataFrame, body: str, by: str) -> dict:
    """Schema per value of column ``by`` (one aggregate job; one small row per group)."""
    with repeated_keys(df.sparkSession):
        docs = df.where(json_object_flag(F.col(body))).groupBy(by)
        rows = docs.agg(F.expr(f"schema_of_variant_agg(try_parse_json(`{body}`))").alias("t")).collect()
    return {r[by]: variant_type_to_struct(r["t"]) for r in rows}


def with_corrupt_field(schema: T.StructType, at_end: bool = False) -> T.StructType:
    """Add the ``_corrupt_record`` string field, in sorted position or at the end."""
    fields = [f for f in schema.fields if f.name != CORRUPT]
    corrupt = T.StructField(CORRUPT, T.StringType(), True)
    if at_end:
        return T.StructType(fields + [corrupt])
    merged = sorted(fields + [corrupt], key=lambda f: _java_order(f.name))
    return T.StructType(merged)


def quote(name: str) -> str:
    """A column or field name as a SQL identifier (backticks doubled inside)."""
    return "`" + name.replace("`", "``") + "`"


def sql_type(dt: T.DataType) -> str:
    """A type as SQL text, every struct field name quoted, for ``CAST(... AS <type>)``."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{quote(f.name)}:{sql_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{sql_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{sql_type(dt.keyType)},{sql_type(dt.valueType)}>"
    return dt.simpleString()


def positional(dt: T.DataType) -> T.DataType:
    """The same type with every struct field renamed ``f0, f1, ...``.

    Casting a struct to this type renames fields by position, so later field
    access never depends on names that may differ only in case or hold dots,
    spaces or backticks.
    """
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f"f{i}", positional(f.dataType), True) for i, f in enumerate(dt.fields)]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(positional(dt.elementType), True)
    return dt
