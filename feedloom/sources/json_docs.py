"""Turn JSON text into nested rows, the way a JSON Lines reader does, but from any column.

A document that is one JSON object becomes a row of its fields. A document that
is anything else (broken text, ``null``, a scalar, an array) becomes a row whose
only value is ``_corrupt_record`` holding the text. Blank documents give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import is_blank
from feedloom.operators.flatten import fanout
from feedloom.sources.json_schema import (
    CORRUPT,
    infer_object_schema,
    json_object_flag,
    positional,
    quote,
    sql_type,
    with_corrupt_field,
)


def parse_json_column(
    df: DataFrame,
    body: str,
    schema: T.StructType | None = None,
    keep: Sequence[str] = (),
    corrupt_at_end: bool = False,
    fanout_col: str | None = None,
) -> DataFrame:
    """Parse column ``body`` into top-level columns (plus ``_corrupt_record``).

    ``schema`` fixes the fields (a value not fitting its type is NULL, keys the
    schema lacks are dropped); without it the schema is inferred from all
    object documents. ``keep`` names input columns to carry in front.
    ``fanout_col``, when given, adds the number of rows flattening each
    document yields (1 for a corrupt one), computed without flattening.
    """
    if schema is None:
        schema = infer_object_schema(df, body)
    fields = [f for f in schema.fields if f.name != CORRUPT]
    data_schema = T.StructType(fields)
    full = with_corrupt_field(data_schema, at_end=corrupt_at_end)
    text = F.col(body)
    is_obj = json_object_flag(text)
    doc = F.when(is_obj, F.from_json(text, data_schema)).cast(positional(data_schema))
    staged = df.where(~is_blank(text)).select(
        *[F.col(k) for k in keep],
        doc.alias("__doc"),
        F.when(~is_obj, text).alias("__corrupt"),
    )
    index = {f.name: i for i, f in enumerate(fields)}
    out = []
    for f in full.fields:
        if f.name == CORRUPT:
            out.append(f"__corrupt AS {quote(CORRUPT)}")
        else:
            out.append(f"CAST(__doc.f{index[f.name]} AS {sql_type(f.dataType)}) AS {quote(f.name)}")
    result = staged.selectExpr(*[quote(k) for k in keep], *out, "__doc")
    if fanout_col:
        result = result.withColumn(fanout_col, fanout(F.col("__doc").cast(data_schema), data_schema))
    return result.drop("__doc")


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read JSON Lines files (any compression Spark's text reader knows) into nested rows."""
    lines = spark.read.text(path).withColumnRenamed("value", "body")
    return parse_json_column(lines, "body", schema)


def explode_documents(df: DataFrame, content: str, keep: Sequence[str] = ()) -> DataFrame:
    """Split whole-file JSON texts into one JSON text per record (column ``record``).

    A top-level array gives one record per element (a ``null`` one has no
    values), a single object one
    record, ``[]`` none, and a text that is not valid JSON one record holding
    the text itself (which then parses as corrupt). Only JVM JSON functions
    are used, so files of any size are handled the same way.
    """
    text = F.col(content)
    is_array = F.json_array_length(text).isNotNull()
    elements = F.from_json(text, "array<string>")
    records = F.when(is_array, F.transform(elements, lambda e: F.coalesce(e, F.lit("{}")))).otherwise(F.array(text))
    return df.select(*[F.col(k) for k in keep], F.explode(records).alias("record"))


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read whole-file (multi-line) JSON: one record per top-level array element."""
    files = spark.read.text(path, wholetext=True).withColumnRenamed("value", "content")
    return parse_json_column(explode_documents(files, "content"), "record", schema)


def read_with_master_schema(
    spark: SparkSession, master_path: str, input_path: str
) -> DataFrame:
    """Read JSON Lines with the schema inferred from a master document.

    Missing fields are NULL, fields the master lacks are dropped and
    ``_corrupt_record`` comes last.
    """
    master = read_json_documents(spark, master_path)
    schema = T.StructType([f for f in master.schema.fields if f.name != CORRUPT])
    lines = spark.read.text(input_path).withColumnRenamed("value", "body")
    return parse_json_column(lines, "body", schema, corrupt_at_end=True)
