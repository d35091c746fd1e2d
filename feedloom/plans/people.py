"""People records from small JSON and comma-separated text files.

``people_lines`` holds one line per row with its ``source`` (``json`` or
``text``). The JSON lines are bound to a declared record; the text lines are
split into columns whose names are supplied at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table
from feedloom.sources.json_schema import json_object_flag

PERSON_SCHEMA = "name string, age bigint"
# What Java's String.trim removes: the space and every control character below it.
SPACE_AND_CONTROL = r"\x00-\x20"


def people_lines(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_lines").where(F.col("source") == source)


def conform_people(lines: DataFrame, schema: str = PERSON_SCHEMA) -> DataFrame:
    """Bind JSON lines to a declared record: extra fields dropped, missing ones NULL.

    Field names match exactly, case counting; a line that is not a JSON object
    gives no row.
    """
    return (
        lines.where(json_object_flag(F.col("line")))
        .select("line_id", F.from_json("line", schema).alias("p"))
        .select("line_id", "p.*")
    )


def people_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_people(people_lines(spark, tables_dir, "json"))


def people_next_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name with age plus one (NULL stays NULL)."""
    return people_conformed(spark, tables_dir).select("line_id", "name", (F.col("age") + 1).alias("age_plus_one"))


def people_over_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People strictly older than twenty."""
    return people_conformed(spark, tables_dir).where(F.col("age") > 20)


def people_with_known_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose age is known, filtered with a SQL predicate string."""
    return people_conformed(spark, tables_dir).where("age IS NOT NULL")


def split_runtime_columns(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split comma-separated lines into nullable string columns named at run time.

    The first column is the text before the first comma, unchanged (the whole
    line when there is no comma). Each later column is the text up to the next
    comma with leading and trailing spaces and control characters removed;
    NULL when the line has too few fields. Extra fields are ignored.
    """
    parts = F.split(F.col("line"), ",", -1)
    cols = [F.get(parts, 0).alias(names[0])]
    for i, name in enumerate(names[1:], start=1):
        raw = F.get(parts, i)
        cleaned = F.regexp_replace(raw, f"^[{SPACE_AND_CONTROL}]+|[{SPACE_AND_CONTROL}]+$", "")
        cols.append(cleaned.alias(name))
    return lines.select("line_id", *cols)


def people_runtime_schema(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("name", "age")) -> DataFrame:
    return split_runtime_columns(people_lines(spark, tables_dir, "text"), list(names))


def people_name_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Name: `` followed by each name exactly as split (NULL prints as ``null``)."""
    df = people_runtime_schema(spark, tables_dir)
    return df.select("line_id", F.concat(F.lit("Name: "), F.coalesce("name", F.lit("null"))).alias("label"))


# Reference SQL (DuckDB dialect) stating what each query returns.

PEOPLE_RUNTIME_SCHEMA_SQL = r"""
SELECT line_id,
       split_part(line, ',', 1) AS name,
       CASE WHEN strpos(line, ',') > 0
            THEN regexp_replace(split_part(line, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS age
FROM people_lines WHERE source = 'text'
"""

PEOPLE_NAME_LABELS_SQL = r"""
SELECT line_id, 'Name: ' || coalesce(split_part(line, ',', 1), 'null') AS label
FROM people_lines WHERE source = 'text'
"""

PEOPLE_CONFORMED_SQL = r"""
SELECT line_id,
       CASE WHEN json_type(line, '$.name') NOT IN ('NULL') THEN line ->> '$.name' END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(line, '$.age') AS BIGINT) END AS age
FROM people_lines
WHERE source = 'json' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

PEOPLE_NEXT_AGE_SQL = f"SELECT line_id, name, age + 1 AS age_plus_one FROM ({PEOPLE_CONFORMED_SQL})"
PEOPLE_OVER_20_SQL = f"SELECT * FROM ({PEOPLE_CONFORMED_SQL}) WHERE age > 20"
PEOPLE_WITH_KNOWN_AGE_SQL = f"SELECT * FROM ({PEOPLE_CONFORMED_SQL}) WHERE age IS NOT NULL"
