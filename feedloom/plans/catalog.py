"""Catalog: store tables, name views for SQL, and list what the catalog holds as rows.

Listing and describing read catalog metadata only (one row per database,
table or column), so they cost the same whatever the size of the data.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.quotes import QUOTE_FIELDS, quote_lines, validate_quote_lines
from feedloom.session import read_table, scratch_dir

PRICE_TABLE = "stock_prices"


def store_orc_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """Write ``df`` as ORC at a new ``location`` and point catalog table ``table`` to it; older data stay where they are."""
    df.write.mode("errorifexists").orc(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING ORC LOCATION '{location}'")


def register_views(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Name each table of ``tables_dir`` as a session view, for SQL."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def list_catalog(spark: SparkSession) -> DataFrame:
    """One row per table or view: database ('' for session views), name and whether temporary."""
    databases = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    listings = [spark.sql(f"SHOW TABLES IN `{db}`") for db in databases]
    tables = functools.reduce(DataFrame.unionByName, listings).distinct()
    return tables.select(
        F.col("namespace").alias("database"),
        F.col("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Column names and types of a catalog table or view, in column order."""
    described = spark.sql(f"DESCRIBE TABLE {table}").where(~F.col("col_name").startswith("#"))
    return described.select(F.col("col_name").alias("column_name"), F.col("data_type"))


def store_price_table(spark: SparkSession, tables_dir: str) -> None:
    """Store the valid stock price lines of these tables as the ORC catalog table."""
    typed = validate_quote_lines(quote_lines(spark, tables_dir)).where("valid").select(*QUOTE_FIELDS)
    store_orc_table(spark, typed, PRICE_TABLE, f"{scratch_dir(spark, 'catalog')}/{PRICE_TABLE}")


def catalog_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the valid stock price lines as an ORC catalog table, name the inputs, list it all."""
    store_price_table(spark, tables_dir)
    register_views(spark, tables_dir, ["quote_lines", "flights", "ratings", "titles"])
    return list_catalog(spark)


def price_table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the stored ORC price table, as the catalog reports them."""
    store_price_table(spark, tables_dir)
    return describe_table(spark, PRICE_TABLE)
