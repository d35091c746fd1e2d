"""Order items with money as ``decimal(18,2)``: derive, validate, render and roll up.

The subtotal rule is checked exactly in decimal arithmetic, so 3 x 1.10 equals
3.30 (binary floating point would say otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table, scratch_dir

MONEY = "decimal(18,2)"
ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "subtotal", "unit_price"]


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items")


def derive_subtotal(df: DataFrame) -> DataFrame:
    """Fill a NULL subtotal with quantity x unit price (NULL if either is NULL)."""
    product = (F.col("quantity") * F.col("unit_price")).try_cast(MONEY)
    return df.withColumn("subtotal", F.coalesce(F.col("subtotal").cast(MONEY), product))


def subtotal_valid(df: DataFrame) -> Column:
    """All of quantity, unit price and subtotal present, and subtotal = quantity x price exactly."""
    exact = F.col("subtotal") == (F.col("quantity") * F.col("unit_price"))
    present = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("subtotal").isNotNull()
    return F.coalesce(present & exact, F.lit(False))


def check_subtotals(df: DataFrame) -> DataFrame:
    """Items with the derived subtotal and a ``valid`` flag."""
    derived = derive_subtotal(df)
    return derived.select(*ITEM_COLUMNS, subtotal_valid(derived).alias("valid"))


def split_items(checked: DataFrame, valid_path: str, rejected_path: str) -> DataFrame:
    """Write valid and rejected items to separate tables; return both, read back."""
    checked.where("valid").write.mode("overwrite").parquet(valid_path)
    checked.where("NOT valid").write.mode("overwrite").parquet(rejected_path)
    spark = checked.sparkSession
    return spark.read.parquet(valid_path).unionByName(spark.read.parquet(rejected_path))


def order_item_subtotal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive missing subtotals, then split items into valid and rejected tables."""
    root = scratch_dir(spark, "order_items")
    return split_items(check_subtotals(order_items(spark, tables_dir)), f"{root}/valid", f"{root}/rejected")


def render_item(df: DataFrame) -> Column:
    """``OrderItem(id,order,product,quantity,subtotal,price)``, NULL printed as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ITEM_COLUMNS]
    return F.concat(F.lit("OrderItem("), F.concat_ws(",", *parts), F.lit(")"))


def order_item_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = order_items(spark, tables_dir)
    return df.select("item_id", render_item(df).alias("rendered"))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: valid and rejected items and the exact total of valid subtotals."""
    checked = check_subtotals(order_items(spark, tables_dir))
    return checked.groupBy("order_id").agg(
        F.count_if("valid").cast("long").alias("valid_items"),
        F.count_if(~F.col("valid")).cast("long").alias("rejected_items"),
        F.sum(F.when(F.col("valid"), F.col("subtotal"))).cast(MONEY).alias("order_total"),
    )


def product_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: items, total quantity of all items and revenue of valid items."""
    checked = check_subtotals(order_items(spark, tables_dir))
    return checked.groupBy("product_id").agg(
        F.count("*").alias("items"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(F.when(F.col("valid"), F.col("subtotal"))).cast(MONEY).alias("revenue"),
    )


# Reference SQL (DuckDB dialect) stating what each query returns; money stays decimal(18,2).

ORDER_ITEM_SUBTOTAL_CHECK_SQL = r"""
WITH d AS (
  SELECT item_id, order_id, product_id, quantity,
         CAST(coalesce(subtotal, quantity * unit_price) AS DECIMAL(18, 2)) AS subtotal, unit_price
  FROM order_items)
SELECT *, coalesce(quantity IS NOT NULL AND unit_price IS NOT NULL AND subtotal IS NOT NULL
                   AND subtotal = quantity * unit_price, false) AS valid
FROM d
"""

ORDER_ITEM_RENDER_SQL = r"""
SELECT item_id,
       'OrderItem(' || coalesce(CAST(item_id AS VARCHAR), 'null') || ','
       || coalesce(CAST(order_id AS VARCHAR), 'null') || ','
       || coalesce(CAST(product_id AS VARCHAR), 'null') || ','
       || coalesce(CAST(quantity AS VARCHAR), 'null') || ','
       || coalesce(CAST(subtotal AS VARCHAR), 'null') || ','
       || coalesce(CAST(unit_price AS VARCHAR), 'null') || ')' AS rendered
FROM order_items
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, count(*) FILTER (WHERE valid) AS valid_items, count(*) FILTER (WHERE NOT valid) AS rejected_items,
       CAST(sum(subtotal) FILTER (WHERE valid) AS DECIMAL(18, 2)) AS order_total
FROM ({ORDER_ITEM_SUBTOTAL_CHECK_SQL}) GROUP BY order_id
"""

PRODUCT_QUANTITY_TOTALS_SQL = f"""
SELECT product_id, count(*) AS items, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(subtotal) FILTER (WHERE valid) AS DECIMAL(18, 2)) AS revenue
FROM ({ORDER_ITEM_SUBTOTAL_CHECK_SQL}) GROUP BY product_id
"""
