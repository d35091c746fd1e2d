"""Flight delay reports over rows of a flights CSV with header.

Delay and taxi fields are kept as the raw text the CSV reader yields; they are
parsed here as strict integer text (surrounding white space removed, optional
minus and digits). ``NA``, empty text, ``12.0`` and junk parse to NULL, and a
flight counts as delayed when its parsed departure delay exceeds 15 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import DECIMAL_TEXT, delay_flag, int_text
from feedloom.session import read_table, scratch_dir


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def _report_row(report: str, group_1, group_2, value):
    return F.struct(
        F.lit(report).alias("report"),
        group_1.cast("string").alias("group_1"),
        group_2.cast("string").alias("group_2"),
        value.cast("double").alias("value"),
    )


def flight_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay report as (report, group_1, group_2, value) rows, in one aggregation.

    The four groupings (overall, carrier, route, weekday and status) are
    computed as grouping sets over a single scan, each with partial
    aggregation before the shuffle.
    """
    df = flights(spark, tables_dir).select(
        "carrier",
        "origin",
        "dest",
        F.col("day_of_week").cast("string").alias("weekday"),
        delay_flag("dep_delay").alias("flag"),
        F.col("dep_delay").isNotNull().cast("int").alias("reported"),
        int_text("dep_delay").alias("dep"),
        int_text("taxi_in").alias("taxi"),
    ).withColumn("status", F.when(F.col("flag") == 1, "delayed").otherwise("ok"))
    g = df.groupingSets(
        [[], ["carrier"], ["origin", "dest"], ["weekday", "status"]],
        "carrier", "origin", "dest", "weekday", "status",
    ).agg(
        F.grouping_id().alias("gid"),
        F.sum("flag").alias("flagged"),
        F.sum("reported").alias("reported"),
        F.count("*").alias("rows"),
        F.sum("dep").alias("total_dep"),
        F.avg("taxi").alias("avg_taxi"),
    )
    # grouping_id bits, left to right: carrier, origin, dest, weekday, status
    overall, by_carrier, by_route, by_weekday = 31, 15, 19, 28

    def pct(part: str, whole: str):
        return F.try_divide(F.col(part) * F.lit(100.0), F.col(whole))

    rows = F.when(
        F.col("gid") == overall,
        F.array(
            _report_row("pct_delayed_of_reported", F.lit(""), F.lit(""), pct("flagged", "reported")),
            _report_row("pct_delayed_of_all", F.lit(""), F.lit(""), pct("flagged", "rows")),
        ),
    ).when(
        F.col("gid") == by_carrier,
        F.array(
            _report_row("delays_by_carrier", F.col("carrier"), F.lit(""), F.col("flagged")),
            _report_row("total_delay_by_carrier", F.col("carrier"), F.lit(""), F.col("total_dep")),
        ),
    ).when(
        F.col("gid") == by_route,
        F.array(_report_row("avg_taxi_in_by_route", F.col("origin"), F.col("dest"), F.col("avg_taxi"))),
    ).when(
        F.col("gid") == by_weekday,
        F.array(_report_row("flights_by_weekday_status", F.col("weekday"), F.col("status"), F.col("rows"))),
    )
    return g.select(F.explode(rows).alias("r")).select(
        F.col("r.report").alias("report"),
        F.col("r.group_1").alias("group_1"),
        F.col("r.group_2").alias("group_2"),
        F.col("r.value").cast("double").alias("value"),
    )


def delayed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights that left more than fifteen minutes late, delays kept as raw text."""
    return flights(spark, tables_dir).where(int_text("dep_delay") > 15).select(
        "year", "month", "day_of_month", "carrier", "flight_num", "dep_delay", "arr_delay", "distance"
    )


def carrier_monthly_delay_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed departures and their share per (carrier, month)."""
    df = flights(spark, tables_dir)
    return df.groupBy("carrier", "month").agg(
        F.count("*").alias("flights"),
        F.sum(delay_flag("dep_delay")).cast("long").alias("delayed"),
    ).withColumn("delayed_pct", F.try_divide(F.col("delayed") * F.lit(100.0), F.col("flights")))


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: flights, reported arrival delays, their mean and maximum."""
    arr = int_text("arr_delay")
    return flights(spark, tables_dir).groupBy("origin", "dest").agg(
        F.count("*").alias("flights"),
        F.count(arr).alias("reported"),
        F.avg(arr).alias("mean_arr_delay"),
        F.max(arr).alias("max_arr_delay"),
    )


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a mergeable sketch per carrier, so a carrier
    with a large share of flights is summarised map-side, never gathered.
    """
    arr = int_text("arr_delay")
    q = F.percentile_approx(arr, [0.5, 0.9], accuracy)
    return (
        flights(spark, tables_dir)
        .where(arr.isNotNull())
        .groupBy("carrier")
        .agg(q.alias("q"))
        .select("carrier", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def flights_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a header CSV reader would infer for each flights column, in one scan.

    Values are taken as text; NULL and empty values are ignored. A column is
    ``int`` when every value is integer text within 32 bits, ``bigint`` when
    integer text beyond that, ``double`` when every value is a decimal number,
    and ``string`` otherwise (or when it has no values).
    """
    df = flights(spark, tables_dir)
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        t = F.col(c).cast("string")
        present = t.isNotNull() & (t != "")
        is_int = t.rlike(r"^[+-]?[0-9]+$")
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & is_int & t.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(present & is_int & t.try_cast("bigint").isNotNull()).alias(f"l{i}"),
            F.count_if(present & t.rlike(DECIMAL_TEXT)).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        n, it, lt, dt = (F.col(f"{p}{i}") for p in "nild")
        kind = (
            F.when(n == 0, "string")
            .when(it == n, "int")
            .when(lt == n, "bigint")
            .when(dt == n, "double")
            .otherwise("string")
        )
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), kind.alias("inferred_type")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", F.col("e.position").cast("int").alias("position"), "e.inferred_type"
    )



# ---------------------------------------------------------------- SQL over a view


DELAY_FLAG_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION delay_flag(delay STRING) RETURNS INT
RETURN CASE WHEN try_cast(regexp_extract(delay, '^\\s*(-?[0-9]+)\\s*$', 1) AS INT) > 15 THEN 1 ELSE 0 END
"""

WEEKDAY_STATUS_QUERY = """
SELECT day_of_week, status, flights FROM (
  SELECT day_of_week,
         CASE WHEN delay_flag(dep_delay) = 1 THEN 'delayed' ELSE 'ok' END AS status,
         count(*) AS flights
  FROM flights
  GROUP BY day_of_week, CASE WHEN delay_flag(dep_delay) = 1 THEN 'delayed' ELSE 'ok' END
) a
ORDER BY day_of_week ASC, flights DESC
"""


def register_delay_flag(spark: SparkSession) -> None:
    """Register the delay rule as the SQL function ``delay_flag(text)`` for this session.

    It is a SQL function, so Spark inlines it into the plan: it runs in
    generated code inside aggregates and ``GROUP BY`` expressions, with no
    Python on the executors.
    """
    spark.sql(DELAY_FLAG_FUNCTION)


def weekday_delay_status_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per weekday, delayed or ok, written in SQL over a view with the named delay rule.

    Sorted by weekday ascending and flights descending.
    """
    flights(spark, tables_dir).createOrReplaceTempView("flights")
    register_delay_flag(spark)
    return spark.sql(WEEKDAY_STATUS_QUERY)


# ---------------------------------------------------------------- CSV round trip


def csv_inferred_types(spark: SparkSession, df: DataFrame, csv_path: str) -> DataFrame:
    """Write ``df`` as a header CSV, read it back with type inference, report each column's type.

    Returns (column_name, position, inferred_type) from the CSV reader itself,
    so it can be compared with :func:`flights_schema_inference`, which predicts
    the same types from the values.
    """
    df.write.mode("overwrite").option("header", True).csv(csv_path)
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(csv_path).schema
    rows = [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(inferred.fields, start=1)]
    return spark.createDataFrame(rows, "column_name string, position int, inferred_type string")


def flights_csv_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types Spark's CSV reader infers for the flights rows written as a header CSV."""
    return csv_inferred_types(spark, flights(spark, tables_dir), f"{scratch_dir(spark, 'flights_csv')}/csv")

# Reference SQL (DuckDB dialect, one view per table) stating what each report returns.
# Integer text is matched as optional white space, optional minus, digits, optional white space.

DELAYED_FLIGHTS_SQL = r"""
SELECT year, month, day_of_month, carrier, flight_num, dep_delay, arr_delay, distance
FROM flights
WHERE TRY_CAST(regexp_extract(dep_delay, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) > 15
"""

CARRIER_MONTHLY_DELAY_SHARE_SQL = r"""
WITH f AS (
  SELECT carrier, month,
         CASE WHEN TRY_CAST(regexp_extract(dep_delay, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) > 15
              THEN 1 ELSE 0 END AS flag
  FROM flights)
SELECT carrier, month, count(*) AS flights, CAST(sum(flag) AS BIGINT) AS delayed,
       sum(flag) * 100.0 / count(*) AS delayed_pct
FROM f GROUP BY carrier, month
"""

ROUTE_DELAY_STATS_SQL = r"""
WITH f AS (
  SELECT origin, dest,
         TRY_CAST(regexp_extract(arr_delay, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) AS arr
  FROM flights)
SELECT origin, dest, count(*) AS flights, count(arr) AS reported,
       avg(arr) AS mean_arr_delay, max(arr) AS max_arr_delay
FROM f GROUP BY origin, dest
"""

FLIGHT_DELAY_REPORT_SQL = r"""
WITH p AS (
  SELECT carrier, origin, dest, CAST(day_of_week AS VARCHAR) AS weekday, dep_delay,
         TRY_CAST(regexp_extract(dep_delay, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) AS dep,
         TRY_CAST(regexp_extract(taxi_in, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) AS taxi
  FROM flights),
f AS (SELECT *, CASE WHEN dep > 15 THEN 1 ELSE 0 END AS flag FROM p)
SELECT 'pct_delayed_of_reported' AS report, '' AS group_1, '' AS group_2,
       sum(flag) * 100.0 / nullif(count(dep_delay), 0) AS value FROM f
UNION ALL SELECT 'pct_delayed_of_all', '', '', sum(flag) * 100.0 / nullif(count(*), 0) FROM f
UNION ALL SELECT 'delays_by_carrier', carrier, '', CAST(sum(flag) AS DOUBLE) FROM f GROUP BY carrier
UNION ALL SELECT 'total_delay_by_carrier', carrier, '', CAST(sum(dep) AS DOUBLE) FROM f GROUP BY carrier
UNION ALL SELECT 'avg_taxi_in_by_route', origin, dest, avg(taxi) FROM f GROUP BY origin, dest
UNION ALL SELECT 'flights_by_weekday_status', weekday, CASE WHEN flag = 1 THEN 'delayed' ELSE 'ok' END,
                 CAST(count(*) AS DOUBLE)
          FROM f GROUP BY weekday, CASE WHEN flag = 1 THEN 'delayed' ELSE 'ok' END
"""

WEEKDAY_DELAY_STATUS_SQL = r"""
WITH f AS (
  SELECT day_of_week,
         CASE WHEN TRY_CAST(regexp_extract(dep_delay, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER) > 15
              THEN 'delayed' ELSE 'ok' END AS status
  FROM flights)
SELECT day_of_week, status, count(*) AS flights FROM f GROUP BY day_of_week, status
"""
