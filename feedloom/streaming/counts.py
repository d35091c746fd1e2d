"""Running counts over event streams; the same functions serve batch DataFrames.

Every aggregate is keyed and built from built-in functions, so Spark keeps
one small state row per key in the state store and combines partial counts
on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import decimal_text, delay_flag


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Per movie: every ratings row counted, and the rows whose rating is a usable number."""
    usable = decimal_text("rating").isNotNull().cast("long")
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.sum(usable).alias("usable"),
    )


def carrier_delay_counts(flights: DataFrame) -> DataFrame:
    """Per carrier: flights and departures delayed by more than fifteen minutes."""
    return flights.groupBy("carrier").agg(
        F.count("*").alias("flights"),
        F.sum(delay_flag("dep_delay")).cast("long").alias("delayed"),
    )


def hourly_intake(lines: DataFrame, lateness: str = "2 hours", event_time: str = "received_at") -> DataFrame:
    """Lines per feed and arrival hour; an hour closes once the stream is ``lateness`` past it.

    With a watermark, Spark emits each hour once (append mode), after which
    its state is dropped; a line whose arrival time falls in an hour that has
    already closed is dropped. Unstamped lines have no hour and are not
    counted. Arrival times without a time zone are read in the session time zone
    for the watermark and given back without one.
    """
    stamped = (
        lines.where(F.col(event_time).isNotNull())
        .withColumn("__event", F.col(event_time).cast("timestamp"))
        .withWatermark("__event", lateness)
    )
    hours = stamped.groupBy("feed", F.window("__event", "1 hour").alias("hour")).agg(F.count("*").alias("lines"))
    return hours.select(
        "feed",
        F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("hour.end").cast("timestamp_ntz").alias("hour_end"),
        "lines",
    )
