"""Streaming jobs on small made-up rows: restarts neither lose nor recount, late lines drop."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from brute import line_rows
from feedloom.streaming import counts, delivery, keyed_table

RATINGS = "user_id bigint, movie_id bigint, rating string, rated_at timestamp_ntz"


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _run_counts(spark, landing, root, schema, build):
    query = keyed_table.start_keyed_updates(build(_stream(spark, landing, schema)), f"{root}/table", f"{root}/ckpt")
    query.awaitTermination()


def test_rating_counts_survive_restart(spark, scratch):
    t = dt.datetime(2024, 3, 1)
    first = [(1, 10, "4.0", t), (2, 10, None, t), (2, 10, None, t), (3, 11, " 3.5 ", t)]
    second = [(4, 10, "NA", t), (5, 12, "", t), (6, 11, "5", t), (1, 10, "4.0", t)]
    landing = f"{scratch}/landing"
    spark.createDataFrame(first, RATINGS).coalesce(1).write.mode("append").parquet(landing)
    _run_counts(spark, landing, scratch, RATINGS, counts.rating_counts)
    spark.createDataFrame(second, RATINGS).repartition(2).write.mode("append").parquet(landing)
    _run_counts(spark, landing, scratch, RATINGS, counts.rating_counts)
    _run_counts(spark, landing, scratch, RATINGS, counts.rating_counts)  # nothing new: nothing changes
    result = keyed_table.read_keyed_table(spark, f"{scratch}/table", ["movie_id"])
    assert sorted(tuple(r) for r in result.collect()) == [(10, 5, 2), (11, 2, 2), (12, 1, 0)]


def test_carrier_delay_counts_match_batch(spark, scratch):
    schema = "carrier string, dep_delay string"
    rows = [("AA", "16"), ("AA", " 20 "), ("AA", "15"), ("BB", "NA"), ("BB", None), ("BB", "99"), ("AA", "16")]
    landing = f"{scratch}/landing"
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(landing)
        _run_counts(spark, landing, scratch, schema, counts.carrier_delay_counts)
    streamed = keyed_table.read_keyed_table(spark, f"{scratch}/table", ["carrier"])
    batch = counts.carrier_delay_counts(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect())) == [("AA", 4, 3), ("BB", 3, 1)]


LINES = "feed string, batch_day string, body string, received_at timestamp_ntz"


def test_feed_delivery_totals_and_restart(spark, scratch):
    masters = spark.createDataFrame(
        [("shop", json.dumps({"id": 1, "items": [{"sku": "a", "tags": ["x"]}], "addr": {"city": "c"}}))],
        "feed string, master_doc string",
    )
    schemas = delivery.master_schemas(masters)
    t = dt.datetime(2024, 5, 2, 1)
    bodies = [
        ("20240501", '{"id":1,"items":[{"sku":"a","tags":["x","y"]},{"sku":"b"}],"addr":{"city":"Oslo"}}'),
        ("20240501", '{"id":2,"items":[]}'),
        ("20240501", "{bad"),
        ("20240501", "   "),
        ("20240502", '{"id":3,"items":[{"sku":"c","tags":[]}],"extra":1}'),
        ("20240502", '{"id":3,"items":[{"sku":"c","tags":[]}],"extra":1}'),
        ("20240503", ""),
    ]
    rows = [("shop", d, b, t) for d, b in bodies]
    landing = f"{scratch}/landing"
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, LINES).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINES).parquet(landing)
        delivery.start_feed_delivery(stream, schemas, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    totals = {(r.feed, r.batch_day): r.records for r in delivery.delivered_totals(spark, f"{scratch}/out").collect()}
    expected = {}
    for feed, day, body, _ in rows:
        expected[(feed, day)] = expected.get((feed, day), 0) + line_rows(body)
    assert totals == expected == {("shop", "20240501"): 5, ("shop", "20240502"): 2, ("shop", "20240503"): 0}
    written = spark.read.text(f"{scratch}/out/rows")
    assert written.count() == 7
    assert written.where(F.col("value").contains("extra")).count() == 0


def test_hourly_intake_drops_late_lines(spark, scratch):
    base = dt.datetime(2024, 6, 1, 10, 0)
    rounds = [
        [("a", "d", "{}", base + dt.timedelta(minutes=m)) for m in (1, 5, 70)],
        [("a", "d", "{}", base + dt.timedelta(hours=5)), ("a", "d", "{}", None)],
        # Arrives after 10:00-11:00 has closed (the stream is past 15:00 with a 2 hour allowance).
        [("a", "d", "{}", base + dt.timedelta(minutes=30)), ("a", "d", "{}", base + dt.timedelta(hours=9))],
    ]
    landing, out = f"{scratch}/landing", f"{scratch}/hours"
    for part in rounds:
        spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(landing)
        query = (
            counts.hourly_intake(_stream(spark, landing, LINES))
            .writeStream.outputMode("append")
            .option("checkpointLocation", f"{scratch}/ckpt")
            .trigger(availableNow=True)
            .format("parquet")
            .start(out)
        )
        query.awaitTermination()
    hours = {(r.hour_start, r.lines) for r in spark.read.parquet(out).collect()}
    assert (base, 2) in hours
    assert (base + dt.timedelta(hours=1), 1) in hours
    assert all(start != base or n == 2 for start, n in hours)
