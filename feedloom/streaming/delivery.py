"""Continuous delivery of feed lines: flatten each micro-batch and keep per-day row totals.

Every line is parsed with the schema of its feed's master document (fixed for
the life of the stream, so every batch of a feed has the same flat columns)
and flattened. Each micro-batch writes

* the flattened rows as JSON Lines under ``<out>/rows/__batch=<id>/feed=<f>/batch_day=<d>/``
* its flattened row count per (feed, batch_day) under ``<out>/totals/__batch=<id>/``

replacing those folders, so a batch that is replayed after a restart writes
the same files again rather than adding rows twice; the checkpoint records the
last committed batch and the source files already read. Lines are never
dropped for lateness. Totals over all batches are the delivered row counts.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.flatten import flatten
from feedloom.sources.json_docs import parse_json_column
from feedloom.sources.json_schema import infer_object_schemas, quote

BATCH = "__batch"


def master_schemas(masters: DataFrame, feed: str = "feed", doc: str = "master_doc") -> dict[str, T.StructType]:
    """Schema of each feed's master document, inferred in one grouped aggregate."""
    return infer_object_schemas(masters, doc, feed)


def flatten_feed_lines(lines: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Flattened rows of many feeds as ``(feed, batch_day, value)``, value being the JSON row.

    Each feed's lines are parsed with that feed's schema (a feed without one
    gets an empty schema) and flattened; rows are rendered as JSON text so
    feeds with different flat columns share one output.
    """
    feeds = sorted(schemas)
    branches = []
    for feed in feeds:
        part = lines.where(F.col("feed") == feed).select(
            F.col("feed").alias("__feed"), F.col("batch_day").alias("__day"), "body"
        )
        flat = flatten(parse_json_column(part, "body", schemas[feed], keep=["__feed", "__day"]))
        data = [quote(c) for c in flat.columns if c not in ("__feed", "__day")]
        branches.append(
            flat.selectExpr("__feed AS feed", "__day AS batch_day", f"to_json(struct({', '.join(data)})) AS value")
        )
    others = lines.where(~F.col("feed").isin(feeds)) if feeds else lines
    flat = flatten(parse_json_column(others.select(F.col("feed").alias("__feed"), F.col("batch_day").alias("__day"), "body"), "body", T.StructType([]), keep=["__feed", "__day"]))
    branches.append(flat.selectExpr("__feed AS feed", "__day AS batch_day", "to_json(struct(_corrupt_record)) AS value"))
    return functools.reduce(DataFrame.unionAll, branches)


def start_feed_delivery(
    lines: DataFrame,
    schemas: dict[str, T.StructType],
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start delivering streaming ``lines`` (feed, batch_day, body) into ``out_root``."""
    root = out_root.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows_path = f"{root}/rows/{BATCH}={batch_id}"
        flatten_feed_lines(batch, schemas).write.mode("overwrite").partitionBy("feed", "batch_day").option(
            "compression", "snappy"
        ).text(rows_path)
        present = batch.select("feed", "batch_day").distinct()
        written = spark.read.schema("value string, feed string, batch_day string").text(rows_path).groupBy("feed", "batch_day").agg(F.count("*").alias("records"))
        totals = present.join(written, ["feed", "batch_day"], "left").select(
            "feed", "batch_day", F.coalesce("records", F.lit(0)).cast("long").alias("records")
        )
        totals.write.mode("overwrite").parquet(f"{root}/totals/{BATCH}={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def delivered_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Flattened rows delivered per (feed, batch_day), over every committed batch."""
    totals = spark.read.schema(f"feed string, batch_day string, records bigint, {BATCH} bigint").parquet(
        f"{out_root.rstrip('/')}/totals"
    )
    return totals.groupBy("feed", "batch_day").agg(F.sum("records").cast("long").alias("records"))
