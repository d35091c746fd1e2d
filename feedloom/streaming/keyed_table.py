"""A keyed current table fed by a streaming aggregate, exactly once across restarts.

Each micro-batch of an ``update``-mode aggregate carries the new totals of the
keys it touched. ``foreachBatch`` writes them to ``<table>/__batch=<id>``,
replacing that folder, so a batch replayed after a failure or restart writes
the same files again instead of adding to them; the checkpoint holds the
aggregate state and the last committed batch. The current table is, per key,
the row of its latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "__batch"


def start_keyed_updates(
    totals: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing the updated rows of streaming aggregate ``totals`` into ``table_path``."""
    root = table_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_keyed_table(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, the values written by its latest batch."""
    updates = spark.read.parquet(table_path)
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
