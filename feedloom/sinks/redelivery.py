"""Deliver feed days again when lines arrive after their delivery.

A ledger keeps what each delivery had read: a digest of the names, sizes and
times of the landed files, and the number of their lines. Finding the days
that changed only takes a listing; days that did not change are neither read
nor touched.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.merge import latest_by_key
from feedloom.sinks import files as fsx
from feedloom.sinks.delivery import DAY_FEED_LAYOUT, deliver_feed_days, feed_day_lines, landed_files

LEDGER_SCHEMA = "feed string, batch_day string, delivery long, files string, lines long, records long"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The last delivery of each feed day."""
    if not fsx.exists(ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    rows = spark.read.schema(LEDGER_SCHEMA).json(ledger_path)
    return latest_by_key(rows, ["feed", "batch_day"], [F.col("delivery")], ["delivery", "files", "lines", "records"])


def _digest(files: list[fsx.FileEntry]) -> str:
    return hashlib.sha256(repr(sorted((e.name, e.size, e.mtime_ns) for e in files)).encode()).hexdigest()


def deliver_changed_days(
    spark: SparkSession,
    in_root: str,
    out_root: str,
    dest_root: str,
    audit_path: str,
    ledger_path: str,
    feed: str | None = None,
    layout: str = DAY_FEED_LAYOUT,
) -> DataFrame:
    """Deliver every landed feed day whose files are new or changed since its last delivery.

    Changed days are delivered from all their lines and replace what was
    published for them, as :func:`deliver_feed_days` does. The ledger takes a
    row per delivered day once all of them are published, so a call that fails
    is made up for by the next one. Returns one row per landed day: feed,
    batch_day, first_records (of the delivery before this call, 0 without
    one), new_lines, delivered (whether this call did) and records.
    """
    landed = {run: _digest(files) for run, files in landed_files(in_root, layout).items() if feed in (None, run[0])}
    known = {(r["feed"], r["batch_day"]): r for r in read_ledger(spark, ledger_path).collect()}
    changed = sorted(run for run, digest in landed.items() if run not in known or known[run]["files"] != digest)
    lines, records = {}, {}
    if changed:
        counted = feed_day_lines(spark, in_root, changed, layout).groupBy("feed", "batch_day").count().collect()
        lines = {(r["feed"], r["batch_day"]): r["count"] for r in counted}
        done = deliver_feed_days(spark, in_root, out_root, dest_root, audit_path, changed, layout=layout).collect()
        records = {(r["feed"], r["batch_day"]): r["records"] for r in done}
        delivery = max((r["delivery"] for r in known.values()), default=0) + 1
        entries = [(*run, delivery, landed[run], lines.get(run, 0), records[run]) for run in changed]
        spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").json(ledger_path)
    rows = []
    for run in sorted(landed):
        had, had_lines = (known[run]["records"], known[run]["lines"]) if run in known else (0, 0)
        rows.append((*run, had, lines.get(run, 0) - had_lines if run in records else 0, run in records, records.get(run, had)))
    return spark.createDataFrame(rows, "feed string, batch_day string, first_records long, new_lines long, delivered boolean, records long")
