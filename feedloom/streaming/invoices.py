"""Open invoice totals per account, kept up to date while invoice lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.text import strip_chars
from feedloom.sinks.keyed_batches import KeyedBatches
from feedloom.sources.json_schema import json_object_flag

LINE_ORDER = ["batch_day", "received_at", "source_file", "line_no"]
INVOICE_DOC = "invoiceNo string, account string, paid boolean, total struct<amount double, currency string>"
INVOICES = {
    "invoiceNo": "string",
    "batch_day": "string",
    "received_at": "timestamp_ntz",
    "source_file": "string",
    "line_no": "int",
    "account": "string",
    "currency": "string",
    "paid": "boolean",
    "amount": "double",
}


def invoice_table(path: str) -> KeyedBatches:
    """The stored table with the current version of each invoice."""
    return KeyedBatches(path, INVOICES, ["invoiceNo"], LINE_ORDER)


def invoice_versions(lines: DataFrame) -> DataFrame:
    """One row per invoice line whose document names an invoice number."""
    docs = lines.where("feed = 'invoice'").where(json_object_flag(F.col("body")))
    rows = docs.select(*LINE_ORDER, F.from_json("body", INVOICE_DOC).alias("d")).where("d.invoiceNo is not null")
    currency = F.upper(strip_chars(F.col("d.total.currency")))
    return rows.select("d.invoiceNo", *LINE_ORDER, "d.account", currency.alias("currency"), "d.paid", F.col("d.total.amount").alias("amount"))


def start_invoice_updates(lines: DataFrame, table: KeyedBatches, checkpoint: str) -> StreamingQuery:
    """Merge the invoices of a stream of feed lines into ``table``, up to the end of what has landed.

    A micro-batch that is replayed after a stop replaces its own rows.
    """

    def merge(batch: DataFrame, number: int) -> None:
        table.merge(batch, F.lit(number))

    return invoice_versions(lines).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(merge).start()


def open_invoice_totals(spark: SparkSession, table: KeyedBatches) -> DataFrame:
    """Invoices, open invoices and the open amount per account and currency."""
    is_open = ~F.coalesce("paid", F.lit(False))
    return table.read(spark).groupBy("account", "currency").agg(
        F.count("*").alias("invoices"),
        F.count_if(is_open).alias("open_invoices"),
        F.sum(F.when(is_open, F.col("amount"))).alias("open_amount"),
    )
