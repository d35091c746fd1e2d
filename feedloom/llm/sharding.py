"""A uniform random shuffle of documents into shards of exact size.

The rows lie in parts. How many rows of each part go to each shard is drawn
first, from the multivariate hypergeometric distribution that a uniform
shuffle of all rows would give. So shard sizes are exact and no part needs to
know the rows of another. Each part then deals its rows out in a random order,
the rows are exchanged, and every shard puts what it got into a new random
order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedloom.session import read_table, scratch_dir

#: Rows of a shard that are put in order together, on average.
ROWS_PER_RANGE = 50_000


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes that differ by one row at most."""
    return rows // shards + (np.arange(shards) < rows % shards)


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn without replacement are among the ``good`` ones, for any numbers of rows.

    The chances of neighbouring counts have a simple ratio. They are added up
    from the likeliest count outwards, as far as they matter: twelve standard
    deviations and a few counts more.
    """
    rows, least, most = good + bad, max(0, sample - bad), min(good, sample)
    if least == most:
        return least
    mode = min(most, max(least, (good + 1) * (sample + 1) // (rows + 2)))
    spread = sample * (good / rows) * (bad / rows) * ((rows - sample) / max(1, rows - 1))
    reach = int(12 * spread**0.5) + 40
    first, last = max(least, mode - reach), min(most, mode + reach)
    k = np.arange(first, last, dtype=float)
    steps = np.log((good - k) * (sample - k)) - np.log((k + 1) * (bad - sample + k + 1))
    log_chance = np.concatenate([[0.0], np.cumsum(steps)])
    total = np.cumsum(np.exp(log_chance - log_chance.max()))
    return first + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def draw_exchange(parts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard: rows sum to the parts' sizes, columns to ``shard_sizes``.

    Part by part and shard by shard, each count is drawn from what is left, so
    the whole matrix is as likely as in a uniform shuffle of all rows.
    """
    rng, out = np.random.default_rng(seed), np.zeros((len(parts), shards), dtype="i8")
    left = shard_sizes(sum(parts), shards).tolist()
    for i, rows in enumerate(parts):
        others = sum(left)
        for j in range(shards):
            others -= left[j]
            out[i, j] = taken = draw_hypergeometric(rng, left[j], others, rows)
            left[j] -= taken
            rows -= taken
    return out


def shuffle_to_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most. Null values, repeated rows and an
    empty table need no care: rows are dealt, whatever they hold. Columns of
    ``docs`` named shard or slot are replaced. The rows are stored once in the
    scratch folder, so that parts stay as they were counted when an executor is
    lost.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "shards")
    kept = docs.drop("shard", "slot")

    numbered = kept.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row"))
    numbered.write.parquet(folder)
    rows = spark.read.schema(numbered.schema).parquet(folder)
    sizes = sorted((r["__part"], r["n"]) for r in rows.groupBy("__part").agg(F.count("*").alias("n")).collect())
    parts = {part: i for i, (part, _) in enumerate(sizes)}
    counts = [n for _, n in sizes]
    exchange = draw_exchange(counts, shards, seed)

    orders: dict[int, np.ndarray] = {}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part, row, shard = b["__part"].to_numpy(), b["__row"].to_numpy() & (2**33 - 1), np.empty(b.num_rows, dtype="i4")
            for p in np.unique(part).tolist():
                if p not in orders:  # the part's own order, the same in every batch and attempt
                    orders.clear()
                    dealt = np.repeat(np.arange(shards, dtype="i4"), exchange[parts[p]])
                    orders[p] = np.random.default_rng([seed, 1, p]).permutation(dealt)
                shard[part == p] = orders[p][row[part == p]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shard)], names=[*b.schema.names, "shard"])

    schema = StructType([*numbered.schema.fields, StructField("shard", IntegerType())])
    dealt = rows.mapInArrow(deal, schema).withColumn("__place", F.xxhash64("__row", F.lit(seed)))
    return _slots(dealt.drop("__part"), "__place", "__row", ranges=max(1, sum(counts) // shards // ROWS_PER_RANGE))


def _slots(rows: DataFrame, place: str, tie: str, ranges: int) -> DataFrame:
    """Replace ``place`` by ``slot``: the row's rank by ``place`` in its shard, ordered range by range so that no shard is one task."""
    rows = rows.withColumn("__range", F.floor((F.col(place) / F.lit(2.0**64) + 0.5) * ranges).cast("int"))
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "__range").agg(F.count("*").alias("__n"))
    starts = starts.select("shard", "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    ranked = rows.withColumn("__rank", F.row_number().over(Window.partitionBy("shard", "__range").orderBy(place, tie)))
    slot = (F.col("__before") + F.col("__rank") - 1).alias("slot")
    kept = [c for c in rows.columns if c not in (place, tie, "__range")]
    return ranked.join(starts, ["shard", "__range"]).select(*kept, slot)


def text_size(text: Column) -> Column:
    """Bytes that a document takes: its UTF-8 text and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each of the ``documents`` in a uniform shuffle over 24 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    grown = F.lit(None).cast("int").alias("grown_shard")
    return shuffle_to_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)
