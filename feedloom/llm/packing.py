"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Best-fit decreasing takes the longest piece first and puts it into the open
sequence with the least room that still holds it. Only lengths matter for
that, and there are no more different lengths than tokens in a sequence. So
one count per length describes the whole corpus, pieces of one length are
placed as runs, and the result is one packing of all documents together, not
one per partition. A segment tree over the rooms finds the tightest sequence
in logarithmic time. Executors then look up the place of each piece by its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tokens import REMEMBERED, encoder, vocabulary_path
from feedloom.session import read_table, scratch_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class RoomTree:
    """Segment tree over rooms 0 to ``largest``: which rooms have open sequences."""

    def __init__(self, largest: int):
        self._size = 1 << largest.bit_length()
        self._open = [0] * (2 * self._size)

    def add(self, room: int, sequences: int) -> None:
        node = room + self._size
        while node:
            self._open[node] += sequences
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that an open sequence has."""
        node = length + self._size
        while not self._open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._size:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._size


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces per length): runs of (length, first rank, first sequence, offset).

    The pieces of a length, by rank, go to one sequence each from the run's
    first sequence on, until the next run begins.
    """
    tree, rooms, runs, sequences = RoomTree(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            else:
                first, many = rooms[room].pop()
                tree.add(room, -many)
            each = room // length  # the sequence just used has the least room, so it takes the next piece as well
            full = min(many, left // each)
            for used, pieces in ((full, each), (min(1, many - full), left - full * each if full < many else 0)):
                if not used or not pieces:
                    continue
                for k in range(pieces):
                    runs.append((length, rank, first, capacity - room + k * length))
                    rank += used
                rest = room - pieces * length
                rooms[rest].append((first, used))
                tree.add(rest, used)
                first, many, left = first + used, many - used, left - used * pieces
            if many:
                rooms[room].append((first, many))
                tree.add(room, many)
    return runs


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, keep_ids: bool = False, remember: int = REMEMBERED) -> DataFrame:
    """Encode (doc_id, text) rows and cut what is longer than ``capacity``, the first piece taking the odd rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(vocabulary, remember=remember).encode_text, struct.pack("<I", end_id), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = encode(text.as_py()) + end
                start, total, piece = 0, len(data) // 4, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    ids = data[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids), part, seen[length], *([ids] if keep_ids else [])))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"][: 7 + keep_ids]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 2,
    keep_ids: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
    remember: int = REMEMBERED,
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (its first token in the
    document), length, ids_crc32, sequence_id, offset (its place in the
    sequence, without gaps) and, with ``keep_ids``, ids (little-endian unsigned
    32-bit integers). Null and empty texts are the end id alone; null and
    repeated ids are packed like others; other columns are ignored; an empty
    table gives no rows. Workers remember up to ``remember`` words.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "pieces")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Written, so that ranks taken from partitions stay as they were when an executor is lost.
    cut_documents(rows, vocabulary, capacity, end_id, keep_ids, remember).write.parquet(folder)
    pieces = spark.read.schema(PIECES + ", ids binary" * keep_ids).parquet(folder)

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    runs = np.array(sorted(best_fit(counts, capacity)), dtype="i8").reshape(-1, 4)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            out = {n: batch[n] for n in batch.schema.names if n != "rank"}
            yield pa.RecordBatch.from_pydict(out | {"sequence_id": run[:, 2] + rank - run[:, 1], "offset": run[:, 3]})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    ranked = pieces.join(ranks, ["length", "part"]).select(*columns, (F.col("before") + F.col("nth")).alias("rank"))
    types = ", ".join(f"{c} {ranked.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.mapInArrow(place, f"{types}, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves from pieces with ids: sequence_id, doc_ids, and the tokens as one binary value."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("pieces"))
        .select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.expr("aggregate(pieces, X'', (a, p) -> a || p.ids)").alias("ids"))
    )


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of the ``documents`` lies when they are packed into sequences of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, vocabulary or vocabulary_path(), keep_ids=False)
