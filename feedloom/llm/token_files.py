"""Token-id files that give back single documents: one zstandard frame each, and a seek table at the end.

A file is a row of independent zstandard frames, one per document, each
holding the document's ids as little-endian unsigned 32-bit integers. Two
skippable frames follow, so any zstandard tool still decompresses the file as
one stream: the document ids, and a seek table in the public "seekable" layout
with each frame's compressed size, decompressed size and checksum (the low 32
bits of XXH64). A reader loads the two tables, then only the frames it wants.

Rows are in ascending order of the document id, within and across files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tokens import encoder, vocabulary_path
from feedloom.session import read_table, scratch_dir
from feedloom.sinks.files import filesystem

SKIPPABLE, IDS_FRAME, SEEK_MAGIC = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
#: Stands for a null document id.
NO_ID = -(2**63)
MANIFEST = "part int, path string, documents long, tokens long"


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(stream, documents: Iterable[tuple[int | None, bytes]], level: int = 1) -> tuple[int, int]:
    """Write (document id, ids as bytes) pairs and both tables to a binary stream; returns the documents and ids written."""
    press = zstandard.ZstdCompressor(level=level)
    doc_ids, entries, plain = [], [], 0
    for doc_id, data in documents:
        frame = press.compress(data)
        stream.write(frame)
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        entries.append((len(frame), len(data), checksum(data)))
        plain += len(data)
    ids = np.array(doc_ids, dtype="<i8").tobytes()
    table = np.array(entries, dtype=ENTRY).tobytes()
    stream.write(struct.pack("<II", IDS_FRAME, len(ids)) + ids)
    stream.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(entries), CHECKSUMS, SEEK_MAGIC))
    return len(entries), plain // 4


class TokenFile:
    """Random access to one file by document id or by place."""

    def __init__(self, uri: str):
        fs, path = filesystem(uri)
        self._file = fs.open_input_file(path)
        size = self._file.size()
        count, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEK_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        at = size - 9 - count * ENTRY.itemsize
        self._entries = np.frombuffer(self._file.read_at(count * ENTRY.itemsize, at), dtype=ENTRY)
        self.doc_ids = np.frombuffer(self._file.read_at(8 * count, at - 8 - 8 * count), dtype="<i8")
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype="i8")])

    def __len__(self) -> int:
        return len(self._entries)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def frame(self, place: int) -> bytes:
        """The ids of the document at a place, as bytes; raises when the checksum differs."""
        entry = self._entries[place]
        data = zstandard.ZstdDecompressor().decompress(self._file.read_at(int(entry["packed"]), int(self._starts[place])))
        if checksum(data) != entry["checksum"]:
            raise ValueError(f"damaged frame {place}")
        return data

    def documents(self, doc_id: int | None) -> list[np.ndarray]:
        """The ids of every document with this id; only their frames are read."""
        key = NO_ID if doc_id is None else doc_id
        first, last = np.searchsorted(self.doc_ids, key, "left"), np.searchsorted(self.doc_ids, key, "right")
        return [np.frombuffer(self.frame(i), dtype="<u4") for i in range(first, last)]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, and write the documents below ``folder`` in order of ``doc_id``.

    Returns one row per file in file order (part, path, documents, tokens),
    read from the manifest in ``folder``. Null and empty texts hold the end id
    alone, null ids come first, rows that repeat an id stay side by side, other
    columns are ignored, an empty table gives an empty manifest. A task writes
    under a name of its own attempt and renames the whole file at the end, so a
    task that runs again leaves the same file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = encoder(vocabulary).encode_text, struct.pack("<I", end_id), TaskContext.get()

        def documents():
            for batch in batches:
                for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    yield i, encode(t.as_py()) + end

        rows = documents()
        if (first := next(rows, None)) is None:
            return
        part = task.partitionId()
        uri = f"{folder}/part-{part:06d}.tokens.zst"
        fs, path = filesystem(uri)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        own = f"{path}.attempt-{task.taskAttemptId()}"
        with fs.open_output_stream(own) as out:
            n, tokens = write_frames(out, (x for part_rows in ([first], rows) for x in part_rows))
        fs.move(own, path)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [uri], "documents": [n], "tokens": [tokens]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Each file is one task, which holds one document at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            with TokenFile(row["path"]) as file:
                start = row["start"]
                for lo in range(0, len(file), 20_000):
                    places = range(lo, min(lo + 20_000, len(file)))
                    sizes, sums = [], []
                    for data in map(file.frame, places):
                        sizes.append(len(data) // 4)
                        sums.append(zlib.crc32(data))
                    starts = start + np.cumsum([0, *sizes[:-1]], dtype="i8")
                    start = int(starts[-1]) + sizes[-1]
                    ids = file.doc_ids[lo : lo + len(places)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
                            "start": pa.array(starts, pa.int64()),
                            "n_tokens": pa.array(sizes, pa.int64()),
                            "ids_crc32": pa.array(sums, pa.int64()),
                        }
                    )

    # One row per file, so this window is as small as the list of files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("part", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files in the shared scratch folder, and list what the files hold."""
    folder = scratch_dir(spark, "token-files")
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder, vocabulary or vocabulary_path())
    return read_token_files(files)
