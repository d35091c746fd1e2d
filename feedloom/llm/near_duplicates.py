"""Near-duplicate documents: b-bit MinHash signatures, band candidates, links confirmed on full shingle sets.

1. Every text becomes a sketch: the number of its distinct word shingles, a
   fingerprint of the whole set, and the minima of many hash functions. Texts
   with equal sets are one class from here on.
2. Minima are grouped in bands. Classes that agree in a whole band are
   candidates. Only the low bits of each minimum are kept for comparing, packed
   side by side: counting equal groups of bits estimates the similarity, after
   a correction for low bits that agree by chance.
3. In each band bucket every class is first compared with the smallest one.
   That joins large groups of copies with one link per member.
4. What a bucket still holds apart is compared in blocks, all against all, but
   never within a group that is already joined. Classes in such buckets get
   signatures of many more minima. These estimate so closely that few pairs
   leave a task, each from the first bucket that its classes share.
5. Each pair that passes its estimate is confirmed on the full sets.

Links only matter up to the groups they form, so pairs inside a joined group
need no comparison: no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.held import held
from feedloom.llm.quality import split_words
from feedloom.session import read_table, scratch_dir

SHINGLE = 5
#: Bands of minima. Two sets of similarity 0.75 share no band in one of 200,000 cases.
BANDS, ROWS = 32, 4
#: Low bits kept of each minimum.
BITS = 4
#: Candidates estimated this far below the limit still go to the exact check: five standard deviations.
MARGIN = 0.2
#: Minima of the long signatures, which begin with those of the bands, and six standard deviations of their estimate.
LONG = 1024
LONG_MARGIN = 0.09
#: Classes of one bucket that are compared in one go.
BLOCK = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = "doc_id long, n_shingles long, low long, high long, bands array<long>, bits binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of words; up to ``remember`` words of at most 64 characters are kept."""

    def __init__(self, remember: int):
        super().__init__()
        self._remember = remember

    def __missing__(self, word: str) -> int:
        value = _word_hash(word)
        if len(word) <= 64:
            if len(self) >= self._remember:
                self.clear()
            self[word] = value
        return value


class Shingler:
    """Hashes of the distinct word shingles of texts; hashes of words that come up again are remembered."""

    def __init__(self, size: int = SHINGLE, remember: int = 500_000):
        self._size, self._known = size, _WordHashes(remember)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes: one per run of ``size`` words, one for a shorter text as a whole, none without words."""
        words = split_words(text or "")
        if not words:
            return np.empty(0, dtype="u8")
        h = np.fromiter(map(self._known.__getitem__, words), dtype="u8", count=len(words))
        k = min(self._size, len(h))
        total = np.full(len(h) - k + 1, k, dtype="u8")
        for i in range(k):
            total = (total ^ h[i : len(h) - k + 1 + i]) * _PRIME
            total ^= total >> np.uint64(29)
        return np.unique(_mix(total))


def _word_hash(word: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(word.encode().translate(_LOWER))


def _functions(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.integers(0, 2**32, count, dtype="u4") | np.uint32(1), rng.integers(0, 2**32, count, dtype="u4")


_FACTORS, _TERMS = (x[:, None] for x in _functions(LONG))


def minima(shingles: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """The smallest value of each of the first hash functions over a set, as 32-bit integers widened to 64."""
    low = (shingles >> np.uint64(32)).astype("u4")
    out = np.full(count, 2**32 - 1, dtype="u4")
    step = 2**16 // count  # in steps that stay in the processor's cache
    for i in range(0, len(low), step):
        values = _FACTORS[:count] * low[i : i + step]
        values += _TERMS[:count]
        np.minimum(out, values.min(axis=1), out=out)
    return out.astype("u8")


def pack_low_bits(m: np.ndarray) -> bytes:
    """The low bits of minima, two minima to a byte."""
    low = (m & np.uint64(2**BITS - 1)).astype("u1")
    return (low[::2] << BITS | low[1::2]).tobytes()


def sketch(docs: DataFrame) -> DataFrame:
    """One row per document with words: set size, fingerprint (low, high), band keys and packed low bits."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, powers = held("shingles", Shingler), np.arange(BANDS, dtype="u8")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                s = shingle(text.as_py())
                if not len(s):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                m = minima(s)
                keys = _mix(powers + np.uint64(1))
                for r in range(ROWS):
                    keys = _mix(keys ^ m[r::ROWS])
                low, high = np.add.reduce(s), np.add.reduce(_mix(s ^ _PRIME))
                rows.append((doc_id, len(s), low.view("i8"), high.view("i8"), keys.view("i8"), pack_low_bits(m)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            names = ["doc_id", "n_shingles", "low", "high", "bands", "bits"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.mapInArrow(work, _SKETCH)


def long_signatures(texts: DataFrame) -> DataFrame:
    """Packed low bits of the long signature of each text (doc_id, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = held("shingles", Shingler)
        for b in batches:
            bits = [pack_low_bits(minima(shingle(text.as_py()), LONG)) for text in b["text"]]
            yield pa.RecordBatch.from_pydict({"a": b["doc_id"], "bits": pa.array(bits, pa.binary())})

    return texts.select("doc_id", "text").mapInArrow(work, "a long, bits binary")


def signature_words(packed: Iterable[bytes], count: int) -> np.ndarray:
    """Packed signatures as rows of 64-bit integers."""
    return np.frombuffer(b"".join(packed), "u8").reshape(count, -1)


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures (last axis: 64-bit integers of 16 minima each), corrected for chance."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    x &= np.uint64(0x1111111111111111)  # one bit for each minimum that differs
    different = np.bitwise_count(x).sum(axis=-1, dtype="i4")
    return 1 - different / (x.shape[-1] * 64 // BITS) / (1 - 2.0**-BITS)


def _keep_likely(limit: float):
    """Drop pairs whose estimate is clearly below the limit."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            sides = [signature_words(b[c].to_pylist(), b.num_rows) for c in ("a_bits", "b_bits")]
            keep = pa.array(estimates(*sides) >= limit - MARGIN)
            yield b.select(["a", "b"]).filter(keep)

    return work


def _compare_blocks(limit: float, nearest: bool):
    """Likely pairs of classes of different groups, from rows that each hold one cell: two blocks of a bucket, or one.

    With ``nearest``, only the likeliest partner of each stranger; otherwise
    every pair, from the first bucket that its classes share.
    """
    short = BANDS * ROWS * BITS // 64

    def cell(key: tuple, ids, group, stranger, block, bits, bands) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        band, with_main, one, two = key
        first = np.flatnonzero(stranger & (block == one))
        second = np.flatnonzero(~stranger if with_main else stranger & (block == two))
        step = max(1, 2**15 // max(1, len(second)))
        for lo in range(0, len(first), step):
            i = first[lo : lo + step]
            likely = estimates(bits[i, None, :short], bits[second, :short]) >= limit - MARGIN
            likely &= group[i][:, None] != group[second]
            rows, columns = np.nonzero(likely)
            x, y = i[rows], second[columns]
            value = estimates(bits[x], bits[y])
            keep = value >= limit - LONG_MARGIN
            if nearest:
                x, y, value = x[keep], y[keep], value[keep]
                order = np.lexsort((-value, x))
                keep = order[np.unique(x[order], return_index=True)[1]]
            else:
                x, y = x[keep], y[keep]
                keep = bands[x, (bands[x] == bands[y]).argmax(axis=1)] == band
            yield ids[x[keep]], ids[y[keep]]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = zip(*(b[c].to_pylist() for c in ("band", "with_main", "one", "two")), strict=True)
            found = []
            for key, rows in zip(keys, b["rows"], strict=True):
                flat = rows.values
                plain = [flat.field(c).to_numpy(zero_copy_only=False) for c in ("a", "group", "stranger", "block")]
                bits = signature_words(flat.field("bits").to_pylist(), len(flat))
                bands = flat.field("bands").flatten().to_numpy().reshape(len(flat), -1)
                found += cell(key, *plain, bits, bands)
            x, y = (np.concatenate([p[k] for p in found]) if found else np.empty(0, "i8") for k in (0, 1))
            yield pa.RecordBatch.from_pydict({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    return work


def _mixed_buckets(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Classes (band, a, group, stranger) of the buckets that hold more than one group.

    In each bucket the group of its smallest class is the main one; the rest
    are strangers.
    """
    grouped = shared.join(joined.withColumnRenamed("node", "a"), "a", "left")
    grouped = store(grouped.select("band", "a", F.coalesce("group", "a").alias("group")), "grouped")
    mains = grouped.groupBy("band").agg(F.min_by("group", "a").alias("main"), F.min("group").alias("least"), F.max("group").alias("most"))
    mains = store(mains.where("least < most").select("band", "main"), "mains")
    mixed = grouped.join(mains, "band").select("band", "a", "group", (F.col("group") != F.col("main")).alias("stranger"))
    return store(mixed, "mixed")


def _apart(mixed: DataFrame, signatures: DataFrame, limit: float, nearest: bool) -> DataFrame:
    """Likely pairs of classes that share a bucket but no group.

    Strangers meet each other and the main group, block by block. A bucket
    that is nearly one group so costs little more than its size.
    """
    sizes = [F.ceil(F.count_if(c) / BLOCK).cast("int") for c in (F.col("stranger"), ~F.col("stranger"))]
    blocks = store(mixed.groupBy("band").agg(sizes[0].alias("strange"), sizes[1].alias("own")), "blocks")
    rows = mixed.join(blocks, "band").join(signatures, "a")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("a"), F.when(F.col("stranger"), F.col("strange")).otherwise(F.col("own"))).cast("int"))
    cells = F.expr("""
        CASE WHEN stranger THEN
            transform(sequence(0, strange - 1), i -> struct(false AS with_main, least(i, block) AS one, greatest(i, block) AS two))
            || transform(sequence(0, own - 1), i -> struct(true AS with_main, block AS one, i AS two))
        ELSE transform(sequence(0, strange - 1), i -> struct(true AS with_main, i AS one, block AS two)) END""")
    meets = rows.select("band", F.struct("a", "group", "stranger", "block", "bits", "bands").alias("row"), F.explode(cells).alias("cell"))
    # A cell holds two blocks at most.
    packed = meets.groupBy("band", "cell").agg(F.collect_list("row").alias("rows")).select("band", "cell.*", "rows")
    return packed.mapInArrow(_compare_blocks(limit, nearest), "a long, b long").distinct()


def _confirm(percent: int):
    """Pairs whose full shingle sets are similar enough; each text is shingled once per task and hub."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, hub, hub_set = held("shingles", Shingler), None, None
        for batch in batches:
            keep = []
            for a_text, b_text in zip(batch["a_text"], batch["b_text"], strict=True):
                if (text := a_text.as_py()) != hub:
                    hub, hub_set = text, shingle(text)
                other = shingle(b_text.as_py())
                both = len(np.intersect1d(hub_set, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(hub_set) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return work


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that no executor's loss repeats its work."""
    folder = scratch_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """Connected groups of links (a, b): one row (node, group) per linked node, the group being its smallest node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones. Every step
    only moves links, and the rounds grow with the logarithm of the longest
    chain. A node's neighbours are never gathered: a join with its minimum
    carries the change.
    """

    def saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = store(edges.where("u <> v").distinct(), "links")
        return edges, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges, before = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = edges.union(edges.select("v", "u"))
        # Minima are stored before they are joined: then Spark can split the links of a node that has very many.
        least = store(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "minima")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = store(large.union(least.where("m < u")).distinct(), "links")
        nearest = store(large.groupBy("u").agg(F.min("v").alias("m")), "minima")
        small = large.join(nearest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges, now = saved(small)
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group"))
        before = now


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirm pairs (a, b) of class ids on whole texts."""
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    with_a = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    return with_a.mapInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` of the shingles they have together.

    Returns doc_id, n_shingles, component_id (the smallest id that links lead
    to, its own included) and kept (it is that document). Texts without words,
    empty or null, have no shingles and stand alone. Ids name the documents:
    rows that repeat an id and a text get the same answer, and rows with a null
    id are kept with a null component. Other columns are ignored, and an empty
    table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = store(sketch(rows), "sketches")
    sets, limit = ["n_shingles", "low", "high"], percent / 100
    whole = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = store(whole.groupBy(*sets).agg(F.min("doc_id").alias("class")), "classes")
    member = store(whole.join(classes, sets).select("doc_id", "n_shingles", "class"), "members")
    single = whole.join(classes.select(F.col("class").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    single = store(single.select("doc_id", "bands", "bits"), "signatures")
    bits = single.select("doc_id", "bits")

    buckets = single.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    hubs = store(buckets.groupBy("band").agg(F.min("a").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub"), "hubs")
    shared = store(buckets.join(hubs, "band"), "buckets")
    pairs = shared.where("a <> hub").select(F.col("hub").alias("a"), F.col("a").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(bits.select(F.col("doc_id").alias(side), F.col("bits").alias(f"{side}_bits")), side)
    tried = store(pairs.mapInArrow(_keep_likely(limit), "a long, b long"), "pairs")
    texts = store(rows.join(shared.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")
    groups = components(_links(tried, texts, percent))

    # First each stranger's likeliest partner: that joins most of what belongs together. Then all pairs that are still apart.
    # Groups only grow, so the second pass meets no class that the first did not.
    mixed = _mixed_buckets(shared, groups)
    long = long_signatures(texts.join(mixed.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    long = store(long.join(single.select(F.col("doc_id").alias("a"), "bands"), "a"), "long")
    for nearest in (True, False):
        mixed = mixed if nearest else _mixed_buckets(shared, groups)
        pairs = store(_apart(mixed, long, limit, nearest).join(tried, ["a", "b"], "left_anti"), "pairs")
        links = groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(_links(pairs, texts, percent))
        groups, tried = components(links), tried.union(pairs)

    found = member.join(groups.withColumnRenamed("node", "class"), "class", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("group", "class").alias("component_id"))
    alone = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each of the ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
