"""The sets that are most alike, found block by block.

Sets that share members are far more than sets, so pairs are never shuffled.
The sets are stored once, dealt over blocks. The task of a block holds its own
sets and streams all others past them; only the best of each set leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import scratch_dir, ship_code
from feedloom.sinks import files as fsx

#: Sets and members that one block holds, about.
BLOCK_SETS, BLOCK_MEMBERS = 2**14, 2**22
#: Pairs of sets counted at a time.
CELLS = 2**22
FOUND = "id long, rank int, similar_id long, common long, similarity double"


class _Best:
    """The ``k`` most alike others of each set so far; ties go to the smaller id."""

    def __init__(self, sets: int, k: int):
        self.k, self.least, self.waiting, self.new = k, np.zeros(sets), [], 0
        self.rows = tuple(np.zeros(0, t) for t in ("i8", "i8", "i8", "f8"))

    def add(self, own: np.ndarray, other: np.ndarray, common: np.ndarray, similarity: np.ndarray) -> None:
        near = similarity >= self.least[own]
        self.waiting.append((own[near], other[near], common[near], similarity[near]))
        self.new += int(near.sum())
        if self.new > CELLS // 4:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Own set, other id, common members, similarity and rank, in order."""
        own, other, common, similarity = (np.concatenate(c) for c in zip(self.rows, *self.waiting))
        order = np.lexsort((other, -similarity, own))
        own = own[order]
        rank = np.arange(len(own)) - np.searchsorted(own, own) + 1
        kept = rank <= self.k
        order, own, rank = order[kept], own[kept], rank[kept]
        self.rows, self.waiting, self.new = (own, other[order], common[order], similarity[order]), [], 0
        full = rank == self.k
        self.least[own[full]] = self.rows[3][full]
        return *self.rows, rank


def _members(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and sizes of the sets, and each member with the place of its set."""
    sets = batch.column("members")
    sets = sets.combine_chunks() if isinstance(sets, pa.ChunkedArray) else sets
    lengths = sets.value_lengths().to_numpy(zero_copy_only=False)
    return batch.column("id").to_numpy(), batch.column("size").to_numpy(), sets.flatten().to_numpy(), np.repeat(np.arange(len(sets)), lengths)


def _common(place: np.ndarray, first: np.ndarray, times: np.ndarray, sets_of: np.ndarray, sets: int, others: int) -> np.ndarray:
    """Common members of ``others`` x ``sets`` pairs; each member of another set lies in ``times`` own ones from ``first`` on."""
    found, ends, start = np.zeros(0, "i8"), np.cumsum(times), 0
    while start < len(times):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + 2 * CELLS, "right")))
        t = times[start:end]
        at = np.arange(t.sum()) + np.repeat(first[start:end] - (ends[start:end] - t - done), t)
        counted = np.bincount(np.repeat(place[start:end] * sets, t) + sets_of[at], minlength=others * sets)
        found = found + counted if len(found) else counted
        start = end
    return found


def _search(folder: str, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def stored(path: str, fs) -> pads.Dataset:
        return pads.dataset(path, filesystem=fs, format="parquet")

    def best_of(block: int) -> pa.RecordBatch | None:
        fs, path = fsx.filesystem(folder)
        if not fsx.exists(own_folder := f"{folder}/block={block}"):
            return None
        ids, sizes, members, sets_of = _members(stored(fsx.filesystem(own_folder)[1], fs).to_table())
        order = np.argsort(members, kind="stable")
        known, begin, count = np.unique(members[order], return_index=True, return_counts=True)
        sets_of, best, step = sets_of[order], _Best(len(ids), k), max(1, CELLS // len(ids))
        if not len(known):
            return None
        for batch in stored(path, fs).to_batches(columns=["id", "size", "members"], batch_size=1024, batch_readahead=1, fragment_readahead=1, use_threads=False):
            other_ids, other_sizes, theirs, place = _members(batch)
            at = np.minimum(np.searchsorted(known, theirs), len(known) - 1)
            shared = known[at] == theirs
            at, place = at[shared], place[shared]
            for low in range(0, len(other_ids), step):
                high = min(low + step, len(other_ids))
                here = slice(*np.searchsorted(place, (low, high)))
                found = _common(place[here] - low, begin[at[here]], count[at[here]], sets_of, len(ids), high - low)
                pairs = np.flatnonzero(found)
                other, own = np.divmod(pairs, len(ids))
                common, other = found[pairs], other + low
                similarity = common / (sizes[own] + other_sizes[other] - common)
                others = other_ids[other] != ids[own]
                best.add(own[others], other_ids[other[others]], common[others], similarity[others])
        own, other, common, similarity, rank = best.settle()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[own], rank.astype("i4"), other, common, similarity)], names=[c.split()[0] for c in FOUND.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from filter(None, map(best_of, batch.column(0).to_pylist()))

    return run


def most_alike_sets(members: DataFrame, k: int) -> DataFrame:
    """For each set of ``members`` (id, member; whole numbers), the ``k`` others with the largest share of common members.

    Similarity is the common members over the members of either set, and above
    0; ties go to the smaller id. Repeated rows count once. Returns id, rank
    from 1, similar_id, common, similarity. Every pair with a common member is
    counted, in memory of a fixed size; the sets are written once.
    """
    spark = members.sparkSession
    ship_code(spark)
    members = members.select(F.col("id").cast("long"), F.col("member").cast("long"))
    rows, sets = members.agg(F.count("*"), F.approx_count_distinct("id")).first()
    blocks = max(spark.sparkContext.defaultParallelism, -(-sets // BLOCK_SETS), -(-rows // BLOCK_MEMBERS))
    grouped = members.where("id is not null").distinct().groupBy("id").agg(F.count("*").alias("size"), F.collect_list("member").alias("members"))
    folder = scratch_dir(spark, "sets")
    grouped.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition("block").write.partitionBy("block").parquet(folder)
    return spark.range(0, blocks, 1, blocks).mapInArrow(_search(folder, k), FOUND)
