"""The tree of shared beginnings of conversations, to see how much text a prefix cache can save.

Every distinct beginning of a conversation is a node. The conversations become
sequences of turn digests and are sorted, so that those with a common beginning
lie side by side. How many turns each one shares with its neighbour then
describes the whole tree: a node is a range of rows within which that number
never falls below the node's depth. A sparse table of range minima finds both
ends of each range by binary search, independently of all other nodes.

Rows are handled in slices of bounded size. A node that reaches over the edge
of a slice gets one partial row per slice; these few rows are added up at the
end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.near_duplicates import store
from feedloom.session import checkpoint_root

#: Bytes of a turn's digest.
TURN = 16
_SEQUENCES = "key binary, chars array<int>, n long, conv_id long, ends string"
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its turn digests in order as one binary ``key``, and the length of each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("turn")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn)
    if members is not None:
        rows = rows.union(members.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.chars").alias("chars"))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct sequence, from rows sorted by key and id: members, smallest id, and a digest of all ids."""
    key, chars, n, least, ends = None, None, 0, 0, None
    for b in batches:
        rows, keys, ids = [], b["key"].to_pylist(), b["conv_id"].to_pylist()
        starts = [i for i in range(len(keys)) if keys[i] != (keys[i - 1] if i else key)]
        for first, last in zip([0, *starts], [*starts, len(keys)], strict=True):
            if first == last:  # nothing more of the sequence that the last batch ended with
                continue
            if keys[first] != key:
                if key is not None:
                    rows.append((key, chars, n, least, ends.hexdigest()))
                key, chars, n, least, ends = keys[first], b["chars"][first].as_py(), 0, ids[first], hashlib.sha256()
            ends.update(("," if n else "").encode() + ",".join(map(str, ids[first:last])).encode())
            n += last - first
        yield _table(rows)
    if key is not None:
        yield _table([(key, chars, n, least, ends.hexdigest())])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"key": pa.binary(), "chars": pa.list_(pa.int32()), "n": pa.int64(), "conv_id": pa.int64(), "ends": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences begin with together; -1 where there is no second one."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN] == b[: middle * TURN] else (low, middle - 1)
    return low


class RangeMinimum:
    """A sparse table: the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 2 ** (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        out, level = np.empty(len(first), dtype="i8"), np.frexp((last - first + 1).astype(float))[1] - 1
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(values[first[at]], values[last[at] - 2**k + 1])
        return out

    def right_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last row up to which no value after ``at`` is below ``least``."""
        end = at.copy()
        for k in reversed(range(len(self.levels))):
            fits = end + 2**k < len(self.levels[0])
            fits[fits] = self.levels[k][end[fits] + 1] >= least[fits]
            end[fits] += 2**k
        return end

    def left_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first row from which no later value up to ``at`` is below ``least``."""
        end = at.copy()
        for k in reversed(range(len(self.levels))):
            fits = end - 2**k >= 0
            fits[fits] = self.levels[k][end[fits] - 2**k + 1] >= least[fits]
            end[fits] -= 2**k
        return end


def _prefix_names(key: bytes, depth: int) -> list[bytes]:
    """A name for each beginning of a sequence, down to ``depth`` turns."""
    digest, names = hashlib.md5(), []
    for d in range(depth + 1):
        digest.update(key[(d - 1) * TURN : d * TURN] if d else b"")
        names.append(digest.copy().digest())
    return names


def slice_nodes(rows: pa.RecordBatch, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """The nodes of sorted distinct sequences that lie between the sequences ``before`` and ``after``.

    A node that reaches beyond the slice has a name in ``node``, and its
    numbers count only what this slice adds to it. ``parent`` names a parent of
    that kind.
    """
    keys = rows["key"].to_pylist()
    n, ids = (rows[c].to_numpy() for c in ("n", "conv_id"))
    size, lengths = len(keys), np.array([len(k) // TURN for k in keys])
    shared = np.array([-1, *map(shared_turns, keys[:-1], keys[1:])])
    above, below = shared_turns(before, keys[0]), shared_turns(keys[-1], after)
    edge = shared.copy()  # turns shared with the sequence before, also where it lies in another slice
    edge[0] = above

    # Text that comes before a depth: the turns of all sequences lie behind one another.
    text = np.concatenate([[0], np.cumsum(rows["chars"].flatten().to_numpy(), dtype="i8")])
    start = np.concatenate([[0], np.cumsum(lengths)[:-1]])

    def text_before(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return text[start[row] + np.maximum(turns, 0)] - text[start[row]]

    every = np.arange(size)
    whole = text_before(every, lengths)
    sums = {
        "n": n,
        "text": n * whole,
        "new": whole - text_before(every, edge),
        "leaves": np.append(edge[1:], below) < lengths,
    }
    sums = {k: np.concatenate([[0], np.cumsum(v, dtype="i8")]) for k, v in sums.items()}

    # A node begins at the first row that has its turns.
    count = lengths - shared
    offset = np.cumsum(count) - count
    first = np.repeat(every, count)
    depth = np.arange(len(first)) - np.repeat(offset - shared - 1, count)
    table = RangeMinimum(shared)
    last = table.right_end(first, depth)

    def total(name: str) -> np.ndarray:
        return sums[name][last + 1] - sums[name][first]

    inner = np.flatnonzero(depth > 0)
    up = table.left_end(first[inner], depth[inner] - 1)
    parent = np.full(len(first), -1)
    parent[inner] = offset[up] + depth[inner] - 1 - shared[up] - 1
    begun = depth[inner] > np.where(first[inner] == 0, above, -1)  # in this slice, not in an earlier one
    children = np.bincount(parent[inner][begun], minlength=len(first))

    known = text_before(first, depth - 1)
    new_above = np.where(edge[first] < depth, known - text_before(first, edge[first]), 0)
    saved = total("text") - known * total("n") - total("new") + new_above

    left, right = _prefix_names(keys[0], above), _prefix_names(keys[-1], below)
    names: list[bytes | None] = [None] * len(first)
    for i in np.flatnonzero((first == 0) & (depth <= above)).tolist():
        names[i] = left[depth[i]]
    for i in np.flatnonzero((last == size - 1) & (depth <= below)).tolist():
        names[i] = right[depth[i]]
    smallest = RangeMinimum(ids).minimum(first, last)
    ends = rows["ends"].to_pylist()
    ended = [ends[i] if here else None for i, here in zip(first.tolist(), (depth == lengths[first]).tolist(), strict=True)]
    columns = {
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=parent < 0), "n_convs": total("n"),
        "n_children": children, "n_leaves": total("leaves"), "saved_tokens": saved, "ends_sha256": pa.array(ended, pa.string()),
        "node": pa.array(names, pa.binary()), "parent": pa.array([names[i] if i >= 0 else None for i in parent.tolist()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; turns of one number come in an
    order that depends on their content alone. Null roles and texts count as
    empty. ``members`` may name further conversations (conv_id), which have no
    turns unless ``turns`` has them. Rows without a conv_id and other columns
    are ignored, and empty tables give no rows.

    Returns conv_id, the smallest member; depth, the number of turns (0 for the
    root); parent_conv_id, the parent's conv_id; n_convs, members; n_children;
    n_leaves, nodes without children at or below the node; saved_tokens, the
    characters that need no second reading at or below it when members share
    them; ends_sha256, a digest of the members that end there, by ascending id.

    One conversation's digests (16 bytes a turn) must fit in a task's memory.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    sequences = store(turn_sequences(turns, members), "conversations")
    ordered = sequences.repartitionByRange("key").sortWithinPartitions("key", "conv_id")
    distinct = ordered.mapInArrow(_merge_equal, _SEQUENCES).checkpoint()
    part = F.spark_partition_id().alias("part")
    found = distinct.groupBy(part).agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    before = {b["part"]: a["last"] for a, b in zip(found, found[1:], strict=False)}
    after = {a["part"]: b["first"] for a, b in zip(found, found[1:], strict=False)}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, previous = None, None
        for b in batches:
            if not b.num_rows:
                continue
            if held is None:
                previous = before.get(b["part"][0].as_py())
            else:
                yield slice_nodes(held, previous, b["key"][0].as_py())
                previous = held["key"][-1].as_py()
            held = b
        if held is not None:
            yield slice_nodes(held, previous, after.get(held["part"][0].as_py()))

    nodes = store(distinct.select("*", part).mapInArrow(work, _NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    smallest = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")]
    wide = nodes.where("node is not null").groupBy("node").agg(*smallest, *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent"))
    wide = store(wide.select(*nodes.columns), "wide_nodes")
    whole = nodes.where("node is null").union(wide)
    parents = wide.select(F.col("node").alias("parent"), F.col("conv_id").alias("__parent"))
    below_wide = whole.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("__parent")).select(*nodes.columns)
    found = whole.where("parent is null").union(below_wide)
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))).drop("node", "parent")
