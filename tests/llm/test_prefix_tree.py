"""The prefix tree against a plain walk over all beginnings."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations: dict[int, tuple]) -> list[tuple]:
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    rows = []
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))
        rows.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed: int, n: int) -> dict[int, tuple]:
    """Made-up conversations of few different turns, so that many share their beginnings."""
    rng = np.random.default_rng(seed)
    turns = [("user", "hi"), ("user", ""), ("", "é😀"), ("assistant", "well")]
    return {int(c): tuple(turns[t] for t in rng.integers(0, 4, rng.integers(0, 7))) for c in rng.permutation(n)}


@pytest.mark.parametrize("slice_rows", [1, 3, 10_000])
def test_tree_of_random_conversations(spark, slice_rows):
    conversations = made_up(slice_rows, 300) | {1000: (("user", "hi"),) * 40, 1001: (("user", "hi"),) * 41}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", slice_rows)
    try:
        members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), members)
        got = sorted(map(tuple, tree.select(*COLUMNS).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain_tree(conversations)


def test_odd_turns(spark):
    schema = "node string, parent int, conv_id int, turn int, role string, text string"
    rows = [("x", 1, 7, 2, "user", "b"), ("x", 1, 7, None, None, None), ("x", 1, 8, 0, "", ""), ("x", 1, 8, 5, "user", "b"), ("y", 2, None, 1, "user", "z")]
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, schema)).select(*COLUMNS)
    turns = (("", ""), ("user", "b"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree({7: turns, 8: turns})
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema)).count() == 0


def test_range_ends():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 5, 77)
    table, at, least = prefix_tree.RangeMinimum(values), np.arange(77), rng.integers(0, 6, 77)
    right, left = table.right_end(at, least), table.left_end(at, least)
    for i, d in zip(at.tolist(), least.tolist(), strict=True):
        assert right[i] == max(r for r in range(i, 77) if all(values[i + 1 : r + 1] >= d))
        assert left[i] == min(s for s in range(i + 1) if all(values[s + 1 : i + 1] >= d))
    assert (table.minimum(left, right) == [values[a : b + 1].min() for a, b in zip(left, right, strict=True)]).all()


def test_equal_sequences_over_batches():
    def batch(*rows):
        keys, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary()), "chars": pa.array([[1]] * len(ids), pa.list_(pa.int32()))})

    batches = [batch((b"a", 1), (b"a", 2)), batch((b"a", 3), (b"b", 1)), batch((b"c", 9))]
    got = [r for b in prefix_tree._merge_equal(iter(batches)) for r in b.to_pylist()]
    assert [(r["key"], r["n"], r["conv_id"]) for r in got] == [(b"a", 3, 1), (b"b", 1, 1), (b"c", 1, 9)]
    assert got[0]["ends"] == hashlib.sha256(b"1,2,3").hexdigest()
