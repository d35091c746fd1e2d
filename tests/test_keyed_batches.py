"""The stored table of numbered batches, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.sinks.keyed_batches import CompactedBatch, KeyedBatches

COLUMNS = {"k": "string", "at": "int", "v": "string"}


@pytest.fixture()
def table(scratch):
    return KeyedBatches(f"{scratch}/table", COLUMNS, ["k"], ["at"])


def _merge(spark, table, rows, batch):
    table.merge(spark.createDataFrame(rows, "k string, at int, v string"), F.lit(batch))


def _rows(spark, table):
    return sorted(map(tuple, table.read(spark).collect()), key=str)


def test_latest_row_wins_whatever_the_batch_order(spark, table):
    _merge(spark, table, [("a", 5, "new"), ("b", 1, "b"), (None, None, "x")], 2)
    _merge(spark, table, [("a", 3, "old"), ("c", 1, None), ("c", 1, None), (None, 1, "y")], 1)
    expected = [("a", 5, "new"), ("b", 1, "b"), ("c", 1, None), (None, 1, "y")]
    assert _rows(spark, table) == sorted(expected, key=str)
    _merge(spark, table, [("a", 3, "old"), ("c", 1, None), (None, 1, "y")], 1)  # again: nothing changes
    assert _rows(spark, table) == sorted(expected, key=str)


def test_compaction_changes_no_row_and_guards_its_batches(spark, table):
    for batch in range(4):
        _merge(spark, table, [("a", batch, str(batch)), (f"k{batch}", 0, None)], batch)
    before = _rows(spark, table)
    table.compact(spark, 1)
    assert _rows(spark, table) == before and table.compacted_upto() == 1
    table.compact(spark, 2)
    table.compact(spark, 0)
    assert _rows(spark, table) == before and table.compacted_upto() == 2
    with pytest.raises(CompactedBatch):
        _merge(spark, table, [("z", 1, "late")], 2)
    _merge(spark, table, [("a", 1, "late"), ("z", 1, "late")], 7)
    assert _rows(spark, table) == sorted([*before, ("z", 1, "late")], key=str)


def test_empty_table(spark, table):
    _merge(spark, table, [], 1)
    assert _rows(spark, table) == []
