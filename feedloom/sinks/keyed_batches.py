"""A stored table that takes rows in numbered batches and shows the latest row of each key.

Each batch is a folder of its own, ``<table>/__batch=<number>``, holding the
latest row that the batch has for each key. Merging a batch writes only that
folder, so its cost follows the batch and not the table, and merging it again
replaces the folder by the same rows. Readers pick the latest row of each key
over all batches by the table's order columns, so batches may come in any
order. ``compact`` folds all batches up to a number into one snapshot, which
readers use from then on instead of those batches. It deletes nothing: folders
of compacted batches can be archived at any time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.merge import latest_by_key
from feedloom.sinks import files as fsx

BATCH = "__batch"
#: Below the table, with a leading underscore, so that Spark's own listing passes over it.
SNAPSHOTS = "_compacted"


class CompactedBatch(ValueError):
    """A batch number that a snapshot already covers. Merge the rows under a later number."""


@dataclass(frozen=True)
class KeyedBatches:
    """A stored table at ``path`` with one current row per ``key``: the greatest by ``order``, nulls lowest.

    ``columns`` maps each column to its SQL type.
    """

    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    order: Sequence[str]

    def _ddl(self) -> str:
        return ", ".join(f"`{name}` {kind}" for name, kind in self.columns.items())

    def _latest(self, rows: DataFrame, *more_keys: str) -> DataFrame:
        payload = [c for c in self.columns if c not in self.key]
        return latest_by_key(rows, [*self.key, *more_keys], [F.col(c) for c in self.order], payload)

    def merge(self, rows: DataFrame, batch: Column) -> None:
        """Store ``rows``, each under its ``batch`` number; batches already stored under these numbers are replaced."""
        numbered = rows.select(*self.columns, batch.cast("long").alias(BATCH))
        upto = self.compacted_upto()
        if upto is not None and numbered.where(F.col(BATCH) <= upto).limit(1).count():
            raise CompactedBatch(f"{self.path} is compacted up to batch {upto}")
        # Rebalancing gives a small batch one file and cuts a large one into several.
        latest = self._latest(numbered, BATCH).hint("rebalance", BATCH)
        latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path)

    def compacted_upto(self) -> int | None:
        """The last batch of the newest complete snapshot."""
        done = [int(folder.rsplit("/", 1)[1]) for folder in fsx.list_tree(f"{self.path}/{SNAPSHOTS}", "_SUCCESS")]
        return max(done, default=None)

    def _stored(self, spark: SparkSession) -> DataFrame:
        batches = spark.read.schema(f"{self._ddl()}, {BATCH} long").parquet(self.path)
        upto = self.compacted_upto()
        if upto is None:
            return batches
        snapshot = spark.read.schema(self._ddl()).parquet(f"{self.path}/{SNAPSHOTS}/{upto}")
        return batches.where(F.col(BATCH) > upto).unionByName(snapshot.withColumn(BATCH, F.lit(upto).cast("long")))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of each key."""
        return self._latest(self._stored(spark)).select(*self.columns)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold all batches up to number ``upto`` into one snapshot. Readers see the same rows before and after."""
        done = self.compacted_upto()
        if done is None or upto > done:
            rows = self._latest(self._stored(spark).where(F.col(BATCH) <= upto)).select(*self.columns)
            rows.write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOTS}/{upto}")
