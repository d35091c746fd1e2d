"""Exact search for the vectors with the highest inner product, pruned by segment statistics.

A vector is cut into segments, and each segment is described by its mean and
its deviation. From these alone follows a lower bound on the distance of two
vectors, and with their lengths an upper bound on their inner product. Few
long segments give a rough bound at little cost, more and shorter ones a
closer bound. A query's best scores so far rule out most vectors from coarse
to fine; only the rest are multiplied in full. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table, scratch_dir

#: Segments of each resolution, from coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Vectors per block of candidates, and queries per block.
CANDIDATES, QUERIES = 8_192, 1_024
RESULT = "query_id long, vec_id long, score long"


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that their products bound the inner product."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    deviations = [p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack([*means, *deviations], axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Each query's ``k`` highest inner products within a block, never with the row of its own id; ties to smaller ids.

    With a_i, b_i the means and s_i, t_i the deviations of segments of length m,
    <x, y> is at most the sum of m * (a_i * b_i + s_i * t_i).
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in RESOLUTIONS]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * (np.linalg.norm(vectors, axis=1).max() if len(vectors) else 0) + 1e-6
    rough = levels[1][0] @ levels[1][1].T
    found = []
    for i, query_id in enumerate(query_ids):
        own = ids != query_id
        # A first guess at the best vectors sets the score to beat.
        ahead = np.argpartition(-rough[i], min(4 * k, len(ids) - 1))[: 4 * k + 1]
        ahead = ahead[own[ahead]]
        scores = vectors[ahead] @ queries[i]
        least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf
        left = np.flatnonzero(own)
        for q, v in levels:
            left = left[v[left] @ q[i] + slack[i] >= least]
        scores = vectors[left] @ queries[i]
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(int(query_id), int(ids[left[j]]), int(scores[j])) for j in best]
    return found


def whole_numbers(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for a null vector or one with a component that is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(good & (F.size(vector) > 0), whole)


def _pack(size: int, label: str):
    """Rows (id, vector) to blocks of up to ``size`` rows, each one row of bytes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, size):
                part = b.slice(lo, size)
                ids = part["id"].to_numpy().astype("<i8").tobytes()
                yield pa.RecordBatch.from_pydict({f"{label}_ids": [ids], label: [part["vector"].flatten().to_numpy().astype("<f8").tobytes()]})

    return work


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query row with all other rows.

    Components count as floor(1024 * x). Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller id; fewer rows where there are fewer
    candidates. Null vectors, vectors with components that are null or not
    finite, vectors of another dimension than most, and rows without an id take
    no part. A row that repeats an id counts once for each distinct vector.
    Scores are exact up to 2**53.
    """
    spark, folder = vectors.sparkSession, scratch_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), whole_numbers(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows.where("id is not null and vector is not null").distinct().write.parquet(folder)
    rows = spark.read.parquet(folder)
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.count_if("query").alias("q")).orderBy(F.desc("n"), "d").first()
    if sizes is None or not sizes["q"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dim = sizes["d"]
    rows = rows.where(F.size("vector") == dim)

    blocks = f"{folder}-blocks"
    asked = rows.where("query").repartition(-(-sizes["q"] // QUERIES)).select("id", "vector")
    asked.mapInArrow(_pack(QUERIES, "query"), "query_ids binary, query binary").write.parquet(f"{blocks}-queries")
    spread = max(spark.sparkContext.defaultParallelism, -(-sizes["n"] // CANDIDATES))
    rows.repartition(spread).select("id", "vector").mapInArrow(_pack(CANDIDATES, "row"), "row_ids binary, row binary").write.parquet(f"{blocks}-rows")
    queries, candidates = spark.read.parquet(f"{blocks}-queries"), spark.read.parquet(f"{blocks}-rows")

    # Every block of queries meets every block of rows: each row block goes to a cell per query block.
    n = queries.count()
    queries = queries.withColumn("cell", F.expr("row_number() over (order by query_ids)") - 1)  # one row per QUERIES queries
    pairs = candidates.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(queries, "cell")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for values in zip(*(b[c] for c in ("query_ids", "query", "row_ids", "row")), strict=True):
                query_ids, query, row_ids, row = (np.frombuffer(v.as_py(), t) for v, t in zip(values, ("<i8", "<f8") * 2, strict=True))
                found = search_block(query_ids, query.reshape(-1, dim), row_ids, row.reshape(-1, dim), k)
                table = pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")
                yield pa.RecordBatch.from_pandas(table, preserve_index=False)

    found = pairs.repartition(spread * n).mapInArrow(search, RESULT)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth of the ``embeddings`` among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
