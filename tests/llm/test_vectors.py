"""Vector search against all inner products."""

from __future__ import annotations

import math
import os

import pytest

from feedloom.llm.vector_search import nearest_embeddings


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_same_as_all_products(spark, tmp_path, name):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.environ["TEST_DATA_DIR"].rstrip("/") + f"/{name}/embeddings.parquet").collect()]
    rows += [(10**6, None), (10**6 + 100, [float("nan")] * 64), (10**6 + 1, [None] * 64), (10**6 + 2, rows[0][1]), (10**6 + 3, rows[0][1])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in good if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:10]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()} == want
