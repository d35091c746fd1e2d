"""The most similar sets against plain Python, ties, repeats and nulls included."""

import random

from pyspark.sql import functions as F

from feedloom.operators.alike import most_alike_sets
from feedloom.plans.ratings import most_alike


def test_most_alike_sets(spark):
    rng = random.Random(5)
    rows = [(i, min(rng.randrange(60), rng.randrange(60))) for i in range(150) for _ in range(rng.randrange(1, 25))]
    sets = {i: {m for j, m in rows if j == i} for i in range(150)}
    lonely, nulls = [(900, 7001), (900, 7001)], [(None, 3), (5, None)]
    got = most_alike_sets(spark.createDataFrame(rows + lonely + nulls, "id long, member long"), 4).collect()
    size = {i: len(s) + (i == 5) for i, s in sets.items()}
    expected = set()
    for i, s in sets.items():
        near = [(-len(s & t) / (size[i] + size[j] - len(s & t)), j, len(s & t)) for j, t in sets.items() if j != i and s & t]
        expected |= {(i, rank, j, common, -minus) for rank, (minus, j, common) in enumerate(sorted(near)[:4], 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_pairs_of_movies_are_not_shuffled(spark):
    """Users who rated everything pair all movies; the plan must not carry these pairs between tasks."""
    rated = spark.range(3000).select((F.col("id") % 3).alias("user_id"), (F.col("id") / 3).cast("long").alias("movie_id"))
    found = most_alike(rated, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert {(r.rank, r.common_users, r.similarity) for r in found.collect()} == {(1, 3, 1.0), (2, 3, 1.0)}
    assert found.count() == 2000
