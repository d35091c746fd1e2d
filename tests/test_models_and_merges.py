"""Rating prediction quality recommendations, and merging ratings by month."""

from __future__ import annotations

import collections
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from feedloom.plans import ratings

USABLE = r"TRY_CAST(regexp_extract(rating, '^[ \t\n\v\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\v\f\r]*$', 1) AS DOUBLE)"


def test_prediction_beats_movie_mean(spark, sf001):
    pred = {(r.user_id, r.movie_id): r.predicted for r in ratings.rating_prediction(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW u AS SELECT user_id, movie_id, rated_at, {USABLE} AS r FROM '{sf001}/ratings.parquet'")
    truth = con.sql(
        "SELECT user_id, movie_id, avg(r) FROM u WHERE r IS NOT NULL AND rated_at >= TIMESTAMP '2024-12-01' "
        "GROUP BY ALL"
    ).fetchall()
    movie_mean = dict(con.sql("SELECT movie_id, avg(r) FROM u WHERE r IS NOT NULL AND rated_at < TIMESTAMP '2024-12-01' GROUP BY ALL").fetchall())
    mu = con.sql("SELECT avg(r) FROM u WHERE r IS NOT NULL AND rated_at < TIMESTAMP '2024-12-01'").fetchall()[0][0]
    assert set(pred) == {(u, m) for u, m, _ in truth}
    assert all(0.5 <= p <= 5.0 for p in pred.values())
    rmse = math.sqrt(sum((pred[(u, m)] - t) ** 2 for u, m, t in truth) / len(truth))
    base = math.sqrt(sum((movie_mean.get(m, mu) - t) ** 2 for u, m, t in truth) / len(truth))
    assert rmse <= base


def test_ratings_merged_month_by_month(spark, sf001, scratch):
    rows = ratings.ratings(spark, sf001)
    table = ratings.latest_ratings_table(f"{scratch}/ratings")
    for part in (1, 0, 1):  # odd months, even months, odd months again
        ratings.merge_ratings(rows.where(F.month("rated_at") % 2 == part), table)
    assert_same_rows(table.read(spark), duck(sf001), ratings.LATEST_USER_RATINGS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recommended_movies_are_new_and_better_than_most(spark, folder):
    tables = f"{data_dir()}/{folder}"
    rows = ratings.movie_recommendations(spark, tables).collect()
    con = duck(tables)
    movies = {m for (m,) in con.sql("SELECT movie_id FROM titles").fetchall()}
    seen = collections.defaultdict(set)
    users = set()
    for user, movie, value in con.sql(f"SELECT user_id, movie_id, {USABLE} FROM ratings WHERE rated_at < TIMESTAMP '2024-12-01'").fetchall():
        seen[user].add(movie)
        if value is not None:
            users.add(user)
    by_user = collections.defaultdict(list)
    for r in sorted(rows):
        by_user[r.user_id].append((r["rank"], r.movie_id))
    assert set(by_user) == users
    for user, ranked in by_user.items():
        new = movies - seen[user]
        assert [rank for rank, _ in ranked] == list(range(1, min(10, len(new)) + 1))
        assert len({m for _, m in ranked} & new) == len(ranked)
    truth = dict(con.sql(f"SELECT movie_id, avg({USABLE}) FROM ratings WHERE rated_at >= TIMESTAMP '2024-12-01' GROUP BY ALL HAVING count({USABLE}) > 0").fetchall())
    chosen = [truth[r.movie_id] for r in rows if r.movie_id in truth]
    usual = [t for m, t in truth.items() if m in movies]
    assert sum(chosen) / len(chosen) >= sum(usual) / len(usual) + 0.2
