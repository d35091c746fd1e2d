"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import collections

import duckdb
import pytest

from feedloom.plans import episodes, flights, ratings

INT_TEXT = r"TRY_CAST(regexp_extract(arr_delay, '^[ \t\n\v\f\r]*(-?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from compare import data_dir

    return f"{data_dir()}/{request.param}"


def test_delay_quantiles_within_rank_error(spark, tables):
    values = collections.defaultdict(list)
    for carrier, v in duckdb.sql(f"SELECT carrier, {INT_TEXT} FROM '{tables}/flights.parquet'").fetchall():
        if v is not None:
            values[carrier].append(v)
    got = {r.carrier: (r.p50, r.p90) for r in flights.approx_delay_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for carrier, vs in values.items():
        n = len(vs)
        for q, p in zip((0.5, 0.9), got[carrier]):
            at_or_below = sum(v <= p for v in vs)
            equal = sum(v == p for v in vs)
            assert p in vs
            assert (q - 0.01) * n <= at_or_below <= (q + 0.01) * n + equal


def test_distinct_raters_within_five_percent(spark, tables):
    exact = dict(
        duckdb.sql(f"SELECT movie_id, count(DISTINCT user_id) FROM '{tables}/ratings.parquet' GROUP BY ALL").fetchall()
    )
    got = {r.movie_id: r.raters for r in ratings.approx_movie_raters(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_distinct_words_within_five_percent(spark, tables):
    rows = duckdb.sql(
        f"""SELECT "show", count(DISTINCT word) FROM (
              SELECT "show", unnest(regexp_split_to_array(lower(summary), '[ \\t\\n\\v\\f\\r]+')) AS word
              FROM '{tables}/episodes.parquet') WHERE word <> '' GROUP BY ALL"""
    ).fetchall()
    exact = dict(rows)
    got = {r.show: r.distinct_words for r in episodes.approx_distinct_words(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())
