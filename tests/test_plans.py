"""Physical plans: no shuffle where none is needed, no Python on the executors, pushed filters, measured broadcasts."""

from __future__ import annotations

import os

from feedloom.plans import episodes, feeds, flights, ratings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_does_not_shuffle_and_reads_two_columns(spark, sf001):
    text = plan(feeds.flatten_nested_docs(spark, sf001))
    assert "Exchange" not in text
    assert "Generate explode" in text
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,policy)" in text
    assert "ReadSchema: struct<feed:string,body:string>" in text


def test_text_rules_stay_in_the_jvm(spark, sf001):
    for df in (
        flights.flight_delay_report(spark, sf001),
        flights.weekday_delay_status_sql(spark, sf001),
        episodes.summary_word_counts(spark, sf001),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_delay_report_is_one_shuffle(spark, sf001):
    text = plan(flights.flight_delay_report(spark, sf001))
    assert text.count("Exchange") == 1 and "Expand" in text


def test_dimension_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(ratings.ratings_with_titles(spark, sf001))
    top = plan(ratings.top_movies(spark, sf001))
    joins = [line for line in top.splitlines() if "BroadcastHashJoin" in line]
    # The top-k ids filter the titles, then the k rows take their titles: both build sides hold k rows.
    assert any("LeftSemi, BuildRight" in j for j in joins) and any("LeftOuter, BuildRight" in j for j in joins)
    assert not any("BuildLeft" in j for j in joins)


def test_daily_volume_shuffles_digests_not_bodies(spark, sf001):
    text = plan(feeds.feed_daily_volume(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and any("body_digest" in line for line in exchanges)
    assert not any("body#" in line for line in exchanges)
