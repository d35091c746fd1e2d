"""Record binding and the strict text-to-ORC load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

LINES = "line_id bigint, file_name string, line_no int, line string"
HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def test_sql_word_functions_agree_with_tokens(spark):
    from feedloom.functions.text import register_words, tokens

    register_words(spark)
    texts = spark.createDataFrame([(1, "The  cat\tsat"), (2, None), (3, ""), (4, " a b A "), (5, "The  cat\tsat")], "id int, text string")
    expected = sorted(tuple(r) for r in texts.select("id", F.explode(tokens("text"))).collect())
    as_table = spark.sql("SELECT id, word FROM {t}, LATERAL words(text)", t=texts)
    as_array = spark.sql("SELECT id, explode(w) FROM (SELECT id, tokens(text) AS w FROM {t})", t=texts)
    assert len(expected) == 8
    assert sorted(map(tuple, as_table.collect())) == sorted(map(tuple, as_array.collect())) == expected
