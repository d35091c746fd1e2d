"""Episode listings, season counts and word frequencies over episode summaries.

Tokens are the pieces between runs of ASCII white space, lower-cased; empty
pieces are dropped and punctuation stays attached to its word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import register_words, tokens
from feedloom.operators.ranking import with_position
from feedloom.session import read_table

# Default stop words and stand-alone punctuation tokens left out of keyword counts.
STOP_WORDS = ["a", "an", "to", "and", "the", "of", "in", "for", "by", "at"]
PUNCTUATION = ["-", ",", ";", ":", ".", "?", "!"]


def episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "episodes")


def episode_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All episodes positioned by show, season, number (NULLs first), then id."""
    df = episodes(spark, tables_dir).select("episode_id", "show", "season", "number", "title")
    order = [
        F.col("show").asc_nulls_first(),
        F.col("season").asc_nulls_first(),
        F.col("number").asc_nulls_first(),
        F.col("episode_id").asc(),
    ]
    return with_position(df, order)


def season_episode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered episodes and all rows per (show, season); NULL season is its own group."""
    return episodes(spark, tables_dir).groupBy("show", "season").agg(
        F.count("number").alias("episodes"), F.count("*").alias("rows")
    )


def summary_words(df: DataFrame) -> DataFrame:
    """One row per token of each summary (column ``word``)."""
    return df.select(F.explode(tokens("summary")).alias("word"))


def summary_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every lower-cased token, stop words and punctuation included."""
    return summary_words(episodes(spark, tables_dir)).groupBy("word").agg(F.count("*").alias("occurrences"))


def keyword_counts(df: DataFrame, stop_words=STOP_WORDS, punctuation=PUNCTUATION) -> DataFrame:
    """Token counts without the stop words and punctuation tokens (whole-token matches)."""
    drop = list(stop_words) + list(punctuation)
    return (
        summary_words(df)
        .where(~F.col("word").isin(drop))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def episode_keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword frequencies, positioned most frequent first, then by word."""
    counts = keyword_counts(episodes(spark, tables_dir))
    ranked = with_position(counts, [F.col("occurrences").desc(), F.col("word").asc()])
    return ranked.select("word", "occurrences", F.col("position").cast("int"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per show (HyperLogLog++, about 1% relative error)."""
    df = episodes(spark, tables_dir).select("show", F.explode(tokens("summary")).alias("word"))
    return df.groupBy("show").agg(F.approx_count_distinct("word", rsd=0.01).cast("double").alias("distinct_words"))


SIGNATURE_WORDS_QUERY = """
WITH cut AS (SELECT show, tokens(summary) AS pieces FROM {episodes}),
     pieces AS (SELECT show, explode(pieces) AS word FROM cut),
     counts AS (SELECT show, word, count(*) AS a FROM pieces WHERE NOT array_contains(:dropped, word) GROUP BY show, word),
     shows AS (SELECT show, sum(a) AS n FROM counts GROUP BY show),
     words AS (SELECT word, sum(a) AS w FROM counts GROUP BY word),
     scored AS (
       SELECT show, word, a, round(a * ln((double(a) * (SELECT sum(n) FROM shows)) / (double(n) * w)), 6) + 0D AS score
       FROM counts JOIN words USING (word) JOIN shows USING (show)),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY show ORDER BY score DESC, word) AS rank FROM scored)
SELECT show, rank, word, a AS occurrences, score FROM ranked WHERE rank <= :k
"""


def signature_words(df: DataFrame, k: int = 10, stop_words=STOP_WORDS, punctuation=PUNCTUATION) -> DataFrame:
    """The ``k`` words that most set each show's summaries apart from those of all shows.

    A word scores its occurrences in the show times the logarithm of how much
    more frequent it is there than overall. Words are counted per show first,
    and all other sums come from these counts.
    """
    spark = df.sparkSession
    register_words(spark)
    dropped = F.array(*map(F.lit, [*stop_words, *punctuation]))
    return spark.sql(SIGNATURE_WORDS_QUERY, args={"dropped": dropped, "k": k}, episodes=df)


def show_signature_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most typical of each show."""
    return signature_words(episodes(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what each report returns. Tokens are the
# pieces between runs of ASCII white space, lower-cased, empty pieces dropped.

EPISODE_LISTING_SQL = r"""
SELECT episode_id, "show", season, number, title,
       row_number() OVER (ORDER BY "show", season ASC NULLS FIRST, number ASC NULLS FIRST, episode_id) AS position
FROM episodes
"""

SEASON_EPISODE_COUNTS_SQL = r"""
SELECT "show", season, count(number) AS episodes, count(*) AS rows FROM episodes GROUP BY "show", season
"""

SUMMARY_WORD_COUNTS_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(summary), '[ \t\n\v\f\r]+')) AS word FROM episodes)
SELECT word, count(*) AS occurrences FROM t WHERE word <> '' GROUP BY word
"""

EPISODE_KEYWORD_FREQUENCY_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(summary), '[ \t\n\v\f\r]+')) AS word FROM episodes),
c AS (
  SELECT word, count(*) AS occurrences FROM t
  WHERE word <> ''
    AND word NOT IN ('a', 'an', 'to', 'and', 'the', 'of', 'in', 'for', 'by', 'at',
                     '-', ',', ';', ':', '.', '?', '!')
  GROUP BY word)
SELECT word, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS position FROM c
"""

SHOW_SIGNATURE_WORDS_SQL = r"""
WITH t AS (SELECT "show", unnest(regexp_split_to_array(lower(summary), '[ \t\n\v\f\r]+')) AS word FROM episodes),
k AS (
  SELECT * FROM t
  WHERE word NOT IN ('', 'a', 'an', 'to', 'and', 'the', 'of', 'in', 'for', 'by', 'at', '-', ',', ';', ':', '.', '?', '!')),
c AS (SELECT "show", word, count(*) AS a FROM k GROUP BY "show", word),
s AS (
  SELECT "show", word, a,
         round(a * ln((a::DOUBLE * sum(a) OVER ()) / (sum(a) OVER (PARTITION BY "show") * sum(a) OVER (PARTITION BY word))), 6) AS score
  FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY "show" ORDER BY score DESC, word) AS rank FROM s)
SELECT "show", rank, word, a AS occurrences, score FROM r WHERE rank <= 10
"""
