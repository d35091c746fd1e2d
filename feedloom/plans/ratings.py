"""Movie rating reports: counts with titles, means, value counts, activity and prediction.

``rating`` is raw text. A rating is *usable* when, with surrounding white
space removed, it is a decimal number such as ``4``, ``4.0`` or ``3.5``.
Rating counts include every row, usable or not, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import decimal_text
from feedloom.operators.alike import most_alike_sets
from feedloom.operators.ranking import with_position
from feedloom.session import checkpoint_root, read_table, scratch_dir
from feedloom.sinks.keyed_batches import KeyedBatches


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles").select("movie_id", "title")


def usable_rating(col: str = "rating"):
    return decimal_text(col)


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per movie with its title (aggregate first, then look titles up)."""
    counts = ratings(spark, tables_dir).groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    return counts.join(titles(spark, tables_dir), "movie_id", "left")


def position_counts(df: DataFrame) -> DataFrame:
    """Counted movies positioned most rated first (ties: smaller id)."""
    ranked = with_position(df, [F.col("rating_count").desc(), F.col("movie_id").asc()])
    return ranked.select("movie_id", "title", "rating_count", F.col("position").cast("int"))


def movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per movie with title, positioned most rated first (ties: smaller id)."""
    return position_counts(rating_counts(spark, tables_dir))


def movie_rating_counts_from_csv(spark: SparkSession, ratings_csv: str, titles_csv: str) -> DataFrame:
    """Rating rows per movie with titles, from CSV files with a header row.

    Both files are read with their header names and every field as text; the
    movie key is cast to a 64-bit integer before counting and the lookup.
    """
    rated = spark.read.option("header", True).csv(ratings_csv).select(F.col("movie_id").cast("bigint").alias("movie_id"))
    named = spark.read.option("header", True).csv(titles_csv).select(
        F.col("movie_id").cast("bigint").alias("movie_id"), "title"
    )
    counts = rated.groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    return position_counts(counts.join(named, "movie_id", "left"))


def top_movies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most rated movies with titles; a distributed top-k, then ranks 1..k."""
    counts = ratings(spark, tables_dir).groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    # The k rows are checkpointed, so the ratings are scanned and aggregated once for both uses.
    checkpoint_root(spark)
    top = counts.orderBy(F.col("rating_count").desc(), F.col("movie_id").asc()).limit(k).checkpoint(eager=True)
    # Both broadcasts hold at most k rows: the k movie ids pick their titles (movie_id is
    # unique among titles) where the titles lie, then the k counted rows take those titles.
    top_titles = titles(spark, tables_dir).select("movie_id", "title").join(
        F.broadcast(top.select("movie_id")), "movie_id", "left_semi"
    )
    named = top.join(F.broadcast(top_titles), "movie_id", "left")
    w = Window.orderBy(F.col("rating_count").desc(), F.col("movie_id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "title", "rating_count")


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its movie title (NULL for unknown movies)."""
    return ratings(spark, tables_dir).join(titles(spark, tables_dir), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    )


def movie_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings and their mean per movie."""
    value = usable_rating()
    return (
        ratings(spark, tables_dir)
        .select("movie_id", value.alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("ratings"), F.avg("v").alias("mean_rating"))
    )


def rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per parsed star value; unusable ratings form the NULL row."""
    return ratings(spark, tables_dir).groupBy(usable_rating().alias("rating")).agg(
        F.count("*").alias("rating_count")
    )


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: ratings given, distinct movies and first and last rating time."""
    return ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count("*").alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def approx_movie_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog sketches, about 1% relative error).

    A sketch grows with what it has seen, so movies with few ratings carry small ones.
    """
    return ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("double").alias("raters")
    )


LATEST_RATINGS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "string",
    "rated_at": "timestamp_ntz",
}


def latest_ratings_table(path: str) -> KeyedBatches:
    """The stored table of each user's latest rating of each movie; of equal times the greatest text, NULL lowest."""
    return KeyedBatches(path, LATEST_RATINGS, ["user_id", "movie_id"], ["rated_at", "rating"])


def merge_ratings(rows: DataFrame, table: KeyedBatches) -> None:
    """Merge the ratings of one or more whole months, each month as a batch of its own."""
    table.merge(rows, F.coalesce(F.date_format("rated_at", "yyyyMM"), F.lit("0")))


def latest_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest rating of each movie, from a stored table into which each month is merged."""
    table = latest_ratings_table(scratch_dir(spark, "latest_ratings"))
    merge_ratings(ratings(spark, tables_dir), table)
    return table.read(spark)


# ---------------------------------------------------------------- prediction

SPLIT_AT = "2024-12-01 00:00:00"


def fit_biases(train: DataFrame, reg_movie: float = 5.0, reg_user: float = 10.0, rounds: int = 3):
    """Fit a regularised baseline ``mean + movie bias + user bias`` by alternating updates.

    Each round is two grouped aggregates and two joins on the training rows;
    nothing is collected except the single global mean.
    """
    checkpoint_root(train.sparkSession)
    mu = train.agg(F.avg("r")).first()[0]
    user_b = train.select("user_id").distinct().withColumn("bu", F.lit(0.0))
    movie_b = None
    for _ in range(rounds):
        # Spark broadcasts the biases where they are small and splits popular movies where they are not.
        with_u = train.join(user_b, "user_id", "left")
        movie_b = with_u.groupBy("movie_id").agg(
            (F.sum(F.col("r") - F.lit(mu) - F.coalesce("bu", F.lit(0.0))) / (F.count("*") + F.lit(reg_movie))).alias("bm")
        )
        movie_b = movie_b.checkpoint(eager=True)
        with_m = train.join(movie_b, "movie_id", "left")
        user_b = with_m.groupBy("user_id").agg(
            (F.sum(F.col("r") - F.lit(mu) - F.coalesce("bm", F.lit(0.0))) / (F.count("*") + F.lit(reg_user))).alias("bu")
        )
        user_b = user_b.checkpoint(eager=True)
    return mu, movie_b, user_b


def predict(pairs: DataFrame, mu: float, movie_b: DataFrame, user_b: DataFrame) -> DataFrame:
    """Clip ``mean + movie bias + user bias`` to the 0.5-5.0 star range."""
    raw = F.lit(mu) + F.coalesce("bm", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0))
    return (
        pairs.join(movie_b, "movie_id", "left").join(user_b, "user_id", "left")
        .select("user_id", "movie_id", F.least(F.lit(5.0), F.greatest(F.lit(0.5), raw)).alias("predicted"))
    )


def rating_split(spark: SparkSession, tables_dir: str):
    """Usable ratings before the split instant (training) and test pairs with their truth."""
    df = ratings(spark, tables_dir).select("user_id", "movie_id", "rated_at", usable_rating().alias("r"))
    df = df.where(F.col("r").isNotNull())
    cut = F.lit(SPLIT_AT).cast("timestamp_ntz")
    train = df.where(F.col("rated_at").cast("timestamp_ntz") < cut)
    test = (
        df.where(F.col("rated_at").cast("timestamp_ntz") >= cut)
        .groupBy("user_id", "movie_id")
        .agg(F.avg("r").alias("truth"))
    )
    return train, test


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings for every later (user, movie) pair from earlier ratings only."""
    train, test = rating_split(spark, tables_dir)
    mu, movie_b, user_b = fit_biases(train)
    return predict(test.select("user_id", "movie_id"), mu, movie_b, user_b)


# ---------------------------------------------------------------- recommendation


def recommend(rated: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best movies of ``movies`` that each user has not rated: user_id, rank from 1, movie_id.

    Movies are placed once, by how far their ratings lie above what their
    raters usually give. A user who rated n movies finds k new ones among the
    first n + k places, so users and movies are never paired beyond that.
    Users need one usable rating; with fewer than ``k`` movies left, all are
    returned.
    """
    values = rated.select("user_id", "movie_id", usable_rating().alias("r"))
    _, movie_b, _ = fit_biases(values.where("r is not null"))
    scored = movies.select("movie_id").distinct().join(movie_b, "movie_id", "left")
    placed = with_position(scored, [F.coalesce("bm", F.lit(0.0)).desc(), F.col("movie_id").asc()], "place").select("movie_id", "place")
    users = values.join(placed, "movie_id", "left").groupBy("user_id").agg(F.count("r").alias("usable"), F.collect_set("place").alias("seen"))
    first = F.sequence(F.lit(1).cast("long"), F.size("seen") + F.lit(k).cast("long"))
    fresh = F.slice(F.array_except(first, "seen"), 1, k)
    chosen = users.where("usable > 0").select("user_id", F.posexplode(fresh).alias("rank", "place"))
    return chosen.join(placed, "place").select("user_id", (F.col("rank") + 1).alias("rank"), "movie_id")


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated movies for every user, learned from the ratings before the split instant."""
    past = ratings(spark, tables_dir).where(F.col("rated_at") < F.lit(SPLIT_AT).cast("timestamp_ntz"))
    return recommend(past, titles(spark, tables_dir))


def most_alike(rated: DataFrame, k: int = 10) -> DataFrame:
    """For each movie, the ``k`` others that most nearly the same users have rated.

    Similarity is the users who rated both over those who rated at least one;
    ties go to the smaller id.
    """
    found = most_alike_sets(rated.select(F.col("movie_id").alias("id"), F.col("user_id").alias("member")), k)
    return found.select(F.col("id").alias("movie_id"), "similar_id", F.col("common").alias("common_users"), "similarity", "rank")


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies most like each rated one by who rated them, with titles."""
    named = titles(spark, tables_dir).select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    alike = most_alike(ratings(spark, tables_dir)).join(named, "similar_id", "left")
    return alike.select("movie_id", "rank", "similar_id", "similar_title", "common_users", "similarity")


# Reference SQL (DuckDB dialect) stating what each report returns. A usable rating is
# decimal-number text surrounded by nothing but white space.

MOVIE_RATING_COUNTS_SQL = r"""
WITH c AS (SELECT movie_id, count(*) AS rating_count FROM ratings GROUP BY movie_id)
SELECT c.movie_id, t.title, c.rating_count,
       CAST(row_number() OVER (ORDER BY c.rating_count DESC, c.movie_id) AS INTEGER) AS position
FROM c LEFT JOIN titles t ON c.movie_id = t.movie_id
"""

TOP_MOVIES_SQL = r"""
WITH c AS (SELECT movie_id, count(*) AS rating_count FROM ratings GROUP BY movie_id),
r AS (SELECT c.movie_id, t.title, c.rating_count,
             CAST(row_number() OVER (ORDER BY c.rating_count DESC, c.movie_id) AS INTEGER) AS rank
      FROM c LEFT JOIN titles t ON c.movie_id = t.movie_id)
SELECT rank, movie_id, title, rating_count FROM r WHERE rank <= 20
"""

RATINGS_WITH_TITLES_SQL = r"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, t.title
FROM ratings r LEFT JOIN titles t ON r.movie_id = t.movie_id
"""

MOVIE_MEAN_RATING_SQL = r"""
WITH v AS (
  SELECT movie_id,
         TRY_CAST(regexp_extract(rating, '^[ \t\n\v\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\v\f\r]*$', 1)
                  AS DOUBLE) AS value
  FROM ratings)
SELECT movie_id, count(value) AS ratings, avg(value) AS mean_rating
FROM v WHERE value IS NOT NULL GROUP BY movie_id
"""

RATING_VALUE_COUNTS_SQL = r"""
WITH v AS (
  SELECT TRY_CAST(regexp_extract(rating, '^[ \t\n\v\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\v\f\r]*$', 1)
                  AS DOUBLE) AS rating
  FROM ratings)
SELECT rating, count(*) AS rating_count FROM v GROUP BY rating
"""

USER_RATING_ACTIVITY_SQL = r"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""

LATEST_USER_RATINGS_SQL = r"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings)
WHERE rn = 1
"""

SIMILAR_MOVIES_SQL = r"""
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings),
n AS (SELECT movie_id, count(*) AS n FROM s GROUP BY movie_id),
c AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users
  FROM s AS a JOIN s AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
r AS (
  SELECT c.*, common_users / (x.n + y.n - common_users) AS similarity
  FROM c JOIN n AS x ON c.movie_id = x.movie_id JOIN n AS y ON c.similar_id = y.movie_id)
SELECT r.movie_id, row_number() OVER (PARTITION BY r.movie_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, title AS similar_title, common_users, similarity
FROM r LEFT JOIN titles AS t ON r.similar_id = t.movie_id
QUALIFY rank <= 10
"""
