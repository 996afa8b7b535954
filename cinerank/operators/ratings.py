"""Current ratings and the data-quality views of the rating history.

The exported history holds repeats, corrections appended later, null and out-of-range
scores. Every job works on the *current ratings*: valid rows only, and per
(user_id, item_id) the row with the latest ``rated_at`` (a null time counts as the
earliest), ties going to the higher score.

The pick is one grouped ``max`` over a struct key, so Spark aggregates partially on the
map side before the shuffle on the pair: a pair (or an item such as a blockbuster, or a
heavy user) that holds a large share of the rows collapses before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.parse import is_valid_rating, rating_reject_reason

PAIR = ["user_id", "item_id"]


def recency_key(ts: str = "rated_at", rating: str = "rating") -> F.Column:
    """Orderable key of a stored rating: times first (null earliest), then the score."""
    return F.struct(F.col(ts).isNotNull().alias("has_time"),
                    F.col(ts).alias("time"), F.col(rating).alias("score"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating(F.col("rating")))


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """History rows that fail validation, with the reason (null, nan, out_of_range)."""
    return (ratings.withColumn("reject_reason", rating_reject_reason(F.col("rating")))
                   .where(F.col("reject_reason").isNotNull()))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest valid rating."""
    return (valid_ratings(ratings)
            .groupBy(*PAIR)
            .agg(F.max(recency_key()).alias("k"))
            .select(*PAIR, F.col("k.score").alias("rating"), F.col("k.time").alias("rated_at")))


def item_stats(current: DataFrame) -> DataFrame:
    """Count and plain mean of the current ratings of each item."""
    return current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def user_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def approx_item_stats(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and an approximate median per item.

    ``percentile_approx`` keeps a mergeable quantile sketch per item, aggregated partially
    on the map side, and returns one of the item's own values whose rank is within
    ``n / accuracy`` of the median rank.
    """
    return current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs that the raw history rates more than once (every row, valid or not)."""
    # Spark normalises NaN before distinct counting, so all NaN scores are one value.
    return (ratings.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_scores"),
                 F.max("rated_at").alias("last_rated_at"))
            .where(F.col("n_rows") >= 2))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Item ids that ratings use but the catalog lacks, with rows and distinct users."""
    orphans = ratings.join(movies.select("item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


# DuckDB SQL over the raw tables, shared by the statements below: current ratings.
CURRENT_RATINGS_SQL = """
WITH current_ratings AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT user_id, item_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
  WHERE rn = 1)
"""

RATINGS_INGEST_SQL = CURRENT_RATINGS_SQL + "SELECT * FROM current_ratings"

ITEM_STATS_SQL = CURRENT_RATINGS_SQL + """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM current_ratings GROUP BY item_id
"""

USER_STATS_SQL = CURRENT_RATINGS_SQL + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM current_ratings GROUP BY user_id
"""

DUPLICATE_RATING_PAIRS_SQL = """
SELECT user_id, item_id, count(*) AS n_rows,
       count(DISTINCT rating) AS n_scores, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id, item_id HAVING count(*) >= 2
"""

ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies)
GROUP BY item_id
"""
