"""Why a movie is recommended: the most similar movie that the user liked.

A user's liked movies travel as one list to each of the user's few recommendations. So the work grows
with the ratings and not with pairs of movies, and a recommendation with a liked movie is never a row
of its own, to be held and sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinerank.functions.vectors import dot
from cinerank.operators.recommend import RECS_CTE_SQL
from cinerank.operators.scoring import dot_sql, factor_side

LIKED = 4.0


def explain_recommendations(recs: DataFrame, ratings: DataFrame, movies: DataFrame,
                            factors: DataFrame) -> DataFrame:
    """Each recommendation with ``liked_item_id``, the reason for it, and their ``similarity``.

    ``recs`` holds (user_id, position, item_id), ``ratings`` one row per user and movie. Liked movies are
    those in the catalog that the user gave :data:`LIKED` or more; ties go to the lower id. Without a
    liked movie or a vector to compare, both columns are null.
    """
    vectors = (factor_side(factors, "item", "item_id").where(F.exists("item_vec", lambda x: x != 0))
               .withColumn("size", F.sqrt(dot(F.col("item_vec"), F.col("item_vec")))))
    # As rows, equal vectors lie next to each other and shuffle small. So lists are made afterwards.
    liked = (ratings.where(F.col("rating") >= LIKED).join(movies.select("item_id"), "item_id", "left_semi")
             .join(vectors, "item_id").repartition("user_id").groupBy("user_id")
             .agg(F.collect_list(F.struct("item_id", "item_vec", "size")).alias("liked")))

    def likeness(movie: Column) -> Column:
        cosine = F.try_divide(dot(F.col("item_vec"), movie.item_vec), F.col("size") * movie.size)
        # The lower id is the larger after the change of sign.
        return F.struct(cosine.alias("similarity"), (-movie.item_id).alias("id"))

    return (recs.join(vectors, "item_id", "left").join(liked, "user_id", "left")
            .select("user_id", "position", "item_id", F.array_max(F.transform("liked", likeness)).alias("reason"))
            .groupBy("user_id", "position", "item_id").agg(F.max("reason").alias("reason"))
            .select("user_id", "position", "item_id",
                    F.when(F.col("reason.similarity").isNotNull(), -F.col("reason.id")).alias("liked_item_id"),
                    F.col("reason.similarity").alias("similarity")))


# DuckDB SQL: every recommendation joined with all liked movies of its user.
EXPLAIN_RECOMMENDATIONS_SQL = RECS_CTE_SQL + f""",
recs AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
  FROM scored WHERE NOT seen AND score IS NOT NULL
  QUALIFY position <= 10),
vectors AS (
  SELECT id, features AS v, sqrt({dot_sql('features', 'features', 8)}) AS size FROM itf
  WHERE len(features) = 8 AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(features, lambda x: x <> 0)) > 0),
liked AS (
  SELECT r.user_id, r.item_id, v.v, v.size FROM current_ratings r JOIN vectors v ON v.id = r.item_id
  WHERE r.rating >= 4 AND r.item_id IN (SELECT item_id FROM movies))
SELECT r.user_id, CAST(r.position AS INTEGER) AS position, r.item_id, l.item_id AS liked_item_id,
       {dot_sql('v.v', 'l.v', 8)} / (v.size * l.size) AS similarity
FROM recs r LEFT JOIN vectors v ON v.id = r.item_id
     LEFT JOIN liked l ON l.user_id = r.user_id AND v.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.user_id, r.position
                           ORDER BY similarity DESC NULLS LAST, l.item_id) = 1
"""
