"""Catalog jobs: eligibility, top-rated lists, catalog validation and duplicate titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.parse import strip_blanks
from cinerank.functions.vectors import is_well_formed
from cinerank.operators.ratings import CURRENT_RATINGS_SQL

# Defaults of the service: list length and the least number of ratings to be listed.
TOP_K = 10
MIN_RATINGS = 20
NO_GENRES = "(no genres listed)"


def eligible_items(stats: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Catalog items with at least ``min_ratings`` current ratings, with their title.

    The threshold is applied to the statistics before the join, so only eligible ids are
    shuffled or broadcast against the catalog.
    """
    return (stats.where(F.col("n_ratings") >= min_ratings)
            .join(movies.select("item_id", "title"), "item_id")
            .select("item_id", "title", "n_ratings", "avg_rating"))


def rank_top_k(df: DataFrame, k: int, score: str, partition: list[str] | None = None) -> DataFrame:
    """Number rows by ``score`` descending then ``item_id`` ascending; keep the first k."""
    order = [F.col(score).desc(), F.col("item_id").asc()]
    if not partition:
        # A global top-k: Spark plans TakeOrderedAndProject (a bounded heap per task),
        # and the position is numbered over the k survivors only.
        top = df.orderBy(*order).limit(k)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*partition).orderBy(*order)
    # The rank filter lets Spark insert a per-partition group limit before the shuffle.
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def top_rated(stats: DataFrame, movies: DataFrame, k: int = TOP_K,
              min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The k eligible items with the highest mean rating (ties to the lower id)."""
    return best_rated(eligible_items(stats, movies, min_ratings), k)


def best_rated(eligible: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top-rated list of items that are known to be eligible."""
    ranked = rank_top_k(eligible, k, "avg_rating")
    return ranked.select(F.col("position").cast("int"), "item_id", "title",
                         "avg_rating", "n_ratings")


def genre_list(genres: F.Column) -> F.Column:
    """Genres split on '|' in order; empty for the no-genre marker, null for null."""
    return F.when(genres == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.split(genres, r"\|"))


def top_rated_by_genre(stats: DataFrame, movies: DataFrame, k: int = TOP_K,
                       min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Per genre, the k eligible items of that genre with the highest mean rating."""
    genres = (movies.select("item_id", F.explode(F.array_distinct(genre_list(F.col("genres"))))
                            .alias("genre")))
    eligible = eligible_items(stats, movies, min_ratings).join(genres, "item_id")
    ranked = rank_top_k(eligible, k, "avg_rating", ["genre"])
    return ranked.select("genre", F.col("position").cast("int"), "item_id", "title",
                         "avg_rating", "n_ratings")


def user_top_genres(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, the genres of the movies with the user's highest rating, and how many each.

    Only movies of the catalog that have a genre count; a movie counts under each of its own.
    """
    genres = movies.select("item_id", F.array_distinct(genre_list(F.col("genres"))).alias("genres"))
    counting = current.join(genres.where(F.size("genres") > 0), "item_id")
    # One row per user, rating and genre, so a busy user's rows are combined before the shuffle.
    counts = (counting.select("user_id", "rating", F.explode("genres").alias("genre"))
              .groupBy("user_id", "rating", "genre").agg(F.count("*").alias("n_favourites")))
    top = F.max("rating").over(Window.partitionBy("user_id"))
    return (counts.withColumn("top_rating", top).where("rating = top_rating")
            .select("user_id", "genre", "n_favourites", "top_rating"))


def catalog_ingest(movies: DataFrame) -> DataFrame:
    """Every catalog row with its genre list and a reject reason for unusable titles."""
    return movies.select(
        "item_id", "title", "genres",
        genre_list(F.col("genres")).alias("genre_list"),
        F.when(F.col("title").isNull() | (strip_blanks(F.col("title")) == ""),
               F.lit("no_title")).alias("reject_reason"))


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles (trimmed, lower-cased) that the catalog lists under two or more ids."""
    keyed = (movies.select(F.lower(strip_blanks(F.col("title"))).alias("title_key"), "item_id")
             .where(F.col("title_key").isNotNull() & (F.col("title_key") != "")))
    ids = keyed.groupBy("title_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (ids.select("title_key", F.size("item_ids").cast("long").alias("n_items"), "item_ids")
            .where(F.col("n_items") >= 2))


ITEM_STATS_CTE_SQL = CURRENT_RATINGS_SQL + """,
item_stats AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
               FROM current_ratings GROUP BY item_id),
eligible AS (SELECT s.item_id, m.title, s.n_ratings, s.avg_rating
             FROM item_stats s JOIN movies m USING (item_id) WHERE s.n_ratings >= 20)
"""

ELIGIBLE_ITEMS_SQL = ITEM_STATS_CTE_SQL + "SELECT * FROM eligible"

TOP_RATED_SQL = ITEM_STATS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, item_id) AS INTEGER) AS position,
       item_id, title, avg_rating, n_ratings
FROM eligible ORDER BY avg_rating DESC, item_id LIMIT 10
"""

TOP_RATED_BY_GENRE_SQL = ITEM_STATS_CTE_SQL + """,
genres AS (
  SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre
  FROM movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)'),
ranked AS (
  SELECT g.genre, e.item_id, e.title, e.avg_rating, e.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY e.avg_rating DESC, e.item_id) AS position
  FROM eligible e JOIN genres g USING (item_id))
SELECT genre, CAST(position AS INTEGER) AS position, item_id, title, avg_rating, n_ratings
FROM ranked WHERE position <= 10
"""

DUPLICATE_TITLES_SQL = """
SELECT lower(trim(title)) AS title_key, count(DISTINCT item_id) AS n_items,
       list_sort(list(DISTINCT item_id)) AS item_ids
FROM movies WHERE title IS NOT NULL AND trim(title) <> ''
GROUP BY 1 HAVING count(DISTINCT item_id) >= 2
"""


def factor_validation(factors: DataFrame, movies: DataFrame, accounts: DataFrame,
                      rank: int = 8) -> DataFrame:
    """(side, id, problem) for every defect that would break serving the model."""
    bad = (factors.where(~is_well_formed(F.col("features"), rank))
           .select("side", "id", F.lit("bad_vector").alias("problem")))
    unknown = (factors.where(~F.col("side").isin("user", "item"))
               .select("side", "id", F.lit("unknown_side").alias("problem")))
    item_rows = factors.where(F.col("side") == "item").select("id")
    user_rows = factors.where(F.col("side") == "user").select("id")
    no_item = (movies.select(F.col("item_id").alias("id")).join(item_rows, "id", "left_anti")
               .select(F.lit("item").alias("side"), "id", F.lit("no_item_vector").alias("problem")))
    no_user = (accounts.select(F.col("user_id").alias("id")).join(user_rows, "id", "left_anti")
               .select(F.lit("user").alias("side"), "id", F.lit("no_user_vector").alias("problem")))
    orphan = (item_rows.join(movies.select(F.col("item_id").alias("id")), "id", "left_anti")
              .select(F.lit("item").alias("side"), "id", F.lit("not_in_catalog").alias("problem")))
    return bad.unionByName(unknown).unionByName(no_item).unionByName(no_user) \
              .unionByName(orphan).distinct()


FACTOR_VALIDATION_SQL = """
SELECT DISTINCT * FROM (
  SELECT side, id, 'bad_vector' AS problem FROM factors
  WHERE len(features) <> 8
     OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
  UNION ALL
  SELECT side, id, 'unknown_side' FROM factors WHERE side NOT IN ('user', 'item')
  UNION ALL
  SELECT 'item', item_id, 'no_item_vector' FROM movies
  WHERE item_id NOT IN (SELECT id FROM factors WHERE side = 'item')
  UNION ALL
  SELECT 'user', user_id, 'no_user_vector' FROM accounts
  WHERE user_id NOT IN (SELECT id FROM factors WHERE side = 'user')
  UNION ALL
  SELECT 'item', id, 'not_in_catalog' FROM factors
  WHERE side = 'item' AND id NOT IN (SELECT item_id FROM movies))
"""

CATALOG_INGEST_SQL = """
SELECT item_id, title, genres,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
            ELSE string_split(genres, '|') END AS genre_list,
       CASE WHEN title IS NULL OR regexp_replace(title, '^\\s+|\\s+$', '', 'g') = ''
            THEN 'no_title' END AS reject_reason
FROM movies
"""

USER_TOP_GENRES_SQL = CURRENT_RATINGS_SQL + """,
g AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre
      FROM movies WHERE genres <> '(no genres listed)'),
r AS (SELECT user_id, item_id, rating, genre FROM current_ratings JOIN g USING (item_id)),
t AS (SELECT user_id, max(rating) AS top_rating FROM r GROUP BY user_id)
SELECT user_id, genre, count(*) AS n_favourites, top_rating
FROM r JOIN t USING (user_id) WHERE rating = top_rating GROUP BY user_id, genre, top_rating
"""
