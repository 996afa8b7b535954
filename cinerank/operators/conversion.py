"""Which searches led to a rating of a movie that they had found.

A click belongs to its user's latest search up to then. Sorting each user's whole log for that would
put a heavy user's searches and clicks into one task. So the last search of each user and day is
found first, and days are sorted on their own; a click without an earlier search on its day takes
the last one of the days before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cinerank.functions.parse import parse_id, utc_date
from cinerank.operators.clicks import UPSERT_CTE_SQL


def search_of_click(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """(event_id, item_id, search_id, term) for the clicks whose user had searched before.

    ``searches`` holds (search_id, user_id, term, searched_at), ``clicks`` valid clicks. Of searches at
    the same time, the one with the larger id counts as the later.
    """
    search = F.struct(F.col("searched_at").alias("at"), "search_id", "term").alias("search")
    click = F.struct("event_id", "item_id").alias("click")
    log = (searches.select("user_id", F.col("searched_at").alias("at"), search)
           .unionByName(clicks.select("user_id", F.col("sent_at").alias("at"), click), allowMissingColumns=True)
           .withColumn("day", utc_date(F.col("at"))))
    # The default frame takes in all rows of the same time, so a search at a click's time counts.
    same_day = Window.partitionBy("user_id", "day").orderBy("at")
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = log.groupBy("user_id", "day").agg(F.max("search").alias("last")).select(
        "user_id", "day", F.max("last").over(earlier).alias("before"))
    found = log.withColumn("search", F.max("search").over(same_day)).where("click IS NOT NULL")
    return (found.join(days, ["user_id", "day"])
            .select("click.*", F.coalesce("search", "before").alias("search")).where("search IS NOT NULL")
            .select("event_id", "item_id", "search.search_id", "search.term"))


def search_conversion(searches: DataFrame, clicks: DataFrame, movies: DataFrame) -> DataFrame:
    """Per term: its searches, those followed by a rating of a movie they found, and such ratings.

    Searches without a term or a valid user are left out. A term finds the movies whose title contains
    it, whatever the case.
    """
    asked = searches.select("search_id", parse_id(F.col("user_ref")).alias("user_id"), "term", "searched_at").where(
        "term IS NOT NULL AND user_id IS NOT NULL")
    rated = (search_of_click(asked, clicks).join(movies.select("item_id", "title"), "item_id")
             .where(F.lower("title").contains(F.lower("term")))
             .groupBy("search_id", "term").agg(F.count("*").alias("n")))
    per_term = rated.groupBy("term").agg(F.count("*").alias("n_rated_searches"), F.sum("n").alias("n_ratings"))
    return (asked.groupBy("term").agg(F.count("*").alias("n_searches")).join(per_term, "term", "left")
            .na.fill(0, ["n_rated_searches", "n_ratings"]))


# DuckDB SQL: every click joined with all earlier searches of its user.
SEARCH_CONVERSION_SQL = UPSERT_CTE_SQL + """,
asked AS (
  SELECT search_id, term, searched_at, TRY_CAST(u AS BIGINT) AS user_id
  FROM (SELECT *, regexp_replace(user_ref, '^\\s+|\\s+$', '', 'g') AS u FROM searches)
  WHERE term IS NOT NULL AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL),
owned AS (
  SELECT v.event_id, v.item_id, a.search_id, a.term
  FROM valid v JOIN asked a ON a.user_id = v.user_id AND a.searched_at <= v.sent_at
  QUALIFY row_number() OVER (PARTITION BY v.event_id ORDER BY a.searched_at DESC, a.search_id DESC) = 1),
counted AS (
  SELECT o.search_id, count(*) AS n FROM owned o JOIN movies m USING (item_id)
  WHERE contains(lower(m.title), lower(o.term)) GROUP BY o.search_id)
SELECT a.term, count(*) AS n_searches, count(c.n) AS n_rated_searches,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_ratings
FROM asked a LEFT JOIN counted c USING (search_id) GROUP BY a.term
"""
