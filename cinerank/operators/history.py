"""What was known about a movie at the moment of each rating click.

Looking up all earlier ratings for every click would pair each click with a movie's whole history.
Instead the history becomes a list of changes: a user's first rating of a movie adds one to its
count, a later one changes the sum. A movie's state at some time is the sum of all changes
before. Changes are added up by day first, so that a popular movie's history is split over many
tasks: one for each of its days. Nobody asks for the days before the first click, so all changes
from then are added up as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cinerank.functions.parse import utc_date
from cinerank.operators.clicks import UPSERT_CTE_SQL
from cinerank.operators.ratings import PAIR, valid_ratings


def _changes(past: DataFrame) -> DataFrame:
    """``past`` with ``n`` and ``total``: what each row adds to its movie's rating count and sum.

    Rows without a time come first. Rows that add nothing are left out, except for clicks.
    """
    before = F.lag("rating").over(Window.partitionBy(*PAIR).orderBy("at", "rating"))
    return (past.withColumn("before", before)
            .select("*", F.col("before").isNull().cast("long").alias("n"),
                    (F.col("rating") - F.coalesce("before", F.lit(0.0))).alias("total"))
            .where("click IS NOT NULL OR n > 0 OR total != 0"))


def item_stats_at_click(ratings: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each click with its movie's ``n_ratings`` and ``avg_rating`` just before it was sent.

    ``ratings`` is the raw history, ``clicks`` holds valid clicks, one per event, which are past
    ratings to later clicks as well. Of a user's past ratings of a movie only the latest counts, at
    the same time the higher one. Without past ratings the count is 0 and the mean null.
    """
    stored = valid_ratings(ratings).select(*PAIR, "rating", F.col("rated_at").alias("at"))
    sent = clicks.select(*PAIR, "rating", F.col("sent_at").alias("at"), F.struct("event_id").alias("click"))
    first_day = clicks.agg(utc_date(F.min("sent_at"))).scalar()
    day = utc_date(F.col("at"))
    changes = _changes(stored.unionByName(sent, allowMissingColumns=True)).withColumn(
        "day", F.when(day >= first_day, day))
    # Every click is a change too, so its day has a row here.
    earlier = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("item_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "item_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("total_before"))

    same_day = (Window.partitionBy("item_id", "day").orderBy(F.unix_micros("at"))
                .rangeBetween(Window.unboundedPreceding, -1))
    found = (changes.where("day IS NOT NULL")
             .withColumns({"n": F.sum("n").over(same_day), "total": F.sum("total").over(same_day)})
             .where("click IS NOT NULL").join(days, ["item_id", "day"]))
    n = F.coalesce("n", F.lit(0)) + F.col("n_before")
    total = F.coalesce("total", F.lit(0.0)) + F.col("total_before")
    return found.select("click.event_id", "user_id", "item_id", "rating", F.col("at").alias("sent_at"),
                        n.alias("n_ratings"), F.when(n > 0, total / n).alias("avg_rating"))


# DuckDB SQL: every click joined with the movie's past ratings.
ITEM_STATS_AT_CLICK_SQL = UPSERT_CTE_SQL + """,
past AS (
  SELECT user_id, item_id, rating, epoch_us(rated_at) AS at FROM ratings
  WHERE rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)
  UNION ALL SELECT user_id, item_id, rating, epoch_us(sent_at) FROM valid),
latest AS (
  SELECT event_id, rating FROM (
    SELECT c.event_id, p.rating, row_number() OVER (
             PARTITION BY c.event_id, p.user_id ORDER BY p.at DESC NULLS LAST, p.rating DESC) AS place
    FROM valid c JOIN past p ON p.item_id = c.item_id AND (p.at IS NULL OR p.at < epoch_us(c.sent_at)))
  WHERE place = 1)
SELECT c.event_id, c.user_id, c.item_id, c.rating, c.sent_at,
       count(l.rating) AS n_ratings, avg(l.rating) AS avg_rating
FROM valid c LEFT JOIN latest l USING (event_id) GROUP BY ALL
"""
