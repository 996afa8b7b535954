"""A click belongs to its user's latest search, and counts if that search had found the movie."""

from __future__ import annotations

import datetime

from cinerank.operators import clicks, conversion
from cinerank.sources.tables import MOVIES, SEARCHES, clicks_from_posts


def at(day: int, hour: int) -> datetime.datetime:
    return datetime.datetime(2026, 7, day, hour, tzinfo=datetime.timezone.utc)


def test_clicks_count_for_the_latest_search_of_any_day(spark):
    # Made-up searches and clicks.
    movies = spark.createDataFrame([(1, "Heat (1995)", None), (2, "The Wheat", None), (3, None, None)], MOVIES)
    searches = spark.createDataFrame([
        (1, "7", "HEAT", at(1, 9)), (2, " 07 ", "wheat", at(3, 12)), (3, "7", "%", at(3, 12)),
        (4, "8", "heat", at(1, 9)), (5, None, "heat", at(1, 1)), (6, "8", None, at(1, 10)),
        (7, "9", "heat", at(2, 9)), (8, "7", "HEAT", at(9, 9))], SEARCHES)
    posts = [(1, "7", 1, "4", at(2, 23), at(2, 23)),    # the search of the day before
             (2, "7", 2, "4", at(3, 11), at(3, 11)),    # still that one, an hour before the next
             (3, "7", 2, "4", at(3, 12), at(3, 12)),    # the later of two at the same time found nothing
             (4, "8", 2, "4", at(8, 0), at(8, 0)), (4, "8", 2, "4", at(8, 0), at(8, 1)),  # a repeated post
             (5, "8", 3, "4", at(8, 0), at(8, 0)),      # a movie without a title
             (6, "9", 1, "4", at(1, 0), at(5, 0)),      # sent before the search
             (7, "8", 1, "eleven", at(8, 0), at(8, 0))]
    found = conversion.search_conversion(searches, clicks.valid_clicks(clicks_from_posts(spark, posts)), movies)
    assert {r.term: (r.n_searches, r.n_rated_searches, r.n_ratings) for r in found.collect()} == {
        "HEAT": (2, 1, 2), "wheat": (1, 0, 0), "%": (1, 0, 0), "heat": (2, 1, 1)}
