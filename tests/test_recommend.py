"""Recommendation top-k: hand-computed cases, both execution paths, the exact kernel."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.operators import catalog, ratings, recommend
from cinerank.sources.tables import Tables

# A small catalog, ratings and rank-2 factors, worked out by hand (item 9 is not in the
# catalog, item 5 has no title, user 3 has no vector).
CATALOG = [(1, "Harbor, The (1999)", "Drama"), (2, 'Say "Hi" (2001)', "Comedy"),
           (3, "AÇÃO Total (2010)", "Action"), (4, "100% Wool_Sock (2005)", "Comedy"),
           (5, None, "Drama")]
RATINGS = [(1, 1, 5.0), (1, 2, 3.0), (1, 4, 5.0), (2, 1, 4.0), (2, 2, 4.0), (2, 3, 5.0),
           (2, 9, 5.0), (3, 1, 3.0), (3, 2, 5.0), (3, 3, 4.0), (3, 9, 5.0)]
FACTORS = [("user", 1, [1.0, 2.0]), ("user", 2, [2.0, 0.5]), ("item", 1, [1.0, 2.0]),
           ("item", 2, [2.0, 0.0]), ("item", 3, [2.0, 1.0]), ("item", 4, [1.0, 1.5]),
           ("item", 9, [2.0, 2.0])]


def _small(spark):
    movies = spark.createDataFrame(CATALOG, "item_id long, title string, genres string")
    rated = spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double") \
        .withColumn("rated_at", F.lit(None).cast("timestamp"))
    factors = spark.createDataFrame(FACTORS, "side string, id long, features array<float>")
    current = ratings.current_ratings(rated)
    elig = catalog.eligible_items(ratings.item_stats(current), movies, min_ratings=2)
    return movies, current, factors, elig


def test_hand_computed_top_rated_and_recommendations(spark):
    movies, current, factors, elig = _small(spark)
    stats = {r.item_id: (r.n_ratings, r.avg_rating)
             for r in ratings.item_stats(current).collect()}
    assert stats == {1: (3, 4.0), 2: (3, 4.0), 3: (2, 4.5), 4: (1, 5.0), 9: (2, 5.0)}
    top = catalog.top_rated(ratings.item_stats(current), movies, min_ratings=2)
    assert [r.item_id for r in top.orderBy("position").collect()] == [3, 1, 2]
    assert {r.item_id for r in recommend.candidate_items(current, 1).collect()} == {1, 2, 3, 9}
    got = recommend.recommend_user(1, elig, current, factors).collect()
    assert [(r.item_id, r.score) for r in got] == [(3, 4.0)]
    got = recommend.recommend_user(1, elig, current, factors, exclude_seen=False).collect()
    assert [(r.position, r.item_id, r.score) for r in got] == [(1, 1, 5.0), (2, 3, 4.0),
                                                              (3, 2, 2.0)]
    assert recommend.recommend_user(3, elig, current, factors).count() == 0


def test_all_users_matches_single_user_and_both_paths(spark):
    movies, current, factors, elig = _small(spark)
    users = spark.createDataFrame([(1,), (2,), (3,), (7,)], "user_id long")
    for kw in ({}, {"broadcast_bytes": 0, "item_block": 2}):
        recs = recommend.recommend_users(spark, users, elig, current, factors, **kw)
        rows = sorted((r.user_id, r.position, r.item_id, r.score) for r in recs.collect())
        assert rows == [(1, 1, 3, 4.0)]
        recs = recommend.recommend_users(spark, users, elig, current, factors,
                                         exclude_seen=False, **kw)
        rows = sorted((r.user_id, r.position, r.item_id, r.score) for r in recs.collect())
        # User 2 = (2, 0.5): item 3 scores 4.5, item 2 scores 4.0, item 1 scores 3.0.
        assert rows == [(1, 1, 1, 5.0), (1, 2, 3, 4.0), (1, 3, 2, 2.0),
                        (2, 1, 3, 4.5), (2, 2, 2, 4.0), (2, 3, 1, 3.0)]


def test_blocked_path_equals_broadcast_path(spark, sf001):
    t = Tables(spark, sf001)
    elig, current = jobs.eligible(spark, sf001), jobs.current(spark, sf001)
    one = recommend.recommend_users(spark, t.accounts, elig, current, t.factors)
    many = recommend.recommend_users(spark, t.accounts, elig, current, t.factors,
                                     broadcast_bytes=0, item_block=17)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.select(*one.columns).collect())
    assert len(a) > 0 and a == b


def test_approximate_recall_and_exact_scores(spark, sf001):
    t = Tables(spark, sf001)
    elig, current = jobs.eligible(spark, sf001), jobs.current(spark, sf001)
    exact = recommend.recommend_users(spark, t.accounts, elig, current, t.factors).collect()
    approx = recommend.recommend_users(spark, t.accounts, elig, current, t.factors,
                                       approx=True).collect()
    by_user: dict[int, set] = {}
    for r in exact:
        by_user.setdefault(r.user_id, set()).add(r.item_id)
    scores = {(r.user_id, r.item_id): r.score for r in exact}
    got: dict[int, set] = {}
    for r in approx:
        got.setdefault(r.user_id, set()).add(r.item_id)
        if (r.user_id, r.item_id) in scores:
            assert r.score == scores[(r.user_id, r.item_id)]
    recall = np.mean([len(got.get(u, set()) & s) / len(s) for u, s in by_user.items()])
    assert recall >= 0.95
    assert all(len(got[u]) == len(s) for u, s in by_user.items())
