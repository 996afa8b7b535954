"""Search, validation, upsert and split rules on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cinerank.operators import catalog, clicks, ratings, scoring
from tests.test_recommend import CATALOG, FACTORS, RATINGS


def _movies(spark):
    return spark.createDataFrame(CATALOG, "item_id long, title string, genres string")


def test_click_validation_rules(spark):
    # Made-up clicks covering the accepted and rejected spellings of users and scores.
    t = dt.datetime(2026, 7, 1, 12, 0)
    rows = [(1, " 42 ", 7, " 4 "), (2, "42", 7, "4.25"), (3, "42", 7, "0.5"), (4, "42", 7, "5"),
            (5, "42", 7, "3,5"), (6, "42", 7, "1e0"), (7, "42", 7, "NaN"), (8, "42", 7, "inf"),
            (9, "42", 7, "five"), (10, "42", 7, "0"), (11, "42", 7, "5.5"), (12, "42", 7, " "),
            (13, "42", 7, None), (14, None, 7, "4"), (15, "0x1F", 7, "4"),
            (16, "99999999999999999999", 7, "4"), (17, "-3", 7, "4"), (18, "anon", 7, "x")]
    df = spark.createDataFrame([(e, u, i, s, t, t) for e, u, i, s in rows],
                               "event_id long, user_ref string, item_id long, score string, "
                               "sent_at timestamp, received_at timestamp")
    got = {r.event_id: (r.user_id, r.rating, r.reject_reason)
           for r in clicks.rating_validation(df).collect()}
    assert got[1] == (42, 4.0, None) and got[2] == (42, 4.25, None)
    assert got[3] == (42, 0.5, None) and got[4] == (42, 5.0, None)
    for e in range(5, 14):
        assert got[e] == (42, None, "bad_score"), e
    for e in (14, 15, 16, 17, 18):
        assert got[e][0] is None and got[e][2] == "bad_user", e


def _stored(spark):
    t0 = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(1, 1, 3.0, t0), (1, 2, 4.0, None), (2, 1, 5.0, dt.datetime(2027, 1, 1))],
        "user_id long, item_id long, rating double, rated_at timestamp")


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "event_id long, user_id long, item_id long, "
                                       "rating double, sent_at timestamp, received_at timestamp")


def test_upsert_rule_idempotent_and_order_free(spark):
    t = dt.datetime(2026, 7, 1)
    later = dt.datetime(2026, 8, 1)
    rows = [(1, 1, 1, 1.0, t, t), (2, 1, 1, 2.0, later, later), (3, 1, 2, 5.0, t, t),
            (4, 2, 1, 1.0, t, t), (5, 3, 3, 4.5, t, t), (6, 3, 3, 4.5, t, later)]
    stored = _stored(spark)
    w = clicks.click_winners(_clicks(spark, rows))
    once = clicks.apply_updates(stored, w)
    got = {(r.user_id, r.item_id): (r.rating, r.rated_at) for r in once.collect()}
    assert got[(1, 1)] == (2.0, later)        # the later click wins over the stored row
    assert got[(1, 2)] == (5.0, t)            # a stored row without a time always loses
    assert got[(2, 1)] == (5.0, dt.datetime(2027, 1, 1))   # a newer stored row stays
    assert got[(3, 3)] == (4.5, t)            # an insert
    twice = clicks.apply_updates(once, w)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    split_a = clicks.apply_updates(stored, clicks.click_winners(_clicks(spark, rows[:3])))
    both = clicks.apply_updates(split_a, clicks.click_winners(_clicks(spark, rows[3:])))
    rev = clicks.apply_updates(
        clicks.apply_updates(stored, clicks.click_winners(_clicks(spark, rows[3:]))),
        clicks.click_winners(_clicks(spark, rows[:3])))
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, rev.collect())) == sorted(map(tuple, once.collect()))
    stale = clicks.stale_clicks(stored, _clicks(spark, rows)).collect()
    assert [r.event_id for r in stale] == [4]
    changes = {(r.user_id, r.item_id): r.change
               for r in clicks.change_log(stored, w).collect()}
    assert changes == {(1, 1): "update", (1, 2): "update", (3, 3): "insert"}


def test_current_ratings_rule(spark):
    t1, t2 = dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1)
    rows = [(1, 1, 4.0, t1), (1, 1, 3.0, t2), (1, 1, 2.0, None), (1, 2, 2.0, t1),
            (1, 2, 4.5, t1), (1, 3, float("nan"), t2), (1, 3, 5.5, t2), (1, 3, None, t2),
            (1, 3, 1.0, None), (1, 4, 0.0, t1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp")
    got = {(r.user_id, r.item_id): (r.rating, r.rated_at)
           for r in ratings.current_ratings(df).collect()}
    assert got == {(1, 1): (3.0, t2), (1, 2): (4.5, t1), (1, 3): (1.0, None)}
    reasons = sorted(r.reject_reason for r in ratings.rejected_ratings(df).collect())
    assert reasons == ["nan", "null", "out_of_range", "out_of_range"]


def test_split_is_a_partition_and_stable(spark, sf001):
    from cinerank import jobs
    s = jobs.split(spark, sf001)
    cur = jobs.current(spark, sf001)
    assert s.count() == cur.count()
    shuffled = scoring.holdout_split(cur.repartition(13, "rated_at"))
    a = sorted((r.user_id, r.item_id, r.is_train) for r in s.collect())
    b = sorted((r.user_id, r.item_id, r.is_train) for r in shuffled.collect())
    assert a == b
    share = sum(x[2] for x in a) / len(a)
    assert 0.75 < share < 0.85


def test_rmse_of_hand_factors(spark):
    rated = spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double")
    factors = spark.createDataFrame(FACTORS, "side string, id long, features array<float>")
    split = rated.withColumn("is_train", F.lit(False)).withColumn(
        "rated_at", F.lit(None).cast("timestamp"))
    r = scoring.holdout_rmse(split, factors).collect()[0]
    assert (r.n_test, r.n_scored) == (11, 7)
    assert math.isclose(r.rmse, math.sqrt(3.25 / 7), rel_tol=1e-12)


def test_approximate_median_is_a_value_near_the_middle(spark, sf001):
    from cinerank import jobs
    cur = jobs.current(spark, sf001)
    values: dict[int, list] = {}
    for r in cur.select("item_id", "rating").collect():
        values.setdefault(r.item_id, []).append(r.rating)
    got = ratings.approx_item_stats(cur).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r.item_id])
        n = len(vs)
        assert r.n_ratings == n
        positions = [i + 1 for i, v in enumerate(vs) if v == r.median_rating]
        assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1


def test_popular_items_counts_each_event_once(spark, sf001):
    from cinerank import jobs
    events = jobs.Tables(spark, sf001).rating_events
    valid = clicks.valid_clicks(events)
    truth: dict[int, int] = {}
    for r in valid.select("item_id").collect():
        truth[r.item_id] = truth.get(r.item_id, 0) + 1
    got = clicks.popular_items(valid).orderBy("position").collect()
    tenth = sorted(truth.values(), reverse=True)[min(9, len(truth) - 1)]
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert r.n_clicks == truth[r.item_id] and truth[r.item_id] >= tenth


def test_a_raw_history_can_be_updated(spark, odd):
    from cinerank import jobs
    t = jobs.Tables(spark, odd)
    stored = jobs.current(spark, odd)
    valid = clicks.valid_clicks(t.rating_events)
    winners, posted = clicks.click_winners(valid), clicks.click_ratings(valid)
    for apply in (clicks.apply_updates, clicks.change_log):
        assert sorted(map(str, apply(stored, winners).collect())) == sorted(
            map(str, apply(t.ratings, posted).collect()))


def test_top_genres_of_each_user(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama|War|Drama"), (2, "B", "War"), (3, "C", "(no genres listed)"), (4, "D", None)],
        "item_id long, title string, genres string")
    rated = spark.createDataFrame(
        [(7, 1, 4.0), (7, 2, 4.0), (7, 3, 5.0), (8, 2, 3.0), (8, 1, 2.0), (9, 4, 5.0), (9, 99, 5.0)],
        "user_id long, item_id long, rating double")
    assert sorted(map(tuple, catalog.user_top_genres(rated, movies).collect())) == [
        (7, "Drama", 1, 4.0), (7, "War", 2, 4.0), (8, "War", 1, 3.0)]


def test_orphans_count_rows_and_users(spark):
    rated = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (1, 6), (3, 7)], "user_id long, item_id long")
    known = spark.createDataFrame([(6,)], "item_id long")
    assert sorted(map(tuple, ratings.orphan_ratings(rated, known).collect())) == [(5, 3, 2), (7, 1, 1)]
