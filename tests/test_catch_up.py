"""Missed nights caught up in one run, in several, and one by one by the plain rules."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.functions.parse import utc_date
from cinerank.operators import catalog, clicks, ratings
from cinerank.plans.catch_up import catch_up
from cinerank.plans.updates import RatingStore
from cinerank.session import work_dir
from cinerank.sources.tables import Tables


def rows_of(df) -> list[tuple]:
    return sorted((r.night, r.position, r.item_id, r.title, round(r.avg_rating, 9), r.n_ratings) for r in df.collect())


def until(tables: Tables, day: datetime.date):
    """The clicks and forms that had arrived by the end of a day."""
    return (tables.rating_events.where(utc_date(F.col("received_at")) <= F.lit(day)),
            tables.rating_forms.where(utc_date(F.col("submitted_at")) <= F.lit(day)))


@pytest.fixture(scope="module", params=["odd", "sf0001"])
def tables(spark, request) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


def test_one_run_equals_several(spark, tables):
    whole, parts = (RatingStore(spark, work_dir(spark, "t-catch-up", fresh=True)) for _ in range(2))

    def run(store, events, forms):
        return catch_up(store, tables.ratings, events, forms, tables.movies, min_ratings=3)
    found = run(whole, tables.rating_events, tables.rating_forms)
    nights = sorted({r.night for r in found.collect()})
    for day in (nights[0], nights[len(nights) // 3], nights[-2]):
        run(parts, *until(tables, day))
    assert rows_of(run(parts, tables.rating_events, tables.rating_forms)) == rows_of(found)
    last = [{tuple(r) for r in store.ratings.read().collect()} for store in (whole, parts)]
    # The same ratings as clicks and then forms give in one update.
    slots = clicks.rating_form_unpivot(tables.rating_forms)
    posted = clicks.click_ratings(clicks.valid_clicks(tables.rating_events))
    after = clicks.apply_updates(clicks.apply_updates(tables.ratings, posted), clicks.form_winners(slots))
    assert last[0] == last[1] == {tuple(r) for r in after.collect()}
    rejected = [sum(store.quarantine("clicks").read(v).count() for v in store.quarantine("clicks").versions())
                for store in (whole, parts)]
    assert rejected[0] == rejected[1] == clicks.rejected_clicks(tables.rating_events).count()

    before = [len(whole.table(name).versions()) for name in ("ratings", "top_lists")]
    assert rows_of(run(whole, tables.rating_events, tables.rating_forms)) == rows_of(found)
    assert [len(whole.table(name).versions()) for name in ("ratings", "top_lists")] == before


def test_each_night_equals_an_update_of_its_own(spark, tables):
    store = RatingStore(spark, work_dir(spark, "t-nights", fresh=True))
    found = rows_of(catch_up(store, tables.ratings, tables.rating_events, tables.rating_forms, tables.movies, min_ratings=3))
    nights = sorted({r[0] for r in found})
    for night in (nights[0], nights[len(nights) // 2], nights[-1]):
        events, forms = until(tables, night)
        first = clicks.event_dedup(tables.rating_events).where(utc_date(F.col("received_at")) <= F.lit(night))
        assert first.count() == clicks.event_dedup(events).count()
        posted = clicks.click_ratings(clicks.valid_clicks(events))
        after = clicks.apply_updates(clicks.apply_updates(tables.ratings, posted),
                                     clicks.form_winners(clicks.rating_form_unpivot(forms)))
        top = catalog.top_rated(ratings.item_stats(after), tables.movies, min_ratings=3)
        assert [r for r in found if r[0] == night] == rows_of(top.withColumn("night", F.lit(night)))


def test_no_night_at_all(spark, sf0001):
    t = Tables(spark, sf0001)
    store = RatingStore(spark, work_dir(spark, "t-no-nights", fresh=True))
    assert catch_up(store, t.ratings, t.rating_events.limit(0), t.rating_forms.limit(0), t.movies).count() == 0
    assert store.ratings.current() is None and jobs.nightly_catch_up_job(spark, sf0001).columns[0] == "night"
