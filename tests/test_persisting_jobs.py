"""Jobs that persist: quarantines and versions are written, and reruns are safe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.operators import catalog, clicks, ratings
from cinerank.plans import updates
from cinerank.session import work_dir
from cinerank.sources.tables import Tables, clicks_from_posts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _store(spark, name):
    return updates.RatingStore(spark, work_dir(spark, name, fresh=True))


def test_ingest_writes_quarantine_and_a_version_per_run(spark, sf0001):
    store = _store(spark, "t-ingest")
    history = Tables(spark, sf0001).ratings
    first = updates.ingest_ratings(store, history)
    second = updates.ingest_ratings(store, history)
    assert _rows(first) == _rows(second) == _rows(ratings.current_ratings(history))
    assert [v.version for v in store.ratings.versions()] == [0, 1]
    q = store.quarantine("ratings").read()
    assert q.count() == ratings.rejected_ratings(history).count()
    assert q.where(F.col("reject_reason").isNull()).count() == 0


def test_catalog_ingest_splits_items_and_quarantine(spark, odd):
    store = _store(spark, "t-catalog")
    movies = Tables(spark, odd).movies
    checked = updates.ingest_catalog(store, movies)
    items = store.table("items").read()
    quarantined = store.quarantine("movies").read()
    assert items.count() + quarantined.count() == movies.count() == checked.count()
    assert set(quarantined.select("reject_reason").distinct().toPandas()["reject_reason"]) \
        <= {"no_title"}


def test_a_posted_click_replaces_only_its_pair(spark, sf0001):
    store = _store(spark, "t-post")
    cur = jobs.current(spark, sf0001)
    some = cur.orderBy("user_id", "item_id").first()
    later = dt.datetime(2030, 1, 1)
    # A made-up click from an existing user on an item they rated, sent after everything.
    posts = [(10**12, f" {some.user_id} ", some.item_id, "1.5", later, later),
             (10**12 + 1, "not-a-user", some.item_id, "4", later, later)]
    after = updates.upsert_clicks(store, cur, clicks_from_posts(spark, posts))
    changed = {(r.user_id, r.item_id): (r.rating, r.rated_at)
               for r in after.exceptAll(cur).collect()}
    assert changed == {(some.user_id, some.item_id): (1.5, later)}
    assert after.count() == cur.count()
    assert [r.event_id for r in store.quarantine("clicks").read().collect()] == [10**12 + 1]


def test_bootstrap_trains_once_then_reuses_the_stored_model(spark, sf0001):
    first = jobs.model_bootstrap_job(spark, sf0001).collect()[0]
    models = jobs.service_store(spark, sf0001).table("models")
    n_models = len(models.versions())
    second = jobs.model_bootstrap_job(spark, sf0001).collect()[0]
    assert n_models == 1 and len(models.versions()) == 1
    assert tuple(first) == tuple(second)
    cur = jobs.current(spark, sf0001)
    assert first.n_user_vectors == cur.select("user_id").distinct().count()
    assert first.n_item_vectors == cur.select("item_id").distinct().count()
    assert first["rank"] in (2, 4, 8, 16, 32)


def test_changed_input_starts_a_new_run(spark, tmp_path):
    def save(n):
        for name in ("movies", "ratings"):
            spark.range(n).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    save(3)
    first = jobs.input_version(spark, str(tmp_path), ("movies", "ratings"))
    assert jobs.input_version(spark, str(tmp_path), ("movies", "ratings")) == first
    save(4)
    assert jobs.input_version(spark, str(tmp_path), ("movies", "ratings")) != first


def test_new_clicks_in_the_same_folder_reach_the_next_run(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    for name in ("accounts", "movies", "ratings", "rating_forms"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    events = f"{tmp_path}/rating_events.parquet"
    t.rating_events.write.parquet(events)
    first = {r.user_id for r in jobs.onboard_and_recommend_job(spark, str(tmp_path)).collect()}
    rated = ratings.valid_ratings(t.ratings).select("user_id").distinct()
    clicked = clicks.valid_clicks(t.rating_events).select("user_id")
    quiet = (t.accounts.select("user_id").join(rated, "user_id", "left_anti")
             .join(clicked, "user_id", "left_anti").orderBy("user_id").first().user_id)
    assert first and quiet not in first
    # A made-up first click of an account without ratings.
    now = dt.datetime(2026, 12, 1)
    item = catalog.eligible_items(jobs.stats(spark, sf0001), t.movies).first().item_id
    clicks_from_posts(spark, [(10**12, str(quiet), item, "5", now, now)]).write.mode("append").parquet(events)
    second = {r.user_id for r in jobs.onboard_and_recommend_job(spark, str(tmp_path)).collect()}
    assert second == first | {quiet}


def test_publishing_uses_the_stored_rank(spark, odd):
    store = jobs.service_store(spark, odd)
    found = {r["rank"]: r for r in jobs.als_rank_search_job(spark, odd).collect()}
    split = jobs.split(spark, odd).collect()
    users, items = {r.user_id for r in split if r.is_train}, {r.item_id for r in split if r.is_train}
    known = sum(not r.is_train and r.user_id in users and r.item_id in items for r in split)
    assert found.keys() == {2, 4, 8, 16, 32} and {r.n_scored for r in found.values()} == {known}
    best = [r for r in found.values() if r.is_best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in found.values())

    store.table("tuning").write(spark.createDataFrame([(4, 0.9, 1, True), (8, 1.0, 1, False)],
                                                      "rank int, rmse double, n_scored long, is_best boolean"))
    factors = jobs.model_publish_job(spark, odd)
    assert factors.selectExpr("max(size(features))").first()[0] == 4
    assert store.table("models").current().meta["rank"] == 4
