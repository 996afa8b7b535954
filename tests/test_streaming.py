"""The click stream equals the batch upsert under any batching and across restarts."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.operators import catalog, clicks, ratings
from cinerank.session import work_dir
from cinerank.sources.store import BatchLog
from cinerank.sources.tables import Tables
from cinerank.streaming import rating_stream
from tests.conftest import assert_matches_sql


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _upserted(spark, data_dir: str):
    """The same clicks applied in one batch."""
    t = Tables(spark, data_dir)
    return clicks.apply_updates(t.ratings, clicks.click_ratings(clicks.valid_clicks(t.rating_events)))


def _split_events(spark, data_dir: str, parts: int) -> str:
    """Copy the clicks into ``parts`` files (by arrival order) in a fresh folder."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ev = Tables(spark, data_dir).rating_events
    ranked = ev.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("part") == p).drop("part").coalesce(1) \
            .write.parquet(f"{out}/batch-{p:03d}")
    return out


def _source(spark, folder, glob="batch-*"):
    return rating_stream.read_click_stream(spark, f"{folder}/{glob}/*.parquet",
                                           base_path=folder, max_files_per_trigger=1)


def test_stream_equals_batch_in_many_batches_and_after_restart(spark, odd):
    folder = _split_events(spark, odd, 5)
    state = rating_stream.ClickStreamState(spark, work_dir(spark, "t-stream", fresh=True))
    start = jobs.current(spark, odd)
    movies = Tables(spark, odd).movies
    # First run sees only the first three files, then the stream stops.
    rating_stream.run_rating_stream(state, start, _source(spark, folder, "batch-00[123]"),
                                    movies=movies)
    # A restart over all five files resumes and applies only what it has not seen.
    rating_stream.run_rating_stream(state, start, _source(spark, folder), movies=movies)
    expected = _upserted(spark, odd)
    assert _rows(state.current_ratings()) == _rows(expected)
    exp_stats = {r.item_id: (r.n_ratings, r.avg_rating)
                 for r in ratings.item_stats(expected).collect()}
    got_stats = {r.item_id: (r.n_ratings, r.avg_rating) for r in state.item_stats().collect()}
    assert exp_stats.keys() == got_stats.keys()
    for k, (n, a) in exp_stats.items():
        assert got_stats[k][0] == n and abs(got_stats[k][1] - a) < 1e-9
    exp_top = _rows(catalog.top_rated(ratings.item_stats(expected), movies)
                    .select("position", "item_id"))
    assert _rows(state.top_rated().select("position", "item_id")) == exp_top
    rejected = state.rejects().select("event_id").distinct().count()
    assert rejected == clicks.rejected_clicks(Tables(spark, odd).rating_events).count()


def test_replayed_batch_writes_the_same_versions(spark, sf0001):
    folder = _split_events(spark, sf0001, 2)
    state = rating_stream.ClickStreamState(spark, work_dir(spark, "t-replay", fresh=True))
    apply, seen = state.apply_batch, []

    def twice(pairs, batch_id, movies=None):
        apply(pairs, batch_id, movies)
        seen.append(_rows(state.item_stats()))
        apply(pairs, batch_id, movies)  # the same batch again, as after a failure
        assert _rows(state.item_stats()) == seen[-1]
    state.apply_batch = twice
    for glob in ("batch-001", "batch-*"):
        rating_stream.run_rating_stream(state, jobs.current(spark, sf0001), _source(spark, folder, glob))
    assert len(seen) == 2 and _rows(state.current_ratings()) == _rows(_upserted(spark, sf0001))


def test_late_retries_and_files_out_of_order(spark, sf0001):
    """A retry in a later batch counts once, and newer clicks may come first."""
    folder = _split_events(spark, sf0001, 3)
    for k, part in enumerate((3, 1, 1, 2)):  # the first part comes twice, the last one first
        spark.read.parquet(f"{folder}/batch-{part:03d}").coalesce(1).write.parquet(f"{folder}/mixed-{k}")
        time.sleep(1.1)  # files are taken in the order of their times
    source = _source(spark, folder, "mixed-*")
    state = rating_stream.ClickStreamState(spark, work_dir(spark, "t-mixed", fresh=True))
    queries = rating_stream.run_rating_stream(state, jobs.current(spark, sf0001), source, Tables(spark, sf0001).movies)
    assert _rows(state.current_ratings()) == _rows(_upserted(spark, sf0001))
    assert state.rejects().count() == clicks.rejected_clicks(Tables(spark, sf0001).rating_events).count()
    assert_matches_sql(rating_stream.run_hourly_activity(spark, work_dir(spark, "t-mixed-hours", fresh=True), source),
                       clicks.HOURLY_RATING_ACTIVITY_SQL, sf0001)
    for query, least in zip(queries, (4, 1)):
        batches = len(query.recentProgress)
        jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        assert batches >= least and 0 < len(jobs_run) <= 20 * batches


def test_hourly_report_and_rejects_over_batches_and_restart(spark, odd):
    folder = _split_events(spark, odd, 4)
    root = work_dir(spark, "t-hourly", fresh=True)
    rating_stream.run_hourly_activity(spark, root, _source(spark, folder, "batch-00[12]"))
    hourly = rating_stream.run_hourly_activity(spark, root, _source(spark, folder))
    assert_matches_sql(hourly, clicks.HOURLY_RATING_ACTIVITY_SQL, odd)
    root = work_dir(spark, "t-rejects", fresh=True)
    rating_stream.run_reject_quarantine(spark, root, _source(spark, folder, "batch-001"))
    rejects = rating_stream.run_reject_quarantine(spark, root, _source(spark, folder))
    assert_matches_sql(rejects.select("event_id", "user_ref", "item_id", "score", "sent_at",
                                      "reject_reason"),
                       clicks.STREAM_REJECTS_SQL, odd)


def test_compacted_stream_state_reads_the_same(spark, sf0001, monkeypatch):
    monkeypatch.setattr(rating_stream, "COMPACT_EVERY", 2)
    folder = _split_events(spark, sf0001, 5)
    root = work_dir(spark, "t-compact-stream", fresh=True)
    state = rating_stream.ClickStreamState(spark, root)
    rating_stream.run_rating_stream(state, jobs.current(spark, sf0001), _source(spark, folder))
    assert _rows(state.current_ratings()) == _rows(_upserted(spark, sf0001))
    assert len(BatchLog(spark, f"{state.root}/ratings").paths()) <= 2


def test_only_clicked_pairs_enter_the_state(spark, sf0001):
    state = rating_stream.ClickStreamState(spark, work_dir(spark, "t-state-size", fresh=True))
    _, query = rating_stream.run_rating_stream(state, jobs.current(spark, sf0001), jobs.click_source(spark, sf0001))
    clicked = clicks.valid_clicks(Tables(spark, sf0001).rating_events).select("user_id", "item_id").distinct().count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == clicked
    assert _rows(state.current_ratings()) == _rows(_upserted(spark, sf0001))
