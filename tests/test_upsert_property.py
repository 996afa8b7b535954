"""The upsert rule against a brute-force statement of it, on random small tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerank.operators import clicks

TIMES = [None, dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)]
SCORES = [0.5, 2.0, 3.5, 5.0]
pairs = st.tuples(st.integers(1, 3), st.integers(1, 3))
stored_rows = st.dictionaries(pairs, st.tuples(st.sampled_from(SCORES), st.sampled_from(TIMES)),
                              max_size=6)
click_rows = st.lists(st.tuples(pairs, st.sampled_from(SCORES), st.sampled_from(TIMES[1:])),
                      max_size=8)


def _brute(stored: dict, clicks_: list) -> dict:
    """Newest click per pair (time, score, event id), then newer-wins against stored."""
    best: dict = {}
    for event_id, (pair, score, sent) in enumerate(clicks_):
        key = (sent, score, event_id)
        if pair not in best or key > best[pair][0]:
            best[pair] = (key, score, sent)
    out = dict(stored)
    for pair, (_, score, sent) in best.items():
        old = stored.get(pair)
        if old is None or old[1] is None or not ((old[1], old[0]) > (sent, score)):
            out[pair] = (score, sent)
    return out


def _spark_apply(spark, stored: dict, clicks_: list, offset: int = 0) -> dict:
    s = spark.createDataFrame([(u, i, r, t) for (u, i), (r, t) in stored.items()],
                              "user_id long, item_id long, rating double, rated_at timestamp")
    c = spark.createDataFrame(
        [(offset + n, u, i, r, t, t) for n, ((u, i), r, t) in enumerate(clicks_)],
        "event_id long, user_id long, item_id long, rating double, sent_at timestamp, "
        "received_at timestamp")
    got = clicks.apply_updates(s, clicks.click_winners(c)).collect()
    return {(r.user_id, r.item_id): (r.rating, r.rated_at) for r in got}


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_rows, batch=click_rows, cut=st.integers(0, 8))
def test_upsert_matches_brute_force_and_ignores_batching(spark, stored, batch, cut):
    expected = _brute(stored, batch)
    assert _spark_apply(spark, stored, batch) == expected
    first, second = batch[:cut], batch[cut:]
    in_two = _spark_apply(spark, _spark_apply(spark, stored, first), second, offset=cut)
    assert in_two == expected
