"""Ranking measures against hand-computed cases and a plain version of the top-rated list."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cinerank import jobs
from cinerank.sources.tables import Tables


def test_top_rated_lists_equal_a_plain_version(spark, sf0001):
    rows = {r.section: r for r in jobs.ranking_quality_job(spark, sf0001).collect()}
    train, liked, by_item = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in jobs.split(spark, sf0001).collect():
        if r.is_train:
            train[r.user_id].add(r.item_id)
            by_item[r.item_id].append(r.rating)
        elif r.rating >= 4:
            liked[r.user_id].add(r.item_id)
    catalog = {r.item_id for r in Tables(spark, sf0001).movies.collect()}
    best = sorted((-sum(x) / len(x), i) for i, x in by_item.items() if len(x) >= 20 and i in catalog)
    users = [u for u in liked if train[u]]
    found = []
    for u in users:
        listed = [i for _, i in best if i not in train[u]][:10]
        gains = [1 / math.log2(p + 1) for p in range(1, 11)]
        hits = [g for g, i in zip(gains, listed) if i in liked[u]]
        found.append((len(hits) / 10, len(hits) / len(liked[u]), sum(hits) / sum(gains[:len(liked[u])])))
    top = rows["top_rated"]
    assert top.n_users == rows["recommended"].n_users == len(users)
    assert (top.precision, top.recall, top.ndcg) == pytest.approx([sum(x) / len(users) for x in zip(*found)])
    assert 0 <= rows["recommended"].ndcg <= 1
