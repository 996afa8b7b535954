"""The most similar items equal a comparison of all pairs, ties included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cinerank.operators import similar


@pytest.mark.parametrize("block", [1000, 20, 3])
def test_neighbours_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_ITEMS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 4)) * 3
    vectors = {k * 3: (centres[k % 8] + rng.normal(size=4)).round(2).tolist() for k in range(160)}
    # Equal vectors, opposite ones and one without a direction.
    vectors |= {1000 + k: vectors[0] for k in range(15)} | {2000: [-x for x in vectors[0]], 2001: [0.0] * 4}
    table = spark.createDataFrame(list(vectors.items()), "item_id long, item_vec array<float>")
    found: dict[int, list] = {}
    for r in similar.similar_items(table).orderBy("item_id", "position").collect():
        found.setdefault(r.item_id, []).append((r.position, r.similar_item_id, r.similarity))
    del vectors[2001]
    vectors = {k: [float(x) for x in np.float32(v)] for k, v in vectors.items()}
    assert found.keys() == vectors.keys()

    def dot(a: list, b: list) -> float:
        total = 0.0
        for x, y in zip(a, b):
            total += x * y
        return total
    for item, own in vectors.items():
        ranked = sorted((-dot(own, v) / (math.sqrt(dot(own, own)) * math.sqrt(dot(v, v))), k)
                        for k, v in vectors.items() if k != item)[:10]
        assert [(p, k) for p, k, _ in found[item]] == [(p, k) for p, (_, k) in enumerate(ranked, 1)]
        assert np.allclose([c for *_, c in found[item]], [-c for c, _ in ranked])


def test_few_items_have_few_neighbours(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "item_id long, item_vec array<double>")
    assert [(r.item_id, r.similar_item_id, r.similarity) for r in similar.similar_items(table).orderBy(
        "item_id", "position").collect()] == [(1, 2, 0.0), (1, 3, -1.0), (2, 1, 0.0), (2, 3, 0.0), (3, 2, 0.0), (3, 1, -1.0)]
    assert similar.similar_items(table.limit(1)).count() == similar.similar_items(table.limit(0)).count() == 0
