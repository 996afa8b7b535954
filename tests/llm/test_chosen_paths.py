"""Near-duplicate documents against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cinerank.llm import chosen_paths
from tests.llm.test_operators import odd_docs, prose, shingles

__all__ = ["odd_docs"]


def near_texts(seed: int, count: int = 150) -> dict[int, str]:
    rng = random.Random(seed)
    texts = {}
    for k in range(count):
        words = prose(k % 12, 20 + k % 12 * 10).split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        texts[k] = " ".join(words)
    return texts


def groups(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    root = {k: k for k in texts}
    sets = {k: shingles(x, width) for k, x in texts.items()}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize(("width", "percent", "small"), [(2, 80, False), (2, 80, True), (5, 80, True), (3, 100, False)])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, small):
    if small:  # branch further and cut blocks into tiles, as large tables do
        monkeypatch.setattr(chosen_paths, "LEAF_SETS", 3)
        monkeypatch.setattr(chosen_paths, "TILE_SHINGLES", 400)
        monkeypatch.setattr(chosen_paths, "BUCKET_SETS", 500)
    texts = near_texts(width * percent)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = chosen_paths.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups(texts, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(shingles(x, width)) for k, x in texts.items()}


def test_odd_rows(odd_docs):
    rows = chosen_paths.near_duplicates(odd_docs, 3, 90).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r.component_id for r in rows}
    assert by_id[2] == by_id[3] == by_id[12] == 1 and by_id[7] == 6
    assert (by_id[4], by_id[5], by_id[8], by_id[None]) == (4, 5, 8, None)
    assert {r.doc_id for r in rows if not r.kept} == {2, 3, 7, 12}
    assert chosen_paths.near_duplicates(odd_docs.limit(0)).count() == 0
    assert chosen_paths.near_duplicates(odd_docs.where("text IS NULL")).count() == 1


@pytest.mark.parametrize("size", [300, 499, 1000, 9000])
def test_parities_turn_down_no_linked_pair(size):
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64)) for _ in range(20)]
    sets += [np.unique(np.r_[x[size * k // 150:], sets[0][:k % 9]]) for k, x in enumerate(sets)]
    sizes = np.array([len(x) for x in sets])
    bits = chosen_paths.parities(np.concatenate(sets), sizes)
    passed = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        maybe = chosen_paths.may_link(bits, sizes, np.array([a]), np.array([b]), 80)[0]
        assert maybe or 100 * common < 80 * (sizes[a] + sizes[b] - common)
        passed += maybe
    assert passed < 60


def test_more_trees_for_smaller_overlaps():
    assert chosen_paths.tree_count(100) == 1
    assert chosen_paths.tree_count(90) < chosen_paths.tree_count(80) < chosen_paths.tree_count(60)
