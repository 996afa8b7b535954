"""Spelling variants against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random

import pytest

from cinerank.llm import spelling
from tests.llm.test_operators import odd_docs

__all__ = ["odd_docs"]


def apart(a: str, b: str) -> int:
    """The edit distance of two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(6)
    words = ["".join(rng.choices("abconé÷", k=rng.randint(1, 7))) for _ in range(150)]
    words += ["long" * 30 + x for x in ("", "a", "b", "ab")] + ["x" * 40 + "ab" + "y" * 40, "x" * 40 + "ba" + "y" * 40]
    for x in words[:100]:
        k = rng.randrange(len(x))
        words += [x[:k] + x[k + 1:] + rng.choice(["", "o"]), x[:k] + rng.choice("abo") + x[k:]]
    return {x: rng.choice([1, 3, 3, 7, 15, 40, 90]) for x in words if x}


@pytest.mark.parametrize("subtree", [10_000, 4])
def test_variants_match_all_pairs(spark, monkeypatch, counts, subtree):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
    monkeypatch.setattr(spelling, "SMALL", 50)
    near = {a: [b for b in counts if apart(a, b) == 1] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    table = spark.createDataFrame([*counts.items(), (None, 9), ("abcde", None)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(table).collect()}
    assert found == {x: (form.get(x), root(x), n, len(near[x]), counts.get(form.get(x))) for x, n in counts.items()}


def test_words_of_odd_rows(odd_docs, spark):
    words = spelling.split_words(odd_docs)
    assert {r.word for r in words.where("doc_id IN (6, 11, 13)").collect()} >= {"one", "ab"}
    assert words.where("doc_id IN (4, 5, 8, 13)").count() == 0
    texts = spark.createDataFrame([(1, "Crème brûlée, CRÈME x²y"), (2, None)], "doc_id long, text string")
    assert [r.word for r in spelling.split_words(texts).collect()] == ["crème", "brûlée", "crÈme", "x", "y"]
    assert spelling.group_variants(spelling.count_words(words.limit(0))).count() == 0
