"""Grouping words with their spelling variants: those that differ by one letter.

Letters are dealt into groups, and a word is described by how many of its letters lie in each
group. One inserted, deleted or replaced letter raises at most one of these counts by one and
lowers at most one by one. So words are arranged in a trie by their successive counts, and a
search walks it depth first with a budget: one letter of surplus and one of deficit. It leaves a
branch as soon as the budget is spent, and checks the words at the leaves it reaches.

The trie's first levels are dealt to tasks. Each word visits the few subtrees that its budget can
reach; the more words there are, the more levels are dealt, so a task's part stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cinerank.llm.components import settle

# Letter groups, that is levels of the trie. Frequent letters come first, each in a group of its
# own, so that the first levels already part most words.
GROUPS = 16
_LETTERS = "eiantsorldhucmpgbfvwykjqxz"
# About so many words form a subtree of their own.
SUBTREE_WORDS = 2_000
# A branch is compared at once when it has at most so many pairs of a word and a visitor.
SMALL = 4_096
# Letters at either end of two words that are compared for many pairs at once.
END = 16


def split_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts, A-Z as a-z; null texts have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(
        F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for the words that are long and frequent enough to be judged."""
    return (words.where(F.char_length("word") >= least_letters).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each word lie in each group."""
    sizes = np.array([len(x) for x in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    group = np.arange(256) % GROUPS
    group[[ord(x) for x in _LETTERS]] = np.arange(len(_LETTERS)) % GROUPS
    return np.bincount(owner * GROUPS + group[letters % 256], minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's length, first letters and last letters (backwards), padded with zeros."""
    first, last = (np.array([x[::way][:END] for x in words], f"U{END}").view(np.uint32).reshape(-1, END)
                   for way in (1, -1))
    return np.array([len(x) for x in words], np.int64), first, last


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def near_words(words: list[str], visitors: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs (word, visitor) of places in both lists whose words are one letter apart."""
    if not words or not visitors:
        return
    counts, asked = letter_counts(words), letter_counts(visitors)
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    ends, asked_ends = _ends(words), _ends(visitors)
    # Level, first and last word of the branch, visitors with what they have spent so far.
    none = np.zeros(len(visitors), np.int64)
    branches = [(0, 0, len(words), np.arange(len(visitors)), none, none)]
    while branches:
        level, first, end, who, surplus, deficit = branches.pop()
        if level == GROUPS or (end - first) * len(who) <= SMALL:
            apart = counts[first:end, None, level:] - asked[None, who, level:]
            fits = ((surplus + np.maximum(apart, 0).sum(axis=2) <= 1)
                    & (deficit + np.maximum(-apart, 0).sum(axis=2) <= 1))
            word, visitor = np.nonzero(fits)
            word, visitor = order[first + word], who[visitor]
            # Near words agree but for one letter, counted from both ends.
            agree = -np.maximum(ends[0][word], asked_ends[0][visitor])
            for own, other in zip(ends[1:], asked_ends[1:]):
                differ = own[word] != other[visitor]
                agree += np.where(differ.any(axis=1), differ.argmax(axis=1), 2 ** 31)
            for a, b in zip(word[agree >= -1], visitor[agree >= -1]):
                if one_letter_apart(words[a], visitors[b]):
                    yield a, b
            continue
        values, starts = np.unique(counts[first:end, level], return_index=True)
        for value, a, b in zip(values, starts, [*starts[1:], end - first]):
            apart = value - asked[who, level]
            more, less = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
            left = (more <= 1) & (less <= 1)
            if left.any():
                branches.append((level + 1, first + a, first + b, who[left], more[left], less[left]))


def _near_pairs(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words one letter apart, in both directions."""
    levels = min(GROUPS, max(1, math.ceil(math.log(max(counts.count() / SUBTREE_WORDS, 1), 3))))
    # What the first counts of near words may differ by: at most one up and one down.
    unit = np.vstack([np.zeros(levels, int), np.eye(levels, dtype=int)])
    moves = np.unique((unit[:, None] - unit[None]).reshape(-1, levels), axis=0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = letter_counts(batch.column("word").to_pylist())[:, :levels]
            for move in moves:
                there = own + move
                rows = pa.array(np.flatnonzero((there >= 0).all(axis=1)))
                trees = pa.array([x.tobytes() for x in there.astype(np.int32)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [trees.take(rows), batch.column("word").take(rows), batch.column("n").take(rows),
                     pa.array(np.full(len(rows), not move.any()))], names=["tree", "word", "n", "home"])

    def search(rows: pa.Table) -> pa.Table:
        home = rows.filter(rows.column("home"))
        words, visitors = home.column("word").to_pylist(), rows.column("word").to_pylist()
        pairs = np.array(list(near_words(words, visitors)), np.int64).reshape(-1, 2)
        near, word = pa.array(pairs[:, 0]), pa.array(pairs[:, 1])
        return pa.table({"word": rows.column("word").take(word), "near": home.column("word").take(near),
                         "near_n": home.column("n").take(near)})

    dealt = counts.select("word", "n").mapInArrow(deal, "tree binary, word string, n long, home boolean")
    return dealt.groupBy("tree").applyInArrow(search, "word string, near string, near_n long")


def group_variants(counts: DataFrame) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to a table of distinct words and their counts.

    Two words are near if they are one letter apart; ``n_near`` counts a word's near words. Its
    ``form`` is the most frequent of them (of equals the first in code-point order), provided it
    is at least twice as frequent as the word; ``form_n`` is how often that one occurs. ``root``
    is where the forms lead to in the end, the word itself if it has none. Rows whose word or count is
    null are left out; other columns are ignored; an empty table gives an empty result.
    """
    counts = settle(counts.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL"))
    best = _near_pairs(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("near_n").alias("most"),
        F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("best"))
    clear = F.col("most") >= 2 * F.col("n")
    table = settle(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("best")).alias("form"), F.when(clear, F.col("most")).alias("form_n")))
    # Every pass doubles the steps taken; counts double with each step, so a few passes suffice.
    roots = table.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "next")
        moved = settle(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
