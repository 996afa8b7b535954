"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source is to be taken ``target / size of the source`` times on average.
The whole part of that is taken for sure; the rest is an inclusion probability. The cube
method turns the probabilities into decisions without disturbing two totals, words and
documents: as long as three probabilities are open, some change of them leaves both totals
as they are, and it is followed until one of them becomes 0 or 1.

Each task moves the documents of one chunk of a source until two of them are open at most.
Those of all chunks meet in further passes of the same kind, each thousands of times smaller.
The last few are decided so that the words come nearest to the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cinerank.llm.components import settle
from cinerank.llm.texts import WORD_PATTERN, read_table

CHUNK_ROWS = 10_000
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3


def share_out(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
              most: float = MOST_COPIES) -> dict[str | None, float]:
    """Each source's part of all words, by weight, at most ``most`` times its own size.

    Sources take the weights in turn, in code point order, null last. What a source can't
    take is shared out again among the others, until none is above its limit.
    """
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(names)
    while free:
        unit = left / sum(weight[x] for x in free)
        full = {x for x in free if unit * weight[x] > most * sizes[x]}
        if not full:
            return targets | {x: unit * weight[x] for x in free}
        targets |= {x: float(most * sizes[x]) for x in full}
        left -= sum(targets[x] for x in full)
        free -= full
    return targets


def _fly(chances: np.ndarray, sizes: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay open; with ``land``, these are decided too, and up to three decisions are
    turned round where that brings the words nearer to what the chances promised.
    """
    rng = random.Random(seed)
    meant = float(chances @ sizes)
    free = np.flatnonzero((chances > 0) & (chances < 1))
    chances, sizes = chances.tolist(), sizes.tolist()
    active: list[int] = []
    for k, chance in enumerate(chances):
        if not 0.0 < chance < 1.0:
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = (sizes[x] for x in active)
        move = (b - c, c - a, a - b) if (a != b or b != c) else (1, -1, 0)
        up = min((1 - chances[x]) / m if m > 0 else chances[x] / -m for x, m in zip(active, move) if m)
        down = min(chances[x] / m if m > 0 else (1 - chances[x]) / -m for x, m in zip(active, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for x, m in zip(active, move):
            chances[x] += step * m
            if chances[x] < 1e-9 or chances[x] > 1 - 1e-9:
                chances[x] = float(round(chances[x]))
        active = [x for x in active if 0.0 < chances[x] < 1.0]
    result = np.array(chances)
    if not land or not len(free):
        return result
    result[active] = np.round(result[active])
    for _ in range(3):
        off = float(result @ sizes) - meant
        turned = off + np.where(result[free] > 0, -1, 1) * np.array(sizes)[free]
        best = int(np.argmin(np.abs(turned)))
        if abs(turned[best]) >= abs(off):
            break
        result[free[best]] = 1 - result[free[best]]
    return result


def mix_sources(rows: DataFrame, weights: Sequence[float] = WEIGHTS,
                most: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """Decide how often each row is taken; needs ``source`` and ``size`` (words).

    Returns the rows with new columns ``source_size``, ``target`` (both the source's) and
    ``copies``. A null size counts as 0; null is a source of its own. The result depends on
    the rows alone, not on how they are partitioned; rows that are the same in all columns
    share one lot only in that they may be swapped. Sources without words are never taken.
    One row per source reaches the driver.
    """
    rows = settle(rows.drop("source_size", "target", "copies", "_chance", "_lot", "_chunk")
                  .withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0))))
    names = rows.columns
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = share_out({x.source: x["size"] for x in found}, weights, most)
    plan = rows.sparkSession.createDataFrame(
        [(x.source, x["size"], targets[x.source], -(-x.n // CHUNK_ROWS)) for x in found],
        T.StructType([T.StructField("_source", rows.schema["source"].dataType),
                      T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
                      T.StructField("_chunks", T.LongType())]))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Equal rows get different lots by chance only where they fall into one task; they are
    # the same document, so it doesn't matter which of them is taken.
    state = (rows.join(plan, rows["source"].eqNullSafe(plan["_source"])).drop("_source")
             .withColumn("copies", F.floor(rate).cast("long"))
             .withColumn("_chance", rate - F.floor(rate))
             .withColumn("_lot", F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in names)))
             .withColumn("_chunk", F.pmod("_lot", "_chunks")))
    chunks = max((-(-x.n // CHUNK_ROWS) for x in found), default=1)

    def pass_over(frame: DataFrame, land: bool) -> DataFrame:
        def fly(key: tuple, table: pa.Table) -> pa.Table:
            table = table.sort_by([("_lot", "ascending"), ("size", "ascending")])
            lots = table.column("_lot").to_numpy()
            chances = _fly(table.column("_chance").to_numpy(), table.column("size").to_numpy(),
                           int(lots[0]) ^ seed, land)
            return table.set_column(table.schema.get_field_index("_chance"), "_chance", pa.array(chances))
        return frame.groupBy("source", "_chunk").applyInArrow(fly, frame.schema)

    decided = None
    while chunks > 1:
        state = settle(pass_over(state, land=False))
        closed = state.where("_chance IN (0, 1)")
        decided = closed if decided is None else decided.union(closed)
        chunks = -(-2 * chunks // CHUNK_ROWS)
        state = (state.where("_chance NOT IN (0, 1)")
                 .withColumn("_chunk", F.pmod(F.shiftright("_lot", 20), F.lit(chunks))))
    last = pass_over(state, land=True)
    return (last if decided is None else decided.union(last)).select(
        *(F.col(f"`{c}`") for c in names), "source_size", "target",
        (F.col("copies") + F.col("_chance").cast("long")).alias("copies"))


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "source")
