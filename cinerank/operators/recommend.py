"""Recommendations: candidate rules and top-k by predicted score.

Candidates are the *eligible* items (in the catalog, at least ``min_ratings`` current
ratings) that have an item vector. By default items the user already rated are removed;
``exclude_seen=False`` keeps them (the permissive rule, under which a user's own items
can be recommended back). Scores are dot products of factor vectors, never
clipped; order is score descending, then item id ascending.

For one user the whole job is a few joins and a bounded top-k. For every account, the
scoring runs in ``operators.topk`` inside ``mapInArrow`` tasks:

* Eligible item vectors whose size is proven below ``broadcast_bytes`` are collected
  once, broadcast to every executor, and each task scores its share of the users
  against them: no shuffle of items, no replication of users.
* Beyond that bound, items are cut into hash blocks, each measured to be below the
  bound, and scored in one pass per block the same way; a windowed top-k per user
  merges the passes' k best.

A user's rated items travel as a list per user and block, bounded by the block size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.vectors import dot, is_well_formed
from cinerank.operators.catalog import ITEM_STATS_CTE_SQL, TOP_K, rank_top_k
from cinerank.operators.ratings import PAIR
from cinerank.operators.scoring import dot_sql, factor_side
from cinerank.operators.topk import ItemBlocks, bounded_top_k, pruned_top_k
from cinerank.session import checkpoint_root, task_slots

# Largest block of item vectors (bytes of float64 values) broadcast to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024
# Users that a task scores together: among more of them, each has more that are alike.
USERS_AT_ONCE = 50_000

OUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def candidate_items(current: DataFrame, user_id: int) -> DataFrame:
    """Items rated by anyone other than the user (the permissive candidate rule)."""
    return current.where(F.col("user_id") != F.lit(user_id)).select("item_id").distinct()


def seen_items(current: DataFrame, user_id: int) -> DataFrame:
    return current.where(F.col("user_id") == F.lit(user_id)).select("item_id")


def unseen_pairs(eligible: DataFrame, current: DataFrame, user_id: int) -> DataFrame:
    """The user paired with every eligible item the user has no current rating for."""
    return (eligible.select("item_id").join(seen_items(current, user_id), "item_id", "left_anti")
            .select(F.lit(user_id).cast("long").alias("user_id"), "item_id"))


def item_vectors(eligible: DataFrame, factors: DataFrame) -> DataFrame:
    """Eligible items with a usable vector: (item_id, item_vec, title, n_ratings)."""
    return (eligible.join(factor_side(factors, "item", "item_id"), "item_id")
            .where(is_well_formed(F.col("item_vec"))))


def user_vectors(users: DataFrame, factors: DataFrame) -> DataFrame:
    return (users.select("user_id").distinct()
            .join(factor_side(factors, "user", "user_id"), "user_id")
            .where(is_well_formed(F.col("user_vec"))))


def recommend_user(user_id: int, eligible: DataFrame, current: DataFrame, factors: DataFrame,
                   k: int = TOP_K, exclude_seen: bool = True) -> DataFrame:
    """Top-k (position, item_id, title, score, n_ratings) for one user.

    The user's vector (``rank`` floats, one row) is fetched once and enters the plan as
    a literal, so the candidates are scored by a projection: no join with the user.
    """
    items = item_vectors(eligible, factors)
    if exclude_seen:
        items = items.join(seen_items(current, user_id), "item_id", "left_anti")
    found = (factor_side(factors, "user", "user_id")
             .where((F.col("user_id") == F.lit(user_id)) & is_well_formed(F.col("user_vec")))
             .select("user_vec").limit(1).collect())
    if found:
        vec = F.array(*[F.lit(float(x)).cast("float") for x in found[0]["user_vec"]])
    else:
        vec = F.lit(None).cast("array<float>")   # no usable vector: no recommendations
    scored = (items.withColumn("score", dot(vec, F.col("item_vec")))
              .where(F.col("score").isNotNull()))
    return rank_top_k(scored, k, "score").select(
        F.col("position").cast("int"), "item_id", "title", "score", "n_ratings")


def recommend_users(spark: SparkSession, users: DataFrame, eligible: DataFrame,
                    current: DataFrame, factors: DataFrame, k: int = TOP_K,
                    exclude_seen: bool = True, approx: bool = False,
                    broadcast_bytes: int = BROADCAST_BYTES,
                    item_block: int | None = None) -> DataFrame:
    """(user_id, position, item_id, score): top-k eligible items for every user.

    ``users`` needs a ``user_id`` column (accounts); users without a usable vector get
    no rows. Of ``current`` only the pairs count, and repeated ones do no harm. Item vectors are scored in blocks of at most ``item_block`` items (by
    default as many as fit in ``broadcast_bytes``); each block is measured before it is
    collected and broadcast, so no unbounded data passes through the driver.
    """
    items = item_vectors(eligible, factors).select("item_id", "item_vec").persist()
    uvec = user_vectors(users, factors)
    stats = items.agg(F.count(F.lit(1)).alias("n"),
                      F.max(F.size("item_vec")).alias("r")).collect()[0]
    n_items, rank = int(stats["n"]), max(1, int(stats["r"] or 0))
    if n_items == 0:
        items.unpersist()
        return spark.createDataFrame([], OUT_SCHEMA)
    cap = item_block or max(1, broadcast_bytes // (rank * 8))
    if n_items <= cap:
        table = items.toArrow()
        items.unpersist()
        return _score_pass(spark, uvec, table, current if exclude_seen else None, k, approx)
    return _multi_pass(spark, uvec, items, current if exclude_seen else None, k, approx, cap)


OUT_ARROW = pa.schema([("user_id", pa.int64()), ("position", pa.int32()),
                       ("item_id", pa.int64()), ("score", pa.float64())])


def _item_blocks(items_t: pa.Table) -> dict[int, tuple[np.ndarray, ItemBlocks]]:
    """Item vectors of one Arrow table as {length: (sorted ids, blocks of float64 vectors)}."""
    items_t = items_t.sort_by("item_id")
    ids = items_t.column("item_id").to_numpy()
    col = items_t.column("item_vec").combine_chunks()
    rows, vals = _list_rows(col)
    lens = np.bincount(rows, minlength=len(ids))
    starts = np.concatenate([[0], np.cumsum(lens)[:-1]]) if len(lens) else lens
    blocks = {}
    for n in np.unique(lens):
        sel = np.nonzero(lens == n)[0]
        blocks[int(n)] = (ids[sel].astype(np.int64),
                          ItemBlocks(vals[starts[sel][:, None] + np.arange(n)].astype(np.float64)))
    return blocks


def _list_rows(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row index, value) pairs of an Arrow list column; null lists have no values."""
    lens = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(col).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(col)), lens), values


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together up to about ``USERS_AT_ONCE`` users or ten times as many rated items."""
    held, rows, values = [], 0, 0
    for rb in batches:
        held.append(rb)
        rows += rb.num_rows
        values += len(rb.column("seen").flatten()) if "seen" in rb.schema.names else 0
        if rows >= USERS_AT_ONCE or values >= 10 * USERS_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows, values = [], 0, 0
    if rows:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _score_arrow(rb: pa.RecordBatch, blocks: dict, k: int, approx: bool):
    """Score one Arrow batch of users against the broadcast item blocks, vectorised."""
    uid = rb.column("user_id").to_numpy(zero_copy_only=False)
    vec_rows, vec_vals = _list_rows(rb.column("user_vec"))
    lens = np.bincount(vec_rows, minlength=len(uid))
    if "seen" in rb.schema.names:
        seen_rows, seen_ids = _list_rows(rb.column("seen"))
    else:
        seen_rows, seen_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(lens)[:-1]]) if len(lens) else lens
    for n in np.unique(lens):
        if int(n) not in blocks:
            continue
        ids, items = blocks[int(n)]
        rows = np.nonzero(lens == n)[0]
        U = vec_vals[starts[rows][:, None] + np.arange(n)].astype(np.float64)
        local = np.full(len(uid), -1)
        local[rows] = np.arange(len(rows))
        keep = local[seen_rows] >= 0
        sr, sv = local[seen_rows[keep]], seen_ids[keep]
        pos = np.minimum(np.searchsorted(ids, sv), len(ids) - 1)
        hit = ids[pos] == sv
        top_k = pruned_top_k if approx else bounded_top_k
        r, c, sc, p = top_k(U, items, k, sr[hit], pos[hit])
        yield pa.RecordBatch.from_arrays(
            [pa.array(uid[rows][r], pa.int64()), pa.array(p.astype(np.int32), pa.int32()),
             pa.array(ids[c], pa.int64()), pa.array(sc, pa.float64())],
            names=["user_id", "position", "item_id", "score"])


def _score_pass(spark: SparkSession, users: DataFrame, table: pa.Table,
                current: DataFrame | None, k: int, approx: bool,
                seen_lists: DataFrame | None = None) -> DataFrame:
    """Score every user against one collected, size-checked block of item vectors.

    The block is shipped once to every executor as a broadcast variable. The users'
    rated items among the block's ids arrive as one list per user (at most the block's
    size), joined on the user id.
    """
    blocks = _item_blocks(table)
    bc = spark.sparkContext.broadcast(blocks)
    if seen_lists is None and current is not None:
        ids = spark.createDataFrame(table.select(["item_id"]).to_pandas(), "item_id long")
        seen = current.select(*PAIR).join(F.broadcast(ids), "item_id", "left_semi")
        seen_lists = seen.groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
    if seen_lists is not None:
        users = users.join(seen_lists.select("user_id", "seen"), "user_id", "left")

    def score(batches):
        blk = bc.value
        for rb in _gathered(batches):
            yield from _score_arrow(rb, blk, k, approx)

    # Scoring is the heavy step: spread users over all task slots by hash, whatever the
    # layout of the files they came from. Dealt by the plain id, they would stay in the join's
    # partitions, which Spark merges into a few large ones.
    return users.repartition(task_slots(spark), F.xxhash64("user_id")).mapInArrow(score, OUT_SCHEMA)


def _multi_pass(spark: SparkSession, uvec: DataFrame, items: DataFrame,
                current: DataFrame | None, k: int, approx: bool, cap: int) -> DataFrame:
    """Items too many for one broadcast: one scoring pass per hash block of items.

    Each block is counted before it is collected, and split further if it exceeds the
    cap. Users are scored in every pass; their joined vectors come from one shuffle that
    all passes reuse. The passes' k best per user are merged by a per-user window.
    """
    n_blocks = max(2, math.ceil(2 * items.count() / cap))
    while True:
        block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int")
        sizes = items.groupBy(block.alias("block")).count().collect()
        if max(r["count"] for r in sizes) <= cap:
            break
        n_blocks *= 2
    items_b = items.withColumn("block", block)
    # Every pass reads the users and their rated items: compute both once and cut the
    # lineage into the shared checkpoint folder, so a lost executor costs one pass at most.
    checkpoint_root(spark)
    uvec = uvec.repartition(task_slots(spark), "user_id").checkpoint()
    seen_b = None
    if current is not None:
        seen_b = (current.select(*PAIR)
                  .join(items_b.select("item_id", "block"), "item_id", "left_semi")
                  .withColumn("block", block)
                  .groupBy("user_id", "block").agg(F.collect_list("item_id").alias("seen"))
                  .checkpoint())
    passes = []
    for b in sorted(r["block"] for r in sizes):
        table = items_b.where(F.col("block") == b).select("item_id", "item_vec").toArrow()
        lists = None if seen_b is None else seen_b.where(F.col("block") == b)
        passes.append(_score_pass(spark, uvec, table, None, k, approx, seen_lists=lists))
    items.unpersist()
    merged = passes[0]
    for p in passes[1:]:
        merged = merged.unionByName(p)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (merged.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("user_id", "position", "item_id", "score"))


def recommendation_coverage(recs: DataFrame, items: DataFrame) -> DataFrame:
    """Per candidate item: how many users' lists hold it, and how many at position 1."""
    per_item = recs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count(F.when(F.col("position") == 1, 1)).alias("n_top1"))
    return (items.select("item_id").join(per_item, "item_id", "left")
            .select("item_id", F.coalesce("n_users", F.lit(0)).alias("n_users"),
                    F.coalesce("n_top1", F.lit(0)).alias("n_top1")))


# DuckDB SQL: eligible items with vectors and the users to serve, shared below.
RECS_CTE_SQL = ITEM_STATS_CTE_SQL + f""",
uf AS (SELECT DISTINCT id, features FROM factors WHERE side = 'user'),
itf AS (SELECT DISTINCT id, features FROM factors WHERE side = 'item'),
cand AS (SELECT e.item_id, e.title, e.n_ratings, itf.features AS ivec
         FROM eligible e JOIN itf ON itf.id = e.item_id),
served AS (SELECT a.user_id, uf.features AS uvec
           FROM (SELECT DISTINCT user_id FROM accounts) a JOIN uf ON uf.id = a.user_id),
scored AS (
  SELECT s.user_id, c.item_id, c.title, c.n_ratings,
         {dot_sql('s.uvec', 'c.ivec', 8)} AS score,
         EXISTS (SELECT 1 FROM current_ratings r
                 WHERE r.user_id = s.user_id AND r.item_id = c.item_id) AS seen
  FROM served s, cand c)
"""

CANDIDATE_ITEMS_SQL = ITEM_STATS_CTE_SQL + """
SELECT DISTINCT item_id FROM current_ratings WHERE user_id <> 1
"""

UNSEEN_PAIRS_SQL = ITEM_STATS_CTE_SQL + """
SELECT CAST(1 AS BIGINT) AS user_id, item_id FROM eligible
WHERE item_id NOT IN (SELECT item_id FROM current_ratings WHERE user_id = 1)
"""


def _users_top_sql(exclude_seen: bool) -> str:
    where = "WHERE NOT seen AND score IS NOT NULL" if exclude_seen else "WHERE score IS NOT NULL"
    return RECS_CTE_SQL + f"""
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, score FROM (
  SELECT user_id, item_id, score,
         row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
  FROM scored {where}) t
WHERE position <= 10
"""


def _user_top_sql(exclude_seen: bool) -> str:
    where = "AND NOT seen" if exclude_seen else ""
    return RECS_CTE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS position,
       item_id, title, score, n_ratings
FROM scored WHERE user_id = 1 AND score IS NOT NULL {where}
ORDER BY score DESC, item_id LIMIT 10
"""


RECOMMEND_USERS_SQL = _users_top_sql(True)
RECOMMEND_USERS_INCLUDING_SEEN_SQL = _users_top_sql(False)
RECOMMEND_USER_SQL = _user_top_sql(True)
RECOMMEND_USER_INCLUDING_SEEN_SQL = _user_top_sql(False)

RECOMMENDATION_COVERAGE_SQL = (
    RECS_CTE_SQL + """,
recs AS (
  SELECT user_id, item_id, position FROM (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
    FROM scored WHERE NOT seen AND score IS NOT NULL) t
  WHERE position <= 10)
SELECT c.item_id, count(r.user_id) AS n_users, count(r.user_id) FILTER (WHERE r.position = 1) AS n_top1
FROM cand c LEFT JOIN recs r USING (item_id)
GROUP BY c.item_id
""")
