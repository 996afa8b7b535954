"""Hold-out evaluation of a factor model.

The split is a seeded hash of the pair, not ``randomSplit``: a pair's side never depends
on partitioning, row order or other rows, so the same split is reproduced by every job,
engine and rerun. A predicted score is the dot product of the user's and the item's
factor vectors; pairs lacking a vector are not scored and leave the error, but are still
counted in ``n_test`` so that coverage is visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot, prefix
from cinerank.operators.ratings import CURRENT_RATINGS_SQL, PAIR

SEED = 42
TRAIN_BUCKETS = 8  # buckets 0..7 of 10 are training: an 80/20 split


def split_bucket(seed: int = SEED) -> F.Column:
    h = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                                      F.col("item_id").cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("bigint") % 10


def holdout_split(current: DataFrame, seed: int = SEED) -> DataFrame:
    """Current ratings with ``is_train`` (hash bucket below 8)."""
    return current.select(*PAIR, "rating", "rated_at",
                          (split_bucket(seed) < TRAIN_BUCKETS).alias("is_train"))


def factor_side(factors: DataFrame, side: str, key: str) -> DataFrame:
    """The vectors of one side as (key, features).

    A factor table holds one row per (side, id), so this is a filter and a projection;
    no shuffle of the (large) user side is needed before it is joined.
    """
    return (factors.where(F.col("side") == side)
            .select(F.col("id").alias(key), F.col("features").alias(f"{side}_vec")))


def score_pairs(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """(user_id, item_id, score) for the pairs that both sides have vectors for."""
    users = factor_side(factors, "user", "user_id")
    items = factor_side(factors, "item", "item_id")
    return (pairs.select(*PAIR).join(users, "user_id").join(items, "item_id")
            .select(*PAIR, dot(F.col("user_vec"), F.col("item_vec")).alias("score"))
            .where(F.col("score").isNotNull()))


def with_scores(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """``pairs`` with a ``score`` column, null where a vector is missing or unusable.

    The vectors are left-joined onto the pairs, so every pair is kept and scored in the
    same pass, without joining the scores back to the pairs afterwards.
    """
    users = factor_side(factors, "user", "user_id")
    items = factor_side(factors, "item", "item_id")
    return (pairs.join(users, "user_id", "left").join(items, "item_id", "left")
            .withColumn("score", dot(F.col("user_vec"), F.col("item_vec")))
            .drop("user_vec", "item_vec"))


def _rmse_aggs(rating: str, score: str) -> list[F.Column]:
    err = F.col(rating) - F.col(score)
    return [F.count(F.lit(1)).alias("n_test"),
            F.count(F.col(score)).alias("n_scored"),
            F.sqrt(F.avg(err * err)).alias("rmse")]


def holdout_rmse(split: DataFrame, factors: DataFrame) -> DataFrame:
    """One row: hold-out size, how many were scored, and the RMSE over those."""
    test = split.where(~F.col("is_train")).select(*PAIR, "rating")
    return with_scores(test, factors).agg(*_rmse_aggs("rating", "score"))


def mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """Error of predicting the training mean for every hold-out rating.

    One pass: the hold-out sums of r and r^2 and the training mean combine as
    sum((r - m)^2) = sum(r^2) - 2 m sum(r) + n m^2, so no join with the mean is needed.
    """
    train, test = F.col("is_train"), ~F.col("is_train")
    r = F.col("rating")
    sums = split.agg(
        F.avg(F.when(train, r)).alias("train_mean"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.sum(F.when(test, r)).alias("s1"),
        F.sum(F.when(test, r * r)).alias("s2"))
    m, n = F.col("train_mean"), F.col("n_test")
    sse = F.col("s2") - 2 * m * F.col("s1") + n * m * m
    return sums.select("train_mean", "n_test",
                       F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n)).alias("rmse"))


ACTIVITY_BUCKETS = [(0, 4, "0-4"), (5, 19, "5-19"), (20, 99, "20-99"), (100, None, "100+")]


def activity_bucket(n: F.Column) -> F.Column:
    expr = None
    for lo, hi, label in ACTIVITY_BUCKETS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rmse_by_activity(split: DataFrame, factors: DataFrame) -> DataFrame:
    """Hold-out error by the user's number of training ratings."""
    activity = (split.where(F.col("is_train")).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_train")))
    test = split.where(~F.col("is_train")).select(*PAIR, "rating")
    scored = (with_scores(test, factors)
              .join(activity, "user_id", "left")
              .withColumn("activity_bucket",
                          activity_bucket(F.coalesce(F.col("n_train"), F.lit(0)))))
    return scored.groupBy("activity_bucket").agg(*_rmse_aggs("rating", "score"))


def tuning_from_prefixes(split: DataFrame, factors: DataFrame,
                         ranks: tuple[int, ...] = (2, 4, 8)) -> DataFrame:
    """A tuning table (rank, rmse, n_scored) from the leading elements of each vector.

    The hold-out pairs are joined with their vectors once; every rank's score is a dot
    product over a prefix of the same arrays, and one aggregation fills all ranks.
    """
    test = split.where(~F.col("is_train"))
    users = factor_side(factors, "user", "user_id")
    items = factor_side(factors, "item", "item_id")
    vecs = test.join(users, "user_id", "left").join(items, "item_id", "left")
    aggs = []
    for r in ranks:
        s = dot(prefix(F.col("user_vec"), r), prefix(F.col("item_vec"), r))
        err = F.col("rating") - s
        aggs += [F.count(s).alias(f"n{r}"), F.sqrt(F.avg(err * err)).alias(f"e{r}")]
    wide = vecs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r).cast("int").alias("rank"), F.col(f"e{r}").alias("rmse"),
                              F.col(f"n{r}").alias("n_scored")) for r in ranks])
    return wide.select(F.inline(rows))


def mark_best(tuning: DataFrame) -> DataFrame:
    """Add ``is_best``: the lowest non-null rmse, ties to the smaller rank.

    The tuning table has one row per tried rank (a handful), so the window over it is a
    single tiny partition.
    """
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("rank").asc())
    return (tuning.withColumn("_pos", F.row_number().over(w))
            .withColumn("is_best", (F.col("_pos") == 1) & F.col("rmse").isNotNull())
            .select(F.col("rank").cast("int"), "rmse", F.col("n_scored").cast("long"), "is_best"))


# DuckDB SQL: the hash split, shared by the statements below (used by the tests).
HOLDOUT_SPLIT_CTE_SQL = CURRENT_RATINGS_SQL + """,
split AS (
  SELECT user_id, item_id, rating, rated_at,
         CAST(concat('0x', substr(md5(concat('42:', user_id, ':', item_id)), 1, 8)) AS BIGINT)
           % 10 < 8 AS is_train
  FROM current_ratings),
uf AS (SELECT DISTINCT id, features FROM factors WHERE side = 'user'),
itf AS (SELECT DISTINCT id, features FROM factors WHERE side = 'item')
"""

HOLDOUT_SPLIT_SQL = HOLDOUT_SPLIT_CTE_SQL + "SELECT * FROM split"


def dot_sql(u: str, v: str, n: int) -> str:
    terms = " + ".join(f"CAST({u}[{i}] AS DOUBLE) * CAST({v}[{i}] AS DOUBLE)"
                       for i in range(1, n + 1))
    return f"(CASE WHEN len({u}) = {n} AND len({v}) = {n} THEN {terms} END)"


SCORE_PAIRS_SQL = HOLDOUT_SPLIT_CTE_SQL + f"""
SELECT s.user_id, s.item_id, {dot_sql('uf.features', 'itf.features', 8)} AS score
FROM split s JOIN uf ON uf.id = s.user_id JOIN itf ON itf.id = s.item_id
WHERE NOT s.is_train
"""

HOLDOUT_RMSE_SQL = HOLDOUT_SPLIT_CTE_SQL + f""",
sc AS (
  SELECT s.rating, {dot_sql('uf.features', 'itf.features', 8)} AS score
  FROM split s LEFT JOIN uf ON uf.id = s.user_id LEFT JOIN itf ON itf.id = s.item_id
  WHERE NOT s.is_train)
SELECT count(*) AS n_test, count(score) AS n_scored,
       sqrt(avg((rating - score) * (rating - score))) AS rmse
FROM sc
"""

MEAN_BASELINE_RMSE_SQL = HOLDOUT_SPLIT_CTE_SQL + """,
m AS (SELECT avg(rating) AS train_mean FROM split WHERE is_train)
SELECT m.train_mean, count(s.rating) AS n_test,
       sqrt(avg((s.rating - m.train_mean) * (s.rating - m.train_mean))) AS rmse
FROM m LEFT JOIN split s ON NOT s.is_train
GROUP BY m.train_mean
"""

RMSE_BY_ACTIVITY_SQL = HOLDOUT_SPLIT_CTE_SQL + f""",
act AS (SELECT user_id, count(*) AS n_train FROM split WHERE is_train GROUP BY user_id),
sc AS (
  SELECT s.rating, {dot_sql('uf.features', 'itf.features', 8)} AS score,
         coalesce(act.n_train, 0) AS n
  FROM split s LEFT JOIN uf ON uf.id = s.user_id LEFT JOIN itf ON itf.id = s.item_id
       LEFT JOIN act ON act.user_id = s.user_id
  WHERE NOT s.is_train)
SELECT CASE WHEN n <= 4 THEN '0-4' WHEN n <= 19 THEN '5-19' WHEN n <= 99 THEN '20-99'
            ELSE '100+' END AS activity_bucket,
       count(*) AS n_test, count(score) AS n_scored,
       sqrt(avg((rating - score) * (rating - score))) AS rmse
FROM sc GROUP BY 1
"""


def prefix_dot_sql(u: str, v: str, n: int) -> str:
    """The dot product of the first ``n`` elements, when both vectors have that many."""
    terms = " + ".join(f"CAST({u}[{i}] AS DOUBLE) * CAST({v}[{i}] AS DOUBLE)"
                       for i in range(1, n + 1))
    return f"(CASE WHEN len({u}) >= {n} AND len({v}) >= {n} THEN {terms} END)"


def _prefix_error_sql(r: int) -> str:
    return f"""e{r} AS (
  SELECT {r} AS rank, sqrt(avg((s.rating - sc) * (s.rating - sc))) AS rmse,
         count(sc) AS n_scored
  FROM (SELECT s.rating, {prefix_dot_sql('uf.features', 'itf.features', r)} AS sc
        FROM split s LEFT JOIN uf ON uf.id = s.user_id LEFT JOIN itf ON itf.id = s.item_id
        WHERE NOT s.is_train) s)"""


BEST_RANK_SQL = HOLDOUT_SPLIT_CTE_SQL + ",\n" + ",\n".join(
    _prefix_error_sql(r) for r in (2, 4, 8)) + """,
t AS (SELECT * FROM e2 UNION ALL SELECT * FROM e4 UNION ALL SELECT * FROM e8)
SELECT CAST(rank AS INTEGER) AS rank, rmse, n_scored,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse ASC NULLS LAST, rank) = 1 AS is_best
FROM t
"""
