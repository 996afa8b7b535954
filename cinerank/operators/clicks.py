"""Rating clicks and five-slot rating forms: validation, de-duplication and upserts.

The web tier posts one click per rating as raw text. A click is parsed into typed
(user_id, item_id, rating) and either accepted or rejected with a reason. Retried posts
repeat an event id with the same payload and are applied once.

Applying updates to the stored ratings follows one rule everywhere (batch, forms,
stream): per (user_id, item_id) the winning update replaces the stored row unless the
stored row has a time and (stored time, stored score) is greater than (update time,
update score). Because that rule is a ``max`` over an ordered key, applying the same
updates twice, in any order or batching, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.parse import is_blank, parse_id, parse_score, seconds_between, utc_date
from cinerank.operators.catalog import rank_top_k
from cinerank.operators.ratings import (CURRENT_RATINGS_SQL, PAIR, current_ratings, recency_key,
                                        valid_ratings)
from cinerank.operators.scoring import dot_sql

CLICK_COLUMNS = ["event_id", "user_ref", "item_id", "score", "sent_at", "received_at"]


# ----------------------------------------------------------------------------- clicks
def with_validation(events: DataFrame) -> DataFrame:
    """The clicks with typed ``user_id`` and ``rating`` and a ``reject_reason`` added."""
    user_id = parse_id(F.col("user_ref"))
    rating = parse_score(F.col("score"))
    return events.select(
        "*", user_id.alias("user_id"), rating.alias("rating"),
        F.when(user_id.isNull(), F.lit("bad_user"))
         .when(rating.isNull(), F.lit("bad_score")).alias("reject_reason"))


def rating_validation(events: DataFrame) -> DataFrame:
    """Every click with its typed fields and a reject reason (null when valid)."""
    return with_validation(events).select(
        "event_id", "user_id", "item_id", "rating", "sent_at", "received_at", "reject_reason")


def rejects_of(events: DataFrame) -> DataFrame:
    """Rejected clicks with their raw text and the reason."""
    return (with_validation(events).where(F.col("reject_reason").isNotNull())
            .select("event_id", "user_ref", "item_id", "score", "sent_at", "reject_reason"))


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event id: the copy received first, columns unchanged."""
    first = F.min(F.struct("received_at", "user_ref", "item_id", "score", "sent_at"))
    return (events.groupBy("event_id").agg(first.alias("c"))
            .select("event_id", "c.user_ref", "c.item_id", "c.score", "c.sent_at",
                    "c.received_at"))


def valid_clicks(events: DataFrame) -> DataFrame:
    """Accepted clicks, one per event id (the first received copy)."""
    return rating_validation(event_dedup(events)).where(F.col("reject_reason").isNull())


def rejected_clicks(events: DataFrame) -> DataFrame:
    """Rejected clicks, one per event id, raw text kept, with the reason."""
    return rejects_of(event_dedup(events))


def click_winners(clicks: DataFrame) -> DataFrame:
    """The winning click per pair: latest sent_at, then higher score, then larger id."""
    key = F.max(F.struct("sent_at", "rating", "event_id"))
    return (clicks.groupBy(*PAIR).agg(key.alias("w"))
            .select(*PAIR, F.col("w.rating").alias("rating"),
                    F.col("w.sent_at").alias("rated_at")))


# ---------------------------------------------------------------------------- upserts
def _stored_wins(s_time: Column, s_rating: Column, u_time: Column, u_rating: Column) -> Column:
    return s_time.isNotNull() & (F.struct(s_time, s_rating) > F.struct(u_time, u_rating))


def click_ratings(clicks: DataFrame) -> DataFrame:
    """Valid clicks in the form of ratings, dated by when they were sent."""
    return clicks.select(*PAIR, "rating", F.col("sent_at").alias("rated_at"))


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Ratings after the updates: one row per stored or updated pair.

    Both tables are aggregated together, so either may hold several rows of a pair: a raw
    history can be passed as it is, and is then read and shuffled once.
    """
    columns = [*PAIR, "rating", "rated_at"]
    return current_ratings(stored.select(columns).unionByName(updates.select(columns)))


def change_log(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Pairs whose row changed: insert or update, with the old and the new values.

    As in ``apply_updates``, both tables may hold several rows of a pair.
    """
    def side(rows: DataFrame, is_update: bool) -> DataFrame:
        return valid_ratings(rows).select(*PAIR, recency_key().alias("k"),
                                          F.lit(is_update).alias("is_update"))

    best = (side(stored, False).unionByName(side(updates, True)).groupBy(*PAIR)
            .agg(F.max(F.when(~F.col("is_update"), F.col("k"))).alias("old"),
                 F.max(F.when(F.col("is_update"), F.col("k"))).alias("new")))
    return best.where("new IS NOT NULL AND (old IS NULL OR new > old)").select(
        *PAIR, F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.col("old.score").alias("old_rating"), F.col("old.time").alias("old_rated_at"),
        F.col("new.score").alias("new_rating"), F.col("new.time").alias("new_rated_at"))


def stale_clicks(stored: DataFrame, clicks: DataFrame) -> DataFrame:
    """Valid clicks that a newer stored rating beats (late or out-of-order arrivals)."""
    s = stored.select(*PAIR, F.col("rating").alias("stored_rating"),
                      F.col("rated_at").alias("stored_rated_at"))
    return (clicks.join(s, PAIR)
            .where(_stored_wins(F.col("stored_rated_at"), F.col("stored_rating"),
                                F.col("sent_at"), F.col("rating")))
            .select("event_id", *PAIR, F.col("rating").alias("click_rating"), "sent_at",
                    "received_at", "stored_rating", "stored_rated_at"))


# ------------------------------------------------------------------------------ forms
SLOTS = 5


def rating_form_unpivot(forms: DataFrame) -> DataFrame:
    """One validated rating row per filled slot of a five-slot form."""
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"item{i}").alias("item"),
                               F.col(f"score{i}").alias("score"))
                      for i in range(1, SLOTS + 1)])
    long = forms.select("form_id", "user_ref", "submitted_at", F.inline(slots))
    long = long.where(~(is_blank(F.col("item")) & is_blank(F.col("score"))))
    user_id, item_id, rating = (parse_id(F.col("user_ref")), parse_id(F.col("item")),
                                parse_score(F.col("score")))
    return long.select(
        "form_id", F.col("slot").cast("int").alias("slot"), user_id.alias("user_id"),
        item_id.alias("item_id"), rating.alias("rating"), "submitted_at",
        F.when(user_id.isNull(), F.lit("bad_user"))
         .when(item_id.isNull(), F.lit("bad_item"))
         .when(rating.isNull(), F.lit("bad_score")).alias("reject_reason"))


def form_winners(slots: DataFrame) -> DataFrame:
    """The winning form slot per pair: latest submission, then higher slot, larger form."""
    key = F.max(F.struct("submitted_at", "slot", "form_id", "rating"))
    return (slots.where(F.col("reject_reason").isNull())
            .groupBy(*PAIR).agg(key.alias("w"))
            .select(*PAIR, F.col("w.rating").alias("rating"),
                    F.col("w.submitted_at").alias("rated_at")))


# --------------------------------------------------------------------------- reports
def event_lateness(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: rows, rows later than the limit, and the largest delay."""
    delay = seconds_between(F.col("received_at"), F.col("sent_at"))
    return (events.select(utc_date(F.col("received_at")).alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("n_late"),
                 F.max("delay").alias("max_delay_seconds")))


def popular_items(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k items with most valid clicks (distinct event ids), ties to the lower id.

    Counting is exact: a map-side partial count per item needs only one row per item and
    task to cross the shuffle, which is cheaper than any sketch of comparable accuracy.
    """
    counts = clicks.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_clicks"))
    return rank_top_k(counts, k, "n_clicks").select(
        F.col("position").cast("int"), "item_id", "n_clicks")


# DuckDB SQL: typed clicks, as the validation above defines them.
RATING_VALIDATION_SQL = """
WITH t AS (
  SELECT *, regexp_replace(user_ref, '^\\s+|\\s+$', '', 'g') AS u,
            regexp_replace(score, '^\\s+|\\s+$', '', 'g') AS s
  FROM rating_events),
p AS (
  SELECT *, CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
            CASE WHEN regexp_full_match(s, '[0-9]+(\\.[0-9]+)?')
                      AND TRY_CAST(s AS DOUBLE) BETWEEN 0.5 AND 5
                 THEN TRY_CAST(s AS DOUBLE) END AS rating
  FROM t)
SELECT event_id, user_id, item_id, rating, sent_at, received_at,
       CASE WHEN user_id IS NULL THEN 'bad_user' WHEN rating IS NULL THEN 'bad_score' END
         AS reject_reason
FROM p
"""

EVENT_DEDUP_SQL = """
SELECT event_id, user_ref, item_id, score, sent_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY received_at, user_ref NULLS FIRST, item_id NULLS FIRST,
                                        score NULLS FIRST, sent_at NULLS FIRST) AS rn
  FROM rating_events) WHERE rn = 1
"""

EVENT_LATENESS_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS max_delay_seconds
FROM rating_events GROUP BY 1
"""

# DuckDB SQL: current ratings, the accepted clicks and the winning click per pair.
UPSERT_CTE_SQL = CURRENT_RATINGS_SQL + """,
dedup AS (""" + EVENT_DEDUP_SQL + """),
checked AS (
  SELECT d.event_id, d.item_id, d.sent_at, d.received_at,
         CASE WHEN regexp_full_match(regexp_replace(d.user_ref, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(d.user_ref, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(d.score, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?')
                   AND TRY_CAST(regexp_replace(d.score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) BETWEEN 0.5 AND 5
              THEN TRY_CAST(regexp_replace(d.score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS rating
  FROM dedup d),
valid AS (SELECT * FROM checked WHERE user_id IS NOT NULL AND rating IS NOT NULL),
win AS (
  SELECT user_id, item_id, rating, sent_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY sent_at DESC, rating DESC, event_id DESC) AS rn
    FROM valid) t WHERE rn = 1),
merged AS (
  SELECT coalesce(s.user_id, w.user_id) AS user_id, coalesce(s.item_id, w.item_id) AS item_id,
         s.rating AS old_rating, s.rated_at AS old_rated_at,
         w.rating IS NOT NULL AND (s.rating IS NULL OR s.rated_at IS NULL
           OR NOT (s.rated_at > w.sent_at OR (s.rated_at = w.sent_at AND s.rating > w.rating)))
           AS took,
         w.rating AS upd_rating, w.sent_at AS upd_rated_at
  FROM current_ratings s FULL OUTER JOIN win w USING (user_id, item_id)),
after AS (
  SELECT user_id, item_id,
         CASE WHEN took THEN upd_rating ELSE old_rating END AS rating,
         CASE WHEN took THEN upd_rated_at ELSE old_rated_at END AS rated_at,
         old_rating, old_rated_at, took
  FROM merged)
"""

RATING_UPSERT_SQL = UPSERT_CTE_SQL + "SELECT user_id, item_id, rating, rated_at FROM after"

RATING_CHANGE_LOG_SQL = UPSERT_CTE_SQL + """
SELECT user_id, item_id, CASE WHEN old_rating IS NULL THEN 'insert' ELSE 'update' END AS change,
       old_rating, old_rated_at, rating AS new_rating, rated_at AS new_rated_at
FROM after
WHERE took AND (old_rating IS NULL OR old_rating IS DISTINCT FROM rating
                OR old_rated_at IS DISTINCT FROM rated_at)
"""

STALE_CLICKS_SQL = UPSERT_CTE_SQL + """
SELECT v.event_id, v.user_id, v.item_id, v.rating AS click_rating, v.sent_at, v.received_at,
       s.rating AS stored_rating, s.rated_at AS stored_rated_at
FROM valid v JOIN current_ratings s USING (user_id, item_id)
WHERE s.rated_at IS NOT NULL
  AND (s.rated_at > v.sent_at OR (s.rated_at = v.sent_at AND s.rating > v.rating))
"""

ITEM_STATS_AFTER_UPSERT_SQL = UPSERT_CTE_SQL + """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM after GROUP BY item_id
"""

APPROX_POPULAR_ITEMS_SQL = UPSERT_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_clicks DESC, item_id) AS INTEGER) AS position,
       item_id, n_clicks
FROM (SELECT item_id, count(*) AS n_clicks FROM valid GROUP BY item_id)
ORDER BY n_clicks DESC, item_id LIMIT 10
"""

HOURLY_RATING_ACTIVITY_SQL = UPSERT_CTE_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start, count(*) AS n_clicks,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM valid GROUP BY 1
"""

STREAM_REJECTS_SQL = """
WITH dedup AS (""" + EVENT_DEDUP_SQL + """),
r AS (""" + RATING_VALIDATION_SQL.replace("FROM rating_events", "FROM dedup") + """)
SELECT d.event_id, d.user_ref, d.item_id, d.score, d.sent_at, r.reject_reason
FROM dedup d JOIN r USING (event_id) WHERE r.reject_reason IS NOT NULL
"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

RATING_FORM_UNPIVOT_SQL = """
WITH slots AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT form_id, user_ref, submitted_at, {i} AS slot, item{i} AS item, score{i} AS score "
    "FROM rating_forms" for i in range(1, SLOTS + 1)) + f"""),
filled AS (
  SELECT * FROM slots
  WHERE NOT ((item IS NULL OR {_TRIM.format(c='item')} = '')
             AND (score IS NULL OR {_TRIM.format(c='score')} = ''))),
parsed AS (
  SELECT form_id, slot, submitted_at,
    CASE WHEN regexp_full_match({_TRIM.format(c='user_ref')}, '[0-9]+')
         THEN TRY_CAST({_TRIM.format(c='user_ref')} AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match({_TRIM.format(c='item')}, '[0-9]+')
         THEN TRY_CAST({_TRIM.format(c='item')} AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match({_TRIM.format(c='score')}, '[0-9]+(\\.[0-9]+)?')
              AND TRY_CAST({_TRIM.format(c='score')} AS DOUBLE) BETWEEN 0.5 AND 5
         THEN TRY_CAST({_TRIM.format(c='score')} AS DOUBLE) END AS rating
  FROM filled)
SELECT form_id, CAST(slot AS INTEGER) AS slot, user_id, item_id, rating, submitted_at,
       CASE WHEN user_id IS NULL THEN 'bad_user' WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_score' END AS reject_reason
FROM parsed
"""

FORM_RATINGS_UPSERT_SQL = CURRENT_RATINGS_SQL + """,
form_slots AS (""" + RATING_FORM_UNPIVOT_SQL + """),
win AS (
  SELECT user_id, item_id, rating, submitted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY submitted_at DESC, slot DESC, form_id DESC) AS rn
    FROM form_slots WHERE reject_reason IS NULL) t WHERE rn = 1),
merged AS (
  SELECT coalesce(s.user_id, w.user_id) AS user_id, coalesce(s.item_id, w.item_id) AS item_id,
         s.rating AS old_rating, s.rated_at AS old_rated_at,
         w.rating IS NOT NULL AND (s.rating IS NULL OR s.rated_at IS NULL
           OR NOT (s.rated_at > w.submitted_at
                   OR (s.rated_at = w.submitted_at AND s.rating > w.rating))) AS took,
         w.rating AS upd_rating, w.submitted_at AS upd_rated_at
  FROM current_ratings s FULL OUTER JOIN win w USING (user_id, item_id))
SELECT user_id, item_id,
       CASE WHEN took THEN upd_rating ELSE old_rating END AS rating,
       CASE WHEN took THEN upd_rated_at ELSE old_rated_at END AS rated_at
FROM merged
"""

STREAM_TOP_RATED_SQL = UPSERT_CTE_SQL + """,
st AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
       FROM after GROUP BY item_id),
el AS (SELECT s.item_id, m.title, s.n_ratings, s.avg_rating
       FROM st s JOIN movies m USING (item_id) WHERE s.n_ratings >= 20)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, item_id) AS INTEGER) AS position,
       item_id, title, avg_rating, n_ratings
FROM el ORDER BY avg_rating DESC, item_id LIMIT 10
"""

RECOMMEND_TOUCHED_USERS_SQL = UPSERT_CTE_SQL + """,
touched AS (
  SELECT DISTINCT user_id FROM after
  WHERE took AND (old_rating IS NULL OR old_rating IS DISTINCT FROM rating
                  OR old_rated_at IS DISTINCT FROM rated_at)),
st AS (SELECT item_id, count(*) AS n FROM after GROUP BY item_id),
cand AS (
  SELECT s.item_id, f.features AS ivec
  FROM st s JOIN movies m USING (item_id)
       JOIN (SELECT DISTINCT id, features FROM factors WHERE side = 'item') f ON f.id = s.item_id
  WHERE s.n >= 20),
served AS (
  SELECT t.user_id, f.features AS uvec FROM touched t
  JOIN (SELECT DISTINCT id, features FROM factors WHERE side = 'user') f ON f.id = t.user_id),
scored AS (
  SELECT s.user_id, c.item_id, """ + dot_sql("s.uvec", "c.ivec", 8) + """ AS score
  FROM served s, cand c
  WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.user_id = s.user_id AND a.item_id = c.item_id))
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, score FROM (
  SELECT user_id, item_id, score,
         row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
  FROM scored WHERE score IS NOT NULL) t
WHERE position <= 10
"""
