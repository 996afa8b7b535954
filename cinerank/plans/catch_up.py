"""Catching up on missed nights: the top-rated list as it stood after each of them.

Every night applies the clicks first received that day and the forms submitted that day to the
ratings that the night before left. Running a whole update per night would read all ratings as
often as nights were missed. But an update either replaces a rating or doesn't, whatever else
happens that night, so all nights are worked out together: each pair's updates, in the order of their
nights, give the changes of its rating, and these add up to every movie's statistics by night.

A run stores the ratings after its last night, and with them the date up to which they are complete.
The next run starts from there. Lists and ratings become current in a single commit, so a run
that stops half-way leaves everything as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cinerank.functions.parse import utc_date
from cinerank.operators import catalog, clicks
from cinerank.operators.ratings import PAIR, current_ratings, recency_key
from cinerank.plans.updates import RatingStore

LIST_SCHEMA = "night date, position int, item_id long, title string, avg_rating double, n_ratings long"


def _statistics(stored: DataFrame, updates: DataFrame, nights: list) -> DataFrame:
    """(item_id, night, n_ratings, avg_rating) after each of the ``nights``.

    ``stored`` holds one rating per pair, ``updates`` at most a few per pair with their night.
    """
    touched = stored.join(updates.select(*PAIR).distinct(), PAIR, "left_semi")
    steps = (updates.groupBy(*PAIR, "night").agg(F.max(recency_key()).alias("key"))
             .unionByName(touched.select(*PAIR, recency_key().alias("key")), allowMissingColumns=True))
    # The stored rating has no night and comes first.
    earlier = Window.partitionBy(*PAIR).orderBy("night").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("old", F.max("key").over(earlier)).where(
        "night IS NOT NULL AND (old IS NULL OR key > old)")
    changes = steps.groupBy("item_id", "night").agg(
        F.count(F.when(F.col("old").isNull(), 1)).alias("n"),
        F.sum(F.col("key.score") - F.coalesce("old.score", F.lit(0.0))).alias("total"))
    start = stored.groupBy("item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    so_far = Window.partitionBy("item_id").orderBy("night")
    known = changes.unionByName(start, allowMissingColumns=True).select(
        "item_id", "night", F.sum("n").over(so_far).alias("n_ratings"), F.sum("total").over(so_far).alias("total"),
        F.lead("night").over(so_far).alias("until"))
    # Statistics hold from their night until the movie's next change.
    valid = F.filter(F.array(*map(F.lit, nights)), lambda night: (
        (F.col("night").isNull() | (night >= F.col("night"))) & (F.col("until").isNull() | (night < F.col("until")))))
    return known.select("item_id", F.explode(valid).alias("night"), "n_ratings",
                        (F.col("total") / F.col("n_ratings")).alias("avg_rating"))


def catch_up(store: RatingStore, history: DataFrame, events: DataFrame, forms: DataFrame,
             movies: DataFrame, k: int = catalog.TOP_K, min_ratings: int = catalog.MIN_RATINGS) -> DataFrame:
    """Run every night since the last stored one; returns the lists of all nights ever run.

    Nights are the UTC days on which a click was first received or a form was submitted, valid or not.
    ``history`` is where the first run starts from. Rejected clicks and form slots go to quarantine.
    Without a new day nothing is written.
    """
    lists, done = store.table("top_lists"), store.ratings.current()
    # All clicks are needed to tell which copy came first, even if an earlier run applied it.
    events = clicks.with_validation(clicks.event_dedup(events)).withColumn("night", utc_date(F.col("received_at")))
    forms = forms.withColumn("night", utc_date(F.col("submitted_at")))
    if done is not None:
        events, forms = (x.where(F.col("night") > F.lit(done.meta["through"]).cast("date")) for x in (events, forms))
    events = events.persist()
    nights = sorted(r.night for r in events.select("night").union(forms.select("night")).distinct().collect())
    past = lists.read(next(v for v in lists.versions() if v.version == done.meta["lists"])) if done else None
    if not nights:
        events.unpersist()
        return past if past is not None else history.sparkSession.createDataFrame([], LIST_SCHEMA)

    slots = clicks.rating_form_unpivot(forms).withColumn("night", utc_date(F.col("submitted_at")))
    through = {"through": nights[-1].isoformat()}
    store.quarantine("clicks").write(events.where("reject_reason IS NOT NULL").select(
        "event_id", "user_ref", "item_id", "score", "sent_at", "reject_reason"), meta=through)
    store.quarantine("form_slots").write(slots.where("reject_reason IS NOT NULL").drop("night"), meta=through)
    # Of a night's form slots for a pair, the last one counts; it meets the night's clicks as one update.
    filled = (slots.where("reject_reason IS NULL").groupBy(*PAIR, "night")
              .agg(F.max(F.struct("submitted_at", "slot", "form_id", "rating")).alias("last"))
              .select(*PAIR, "night", "last.rating", F.col("last.submitted_at").alias("rated_at")))
    updates = events.where("reject_reason IS NULL").select(
        *PAIR, "night", "rating", F.col("sent_at").alias("rated_at")).unionByName(filled)

    stored = current_ratings(history) if done is None else store.ratings.read(done)
    stats = _statistics(stored, updates, nights).where(F.col("n_ratings") >= min_ratings)
    listed = stats.join(movies.select("item_id"), "item_id", "left_semi")
    top = (catalog.rank_top_k(listed, k, "avg_rating", ["night"]).join(movies.select("item_id", "title"), "item_id")
           .select("night", F.col("position").cast("int"), "item_id", "title", "avg_rating", "n_ratings"))
    version = lists.write(top if past is None else past.unionByName(top), meta=through)
    store.ratings.write(clicks.apply_updates(stored, updates), meta={**through, "lists": version.version})
    events.unpersist()
    return lists.read(version)
