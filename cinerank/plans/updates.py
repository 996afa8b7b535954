"""Jobs that change the ratings: ingest, click upserts, form upserts, statistics refresh.

Each job reads its inputs, writes what it rejected to a quarantine, writes its result as
a new version of a ``VersionedTable`` (never overwriting the table it read) and commits
the version only after the write completed. A job that dies mid-write leaves the
previous version current; rerunning it writes a complete new version. Because the
update rule is a max over an ordered key, a rerun that applies the same updates again
yields the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, clicks, ratings
from cinerank.sources.store import VersionedTable


@dataclass
class RatingStore:
    """The folders of one ratings service: current ratings, statistics, quarantines."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    @property
    def ratings(self) -> VersionedTable:
        return self.table("ratings")

    @property
    def stats(self) -> VersionedTable:
        return self.table("item_stats")

    def quarantine(self, name: str) -> VersionedTable:
        return self.table(f"quarantine/{name}")


def ingest_ratings(store: RatingStore, history: DataFrame, meta: dict | None = None) -> DataFrame:
    """Validate the exported history and write the current ratings as a new version."""
    store.quarantine("ratings").write(ratings.rejected_ratings(history), meta=meta)
    v = store.ratings.write(ratings.current_ratings(history), meta=meta)
    return store.ratings.read(v)


def ingest_catalog(store: RatingStore, movies: DataFrame) -> DataFrame:
    """Validate the catalog: items with a usable title, the rest to quarantine."""
    checked = catalog.catalog_ingest(movies)
    store.quarantine("movies").write(checked.where(F.col("reject_reason").isNotNull()))
    store.table("items").write(checked.where(F.col("reject_reason").isNull())
                               .drop("reject_reason"))
    return checked


def upsert_clicks(store: RatingStore, stored: DataFrame, events: DataFrame,
                  meta: dict | None = None) -> DataFrame:
    """Apply every valid click (one per event id) and write the ratings as a new version."""
    # Both outputs start from the same first copies of the events: compute them once.
    checked = clicks.with_validation(clicks.event_dedup(events)).persist()
    rejected = (checked.where(F.col("reject_reason").isNotNull())
                .select("event_id", "user_ref", "item_id", "score", "sent_at", "reject_reason"))
    store.quarantine("clicks").write(rejected, meta=meta)
    valid = clicks.click_ratings(checked.where(F.col("reject_reason").isNull()))
    v = store.ratings.write(clicks.apply_updates(stored, valid), meta=meta)
    checked.unpersist()
    return store.ratings.read(v)


def upsert_forms(store: RatingStore, stored: DataFrame, forms: DataFrame,
                 meta: dict | None = None) -> DataFrame:
    """Apply the valid slots of rating forms and write the ratings as a new version."""
    slots = clicks.rating_form_unpivot(forms)
    store.quarantine("form_slots").write(slots.where(F.col("reject_reason").isNotNull()),
                                         meta=meta)
    v = store.ratings.write(clicks.apply_updates(stored, clicks.form_winners(slots)), meta=meta)
    return store.ratings.read(v)


def refresh_item_stats(store: RatingStore, after: DataFrame, meta: dict | None = None) -> DataFrame:
    """Statistics of the ratings after an upsert, written as a new version.

    ``after`` holds one row per pair, so a replaced rating counts only with its new score. One
    pass over it costs less than finding the touched movies in the history first.
    """
    return store.stats.read(store.stats.write(ratings.item_stats(after), meta=meta))


def finish_pending_update(store: RatingStore, update_id: str, events: DataFrame,
                          start: DataFrame | None = None) -> DataFrame:
    """Resume after a stop: apply update ``update_id`` once to the newest complete version.

    Readers only ever see committed versions, so a write that stopped half-way left an
    unlogged folder that is ignored. If the newest committed version already records
    ``update_id`` the update is not applied again; otherwise it is applied to that version
    (or to ``start`` when nothing is stored) and committed with the id in its settings.
    """
    cur = store.ratings.current()
    if cur is not None and update_id in cur.meta.get("applied", []):
        return store.ratings.read(cur)
    stored = store.ratings.read(cur) if cur is not None else start
    applied = (cur.meta.get("applied", []) if cur is not None else []) + [update_id]
    return upsert_clicks(store, stored, events, meta={"applied": applied})
