"""Continuous ingestion of rating clicks with Structured Streaming.

Two queries follow each other, and Spark's own state store (RocksDB) holds what each must remember:

* **Events.** One entry per event id tells whether a click is new or a retried post, in whatever
  batch it comes. The first copy of each event is kept, typed and with a reason if it is rejected.
  The quarantine and the hourly report read these rows.
* **Ratings.** One entry per (user, movie) pair that was clicked holds its scores with the batch that
  brought them, so no batch reads earlier clicks again. Most stored ratings are never changed by a
  click. They stay in a table, in which each batch looks up the pairs it touches. Its buckets spare
  every batch a shuffle of all stored ratings.

Each batch writes only what is new, as a version named by the batch: events, changed ratings, the
statistics of all movies (the old score of a changed pair leaves them, the new one enters) and the
top-rated list. A batch that is replayed after a failure writes the same version again. Progress
lives in the checkpoint of each query, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators import catalog, clicks
from cinerank.operators.ratings import PAIR, recency_key
from cinerank.sources.store import BatchLog, VersionedTable
from cinerank.sources.tables import RATING_EVENTS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENTS = ("event_id long, user_ref string, item_id long, score string, sent_at timestamp, "
          "user_id long, rating double, reject_reason string")
# Every this many batches, the parts that they wrote are folded into one folder.
COMPACT_EVERY = 50


def read_click_stream(spark: SparkSession, path: str, base_path: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks as a stream of Parquet files (a folder, or a glob with ``base_path``)."""
    reader = spark.readStream.schema(RATING_EVENTS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write(log: BatchLog, rows: DataFrame, batch_id: int) -> None:
    log.write(rows, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        log.compact(through=batch_id)


def _run(rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
         processing_time: str | None) -> StreamingQuery:
    """Start a query; without ``processing_time`` it runs until it has caught up."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = rows.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@dataclass
class EventLog:
    """The first copy of every click under ``root``, typed and validated."""

    spark: SparkSession
    root: str

    @property
    def parts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/events")

    def run(self, source: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Take in the clicks of ``source`` that have not been taken in yet."""
        if not self.parts.paths():
            self.parts.write(self.spark.createDataFrame([], EVENTS), -1)
        # Spark's clock stands still during a batch, also when the batch is replayed.
        copy = F.struct("batch", "received_at", "user_ref", "item_id", "score", "sent_at")
        events = (source.withColumn("batch", F.current_timestamp()).groupBy("event_id")
                  .agg(F.min(copy).alias("first"), F.max("batch").alias("last")))

        def keep(batch: DataFrame, batch_id: int) -> None:
            new = batch.where("first.batch = last").select("event_id", "first.*")
            _write(self.parts, clicks.with_validation(new).drop("batch", "received_at"), batch_id)

        return _run(events, keep, f"{self.root}/events-checkpoint", processing_time)

    def stream(self) -> DataFrame:
        """The kept events as a stream. After a failure some may come twice."""
        return self.spark.readStream.schema(EVENTS).parquet(f"{self.parts.root}/data/*")

    def valid(self) -> DataFrame:
        return self.parts.read().where("reject_reason IS NULL")

    def rejects(self) -> DataFrame:
        return self.parts.read().where("reject_reason IS NOT NULL").select(
            "event_id", "user_ref", "item_id", "score", "sent_at", "reject_reason")


@dataclass
class ClickStreamState:
    """The versioned tables of one rating stream under ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    @property
    def events(self) -> EventLog:
        return EventLog(self.spark, self.root)

    @property
    def changes(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/ratings")

    def pairs(self, start_ratings: DataFrame) -> DataFrame:
        """A stream of all pairs that a batch touched, each with all its clicks so far.

        ``start_ratings`` are stored at the first start, with their statistics, and read from there ever after.
        """
        start = self.table("start")
        if start.current() is None:
            start.write_buckets(start_ratings.select(*PAIR, "rating", "rated_at"), PAIR)
        stats = self.table("stats")
        if stats.current() is None:
            stats.write(start.read().groupBy("item_id").agg(
                F.count("*").alias("n_ratings"), F.sum("rating").alias("sum_rating")), version=-1)
        posted = self.events.stream().where("reject_reason IS NULL")
        rows = clicks.click_ratings(posted).select(*PAIR, recency_key().alias("key"))
        return (rows.withColumn("batch", F.current_timestamp()).groupBy(*PAIR)
                .agg(F.collect_list(F.struct("batch", "key")).alias("known")))

    def apply_batch(self, pairs: DataFrame, batch_id: int, movies: DataFrame | None = None) -> None:
        """Write the ratings that a batch changed, and the statistics and top list after it."""
        this = F.array_max("known.batch")
        earlier = F.filter("known", lambda x: x.batch < this)
        touched = pairs.select(*PAIR, F.array_max("known.key").alias("new"),
                               F.array_max(earlier.key).alias("earlier")).persist()
        touched.count()  # once its size is known, Spark need not sort the stored ratings for a small batch
        stored = (self.table("start").read().select(*PAIR, recency_key().alias("stored"))
                  .join(touched.select(*PAIR), PAIR))
        changed = (touched.join(stored, PAIR, "left")
                   .select(*PAIR, "new", F.greatest("earlier", "stored").alias("old"))
                   .where("old IS NULL OR new > old").persist())
        _write(self.changes, changed.select(*PAIR, F.col("new.score").alias("rating"),
                                            F.col("new.time").alias("rated_at")), batch_id)
        delta = changed.select(
            "item_id", F.col("old").isNull().cast("long").alias("n_ratings"),
            (F.col("new.score") - F.coalesce("old.score", F.lit(0.0))).alias("sum_rating"))
        table = self.table("stats")
        delta = delta.unionByName(table.read(table.latest_before(batch_id)))
        stats = table.read(table.write(delta.groupBy("item_id").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating")), version=batch_id))
        if movies is not None:
            self.table("top").write(catalog.top_rated(_with_mean(stats), movies), version=batch_id)
        changed.unpersist()
        touched.unpersist()

    # --- reads ------------------------------------------------------------------
    def current_ratings(self) -> DataFrame:
        """The newest rating of every pair."""
        start, changes = self.table("start").read(), self.changes.read()
        return start if changes is None else clicks.apply_updates(start, changes)

    def item_stats(self) -> DataFrame:
        return _with_mean(self.table("stats").read())

    def top_rated(self) -> DataFrame | None:
        return self.table("top").read()

    def rejects(self) -> DataFrame:
        return self.events.rejects()


def _with_mean(stats: DataFrame) -> DataFrame:
    return stats.select("item_id", "n_ratings",
                        (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"))


def run_rating_stream(state: ClickStreamState, start_ratings: DataFrame, source: DataFrame,
                      movies: DataFrame | None = None, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start (or resume) both queries; without ``processing_time`` all present clicks are applied."""
    events = state.events.run(source, processing_time)
    return [events, _run(state.pairs(start_ratings), lambda df, batch: state.apply_batch(df, batch, movies),
                         f"{state.root}/ratings-checkpoint", processing_time)]


def run_reject_quarantine(spark: SparkSession, root: str, source: DataFrame) -> DataFrame:
    """Rejected clicks, one row per event id, added to the quarantine as they arrive."""
    log = EventLog(spark, root)
    log.run(source)
    return log.rejects()


def run_hourly_activity(spark: SparkSession, root: str, source: DataFrame) -> DataFrame:
    """Valid clicks per hour of sending time, every late click counted, retries once.

    The report adds up the kept events when it is read, so distinct users per hour stay exact
    however late a click arrives.
    """
    log = EventLog(spark, root)
    log.run(source)
    return log.valid().groupBy(F.window("sent_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("n_clicks"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("avg_rating"))
