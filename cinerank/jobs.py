"""Entry points: one function per job, each taking (spark, data_dir).

``data_dir`` holds the service's tables as ``<name>.parquet`` (see ``sources.tables``).
Every function returns a lazy DataFrame; jobs whose purpose is to persist something
(new rating versions, quarantines, models) write under the session's checkpoint folder
first and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import (catalog, clicks, conversion, feeds, fold_in, history, ranking, ratings,
                                reasons, recommend, scoring, search, similar, suggest)
from cinerank.plans import catch_up, model, promotion, refresh, updates
from cinerank.session import checkpoint_root, work_dir
from cinerank.sources.store import VersionedTable
from cinerank.sources.tables import Tables
from cinerank.streaming import rating_stream

# ------------------------------------------------------------------ shared derivations


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings: valid rows only, the latest per (user, movie)."""
    return ratings.current_ratings(Tables(spark, data_dir).ratings)


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of the current ratings of every movie."""
    return ratings.item_stats(current(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with the seeded 80/20 hash split."""
    return scoring.holdout_split(current(spark, data_dir))


# ------------------------------------------------------------- statistics and catalog


def item_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count and mean of current ratings; feeds every list and filter."""
    return stats(spark, data_dir)


def user_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity: count, mean and first/last rating time."""
    return ratings.user_stats(current(spark, data_dir))


def approx_item_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count with a sketch-based median, cheap over the whole history."""
    return ratings.approx_item_stats(current(spark, data_dir))


def eligible_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies with at least twenty current ratings: the recommendable set."""
    return catalog.eligible_items(stats(spark, data_dir), Tables(spark, data_dir).movies)


def top_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten eligible movies with the best mean rating (the home page list)."""
    return catalog.top_rated(stats(spark, data_dir), Tables(spark, data_dir).movies)


def top_rated_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated list within each genre."""
    return catalog.top_rated_by_genre(stats(spark, data_dir), Tables(spark, data_dir).movies)


def user_top_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres of each user's highest-rated movies, to seed a genre-aware slate."""
    return catalog.user_top_genres(current(spark, data_dir), Tables(spark, data_dir).movies)


def duplicate_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles listed under several ids, so that no job keys on a title."""
    return catalog.duplicate_titles(Tables(spark, data_dir).movies)


def duplicate_rating_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs the raw history rates more than once."""
    return ratings.duplicate_rating_pairs(Tables(spark, data_dir).ratings)


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids the ratings use but the catalog lacks, with rows and users."""
    t = Tables(spark, data_dir)
    return ratings.orphan_ratings(t.ratings, t.movies)


# --------------------------------------------------------------------------- search


def title_search_job(spark: SparkSession, data_dir: str, term: str = "") -> DataFrame:
    """Catalog rows whose title contains ``term`` literally, ignoring case."""
    return search.title_search(Tables(spark, data_dir).movies, term)


def title_search_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct search-log term answered against the catalog at once."""
    t = Tables(spark, data_dir)
    return search.title_search_batch(search.search_terms(t.searches), t.movies)


def zero_result_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that found no movie, with how often they were searched."""
    t = Tables(spark, data_dir)
    return search.zero_result_searches(t.searches, t.movies)


def search_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten near-matching titles for every term that found no movie."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)  # the terms are few and serve several steps
    return suggest.suggest_titles(search.zero_result_searches(t.searches, t.movies).checkpoint(), t.movies)


def search_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every term, how many searches led to a rating of a movie they had found."""
    t = Tables(spark, data_dir)
    return conversion.search_conversion(t.searches, clicks.valid_clicks(t.rating_events), t.movies)


# ---------------------------------------------------------------- clicks and forms


def rating_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posted click typed and marked valid or rejected with a reason."""
    return clicks.rating_validation(Tables(spark, data_dir).rating_events)


def event_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried clicks collapsed to the first received copy of each event id."""
    return clicks.event_dedup(Tables(spark, data_dir).rating_events)


def rating_form_unpivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-slot forms turned into one validated rating row per filled slot."""
    return clicks.rating_form_unpivot(Tables(spark, data_dir).rating_forms)


def event_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: clicks, late clicks and the largest delay."""
    return clicks.event_lateness(Tables(spark, data_dir).rating_events)


def approx_popular_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the most valid clicks."""
    return clicks.popular_items(clicks.valid_clicks(Tables(spark, data_dir).rating_events))


def stale_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks that lost to a newer stored rating (late arrivals)."""
    t = Tables(spark, data_dir)
    return clicks.stale_clicks(current(spark, data_dir), clicks.valid_clicks(t.rating_events))


def item_stats_at_click_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie's rating count and mean just before every valid click."""
    t = Tables(spark, data_dir)
    return history.item_stats_at_click(t.ratings, clicks.valid_clicks(t.rating_events))


def rating_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update records a click batch produces, old and new values."""
    t = Tables(spark, data_dir)
    return clicks.change_log(t.ratings, clicks.click_ratings(clicks.valid_clicks(t.rating_events)))


# ------------------------------------------------------------------------- scoring


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded hash split of the current ratings (is_train per pair)."""
    return split(spark, data_dir)


def score_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the hold-out pairs under the factor model in service."""
    test = split(spark, data_dir).where(~F.col("is_train"))
    return scoring.score_pairs(test, Tables(spark, data_dir).factors)


def holdout_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the model in service, with how many pairs were scored."""
    return scoring.holdout_rmse(split(spark, data_dir), Tables(spark, data_dir).factors)


def mean_baseline_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of predicting the training mean: the floor to beat."""
    return scoring.mean_baseline_rmse(split(spark, data_dir))


def rmse_by_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE by how many training ratings each user has."""
    return scoring.rmse_by_activity(split(spark, data_dir), Tables(spark, data_dir).factors)


# ------------------------------------------------------------------ persisted results


def dataset_key(data_dir: str) -> str:
    """A short stable name for the input folder, so stores of different inputs differ."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]


def store(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """The versioned table ``name`` kept for this input folder."""
    return VersionedTable(spark, work_dir(spark, "store", dataset_key(data_dir), name))


def publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
            meta: dict | None = None) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` and return it read back."""
    table = store(spark, data_dir, name)
    return table.read(table.write(df, meta=meta))


# ------------------------------------------------------------------ recommendations


def candidate_items_job(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Movies rated by anyone other than the user (the permissive rule)."""
    return recommend.candidate_items(current(spark, data_dir), user_id)


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible movies with title, count and mean."""
    return catalog.eligible_items(stats(spark, data_dir), Tables(spark, data_dir).movies)


def unseen_pairs_job(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """The user paired with every eligible movie the user has not rated."""
    return recommend.unseen_pairs(eligible(spark, data_dir), current(spark, data_dir), user_id)


def recommend_user_job(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's ten best-scored unseen eligible movies."""
    return recommend.recommend_user(user_id, eligible(spark, data_dir), current(spark, data_dir),
                                    Tables(spark, data_dir).factors)


def recommend_user_including_seen_job(spark: SparkSession, data_dir: str,
                                      user_id: int = 1) -> DataFrame:
    """One user's top ten, movies already rated included."""
    return recommend.recommend_user(user_id, eligible(spark, data_dir), current(spark, data_dir),
                                    Tables(spark, data_dir).factors, exclude_seen=False)


def _all_users(spark: SparkSession, data_dir: str, elig: DataFrame | None = None, **kw) -> DataFrame:
    """Top ten for every account under the factor model in service."""
    t = Tables(spark, data_dir)
    # A user has rated a movie if any valid row says so; which one is current does not matter.
    return recommend.recommend_users(spark, t.accounts, eligible(spark, data_dir) if elig is None else elig,
                                     ratings.valid_ratings(t.ratings), t.factors, **kw)


def recommend_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top 10 for every account, written as a new recommendations version."""
    return publish(spark, data_dir, "recommendations", _all_users(spark, data_dir))


def recommend_users_including_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's top ten, movies already rated included."""
    return _all_users(spark, data_dir, exclude_seen=False)


def recommend_users_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's top ten, each scored against the most promising tenth of the movies."""
    return _all_users(spark, data_dir, approx=True)


def recommendation_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts each eligible movie is recommended to."""
    t = Tables(spark, data_dir)
    items = recommend.item_vectors(eligible(spark, data_dir), t.factors)
    return recommend.recommendation_coverage(_all_users(spark, data_dir), items)


def home_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's home page: the top-rated and recommended sections."""
    # Both sections and the titles need the eligible movies: work them out once.
    checkpoint_root(spark)
    elig = eligible(spark, data_dir).checkpoint()
    return feeds.home_feed(Tables(spark, data_dir).accounts, catalog.best_rated(elig),
                           _all_users(spark, data_dir, elig), elig)


def onboarding_slate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated list offered to each account without ratings."""
    t = Tables(spark, data_dir)
    top = catalog.top_rated(stats(spark, data_dir), t.movies)
    return feeds.onboarding_slate(t.accounts, ratings.valid_ratings(t.ratings), top)


def similar_items_job(spark: SparkSession, data_dir: str, rank: int = model.DEFAULT_RANK) -> DataFrame:
    """For each eligible movie, the ten eligible movies with the most similar vectors."""
    factors = fold_in.usable_factors(Tables(spark, data_dir).factors, rank)
    return similar.similar_items(recommend.item_vectors(eligible(spark, data_dir), factors))


def explain_recommendations_job(spark: SparkSession, data_dir: str, rank: int = model.DEFAULT_RANK) -> DataFrame:
    """Every account's recommendations, each with the most similar movie that the user liked."""
    t = Tables(spark, data_dir)
    return reasons.explain_recommendations(_all_users(spark, data_dir), current(spark, data_dir), t.movies,
                                           fold_in.usable_factors(t.factors, rank))


# ----------------------------------------------------------------- rating updates


def rating_store(spark: SparkSession, data_dir: str, job: str) -> updates.RatingStore:
    """The folders one job keeps for this input (versions, quarantines)."""
    return updates.RatingStore(spark, work_dir(spark, "store", dataset_key(data_dir), job))


def ratings_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current ratings, written as a new version; rejects go to quarantine."""
    return updates.ingest_ratings(rating_store(spark, data_dir, "ratings_ingest"),
                                  Tables(spark, data_dir).ratings)


def catalog_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with genre lists; usable titles to the items table."""
    return updates.ingest_catalog(rating_store(spark, data_dir, "catalog_ingest"),
                                  Tables(spark, data_dir).movies)


def rating_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid clicks to the current ratings and publish the new version."""
    t = Tables(spark, data_dir)
    return updates.upsert_clicks(rating_store(spark, data_dir, "rating_upsert"), t.ratings,
                                 t.rating_events)


def item_stats_after_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every movie after the click batch."""
    st = rating_store(spark, data_dir, "item_stats_after_upsert")
    t = Tables(spark, data_dir)
    return updates.refresh_item_stats(st, updates.upsert_clicks(st, t.ratings, t.rating_events))


def form_ratings_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid form slots applied to the current ratings as a new version."""
    t = Tables(spark, data_dir)
    return updates.upsert_forms(rating_store(spark, data_dir, "form_ratings_upsert"), t.ratings,
                                t.rating_forms)


def recommend_touched_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh top 10 for the users whose ratings the click batch changed."""
    t = Tables(spark, data_dir)
    # Eligibility and the movies already rated both read the ratings as written here.
    after = updates.upsert_clicks(rating_store(spark, data_dir, "recommend_touched_users"), t.ratings,
                                  t.rating_events)
    elig = catalog.eligible_items(ratings.item_stats(after), t.movies)
    users = rating_change_log_job(spark, data_dir).select("user_id").distinct()
    return recommend.recommend_users(spark, users, elig, after, t.factors)


def fold_in_new_users_job(spark: SparkSession, data_dir: str, rank: int = model.DEFAULT_RANK) -> DataFrame:
    """Ten movies for each user the model in service doesn't know, from the ratings they gave."""
    t, st = Tables(spark, data_dir), rating_store(spark, data_dir, "fold_in_new_users")
    after = updates.upsert_clicks(st, t.ratings, t.rating_events)
    known = fold_in.usable_factors(t.factors, rank)
    vectors = st.table("user_vectors")
    new = vectors.read(vectors.write(fold_in.fold_in_users(after, known, rank)))
    elig = catalog.eligible_items(ratings.item_stats(after), t.movies)
    return recommend.recommend_users(spark, new.select(F.col("id").alias("user_id")), elig, after,
                                     known.where("side = 'item'").unionByName(new))


# --------------------------------------------------------------------------- models


def service_store(spark: SparkSession, data_dir: str) -> updates.RatingStore:
    """The folders shared by training, publishing and start-up for one input."""
    return rating_store(spark, data_dir, "service")


def als_train_job(spark: SparkSession, data_dir: str, rank: int = model.DEFAULT_RANK) -> DataFrame:
    """Factors (side, id, features) of ALS fitted on all current ratings."""
    m, settings = model.fit(current(spark, data_dir), rank=rank)
    return model.publish(rating_store(spark, data_dir, "als_train").table("models"), m, settings)


def als_rank_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS for ranks 2 to 32 on the training split; the best rank is stored."""
    st = service_store(spark, data_dir)
    return model.rank_search(split(spark, data_dir), st.table("tuning"), st.table("split"))


def als_holdout_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-8 ALS on the training side against predicting the training mean."""
    parts = rating_store(spark, data_dir, "als_holdout_quality").table("split")
    sp = parts.read(parts.write(split(spark, data_dir)))
    m, _ = model.fit(sp.where("is_train"), rank=8)
    return model.holdout_quality(sp, model.factors_of(m))


def ranking_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well recommended and top-rated lists find the hold-out movies that users liked."""
    parts = rating_store(spark, data_dir, "ranking_quality").table("split")
    sp = parts.read(parts.write(split(spark, data_dir)))
    train = sp.where("is_train")
    m, _ = model.fit(train, rank=8)
    elig = catalog.eligible_items(ratings.item_stats(train), Tables(spark, data_dir).movies)
    liked = ranking.liked_items(sp)
    users = liked.select("user_id").distinct()
    # A model with one factor, the item's mean, gives every user the best-rated unseen items.
    means = elig.select(F.lit("item").alias("side"), F.col("item_id").alias("id"),
                        F.array("avg_rating").alias("features")).unionByName(
        users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("features")))
    sections = {"recommended": model.factors_of(m), "top_rated": means}
    lists = [recommend.recommend_users(spark, users, elig, train, factors).select(F.lit(name).alias("section"), "*")
             for name, factors in sections.items()]
    return ranking.ranking_quality(lists[0].unionByName(lists[1]), liked, list(sections))


def model_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all current ratings with the stored best rank and publish a version."""
    st = service_store(spark, data_dir)
    rank = model.stored_rank(st.table("tuning"))
    m, settings = model.fit(current(spark, data_dir), rank=rank)
    return model.publish(st.table("models"), m, settings)


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, and publish the model only if it predicts the new clicks better than the one in service."""
    t = Tables(spark, data_dir)
    rank = model.stored_rank(service_store(spark, data_dir).table("tuning"))
    return promotion.promote_if_better(rating_store(spark, data_dir, "model_promotion"), t.ratings,
                                       t.rating_events, t.factors, rank)


def model_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-up: load the current model, or tune, train and publish one first."""
    st = service_store(spark, data_dir)
    factors, settings = model.load_current(st.table("models"))
    if factors is None:
        model.rank_search(split(spark, data_dir), st.table("tuning"), st.table("split"))
        rank = model.stored_rank(st.table("tuning"))
        m, settings = model.fit(current(spark, data_dir), rank=rank)
        factors = model.publish(st.table("models"), m, settings)
    counts = factors.agg(F.count(F.when(F.col("side") == "user", 1)).alias("n_user_vectors"),
                         F.count(F.when(F.col("side") == "item", 1)).alias("n_item_vectors"))
    return counts.select(F.lit(int(settings["rank"])).alias("rank"), "n_user_vectors",
                         "n_item_vectors")


def best_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning table from leading factor elements (ranks 2, 4, 8), stored and read back."""
    tuning = rating_store(spark, data_dir, "best_rank").table("tuning")
    table = scoring.mark_best(scoring.tuning_from_prefixes(split(spark, data_dir),
                                                           Tables(spark, data_dir).factors))
    tuning.write(table)
    return VersionedTable(spark, tuning.root).read()


def factor_validation_job(spark: SparkSession, data_dir: str, rank: int = 8) -> DataFrame:
    """Defects of the factor model: bad vectors, missing and orphan vectors."""
    t = Tables(spark, data_dir)
    return catalog.factor_validation(t.factors, t.movies, t.accounts, rank)


# ------------------------------------------------------------------------ streaming


def click_source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    """The click table of this folder as a file stream."""
    return rating_stream.read_click_stream(
        spark, f"{data_dir.rstrip('/')}/rating_events.parquet*", base_path=data_dir,
        max_files_per_trigger=max_files_per_trigger)


def stream_state(spark: SparkSession, data_dir: str) -> rating_stream.ClickStreamState:
    """Run (or resume) the click stream of this input until it is caught up."""
    # The stream starts from the exported ratings, so another export starts another state.
    state = rating_stream.ClickStreamState(
        spark, work_dir(spark, "stream", dataset_key(data_dir), "ratings",
                        input_version(spark, data_dir, ("ratings",))))
    rating_stream.run_rating_stream(state, current(spark, data_dir),
                                    click_source(spark, data_dir),
                                    movies=Tables(spark, data_dir).movies)
    return state


def rating_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings kept by the click stream (run or resumed until caught up)."""
    return stream_state(spark, data_dir).current_ratings()


def stream_item_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics kept current by the click stream."""
    return stream_state(spark, data_dir).item_stats()


def stream_top_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated list rewritten by the click stream after each batch."""
    state = stream_state(spark, data_dir)
    top = state.top_rated()
    return top if top is not None else catalog.top_rated(state.item_stats(),
                                                        Tables(spark, data_dir).movies)


def stream_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's quarantine of rejected clicks, one row per event."""
    root = work_dir(spark, "stream", dataset_key(data_dir), "rejects")
    return rating_stream.run_reject_quarantine(spark, root, click_source(spark, data_dir))


def hourly_rating_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks per event-time hour from the stream, late ones included."""
    root = work_dir(spark, "stream", dataset_key(data_dir), "hourly")
    return rating_stream.run_hourly_activity(spark, root, click_source(spark, data_dir))


# ------------------------------------------------------------------------ refreshes

REFRESH_INPUTS = ("movies", "accounts", "ratings", "rating_events", "rating_forms")


def input_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = REFRESH_INPUTS) -> str:
    """A name for the present input files: a hash of their paths, lengths and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables])
    facts = F.xxhash64("path", "length", "modificationTime")
    found = files.select(facts.alias("h")).agg(F.count("*"), F.bit_xor("h")).first()
    return f"input-{found[0]}-{(found[1] or 0) & (2**64 - 1):016x}"


def onboard_and_recommend_job(spark: SparkSession, data_dir: str,
                              run_id: str | None = None) -> DataFrame:
    """New users' first clicks applied, ALS retrained, their top ten.

    ``run_id`` names the run; by default unchanged input files continue the same run.
    """
    t = Tables(spark, data_dir)
    return refresh.onboard_and_recommend(
        spark, rating_store(spark, data_dir, "onboard_and_recommend"), t.accounts, t.ratings,
        t.rating_events, t.movies, run_id=run_id or input_version(spark, data_dir))


def nightly_refresh_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The nightly rebuild: clicks and forms in, statistics, model, feeds.

    ``run_id`` names the night; by default unchanged input files continue the same run.
    """
    t = Tables(spark, data_dir)
    return refresh.nightly_refresh(
        spark, rating_store(spark, data_dir, "nightly_refresh"), t.accounts, t.ratings,
        t.rating_events, t.rating_forms, t.movies,
        run_id=run_id or input_version(spark, data_dir),
        tuning=service_store(spark, data_dir).table("tuning"))


def nightly_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated list after every night; a later run adds only the days that are new."""
    t = Tables(spark, data_dir)
    # Another export of the ratings starts anew.
    st = rating_store(spark, data_dir, f"nightly_catch_up/{input_version(spark, data_dir, ('ratings',))}")
    return catch_up.catch_up(st, t.ratings, t.rating_events, t.rating_forms, t.movies)
