"""Declared schemas and readers for the service's tables.

Every table is read with its declared schema (no inference), so a file with an
unexpected type fails at the scan instead of deep inside a job, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signed_up_at", T.TimestampType()),
    T.StructField("handle", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

RATING_FORMS = T.StructType(
    [T.StructField("form_id", T.LongType()),
     T.StructField("user_ref", T.StringType()),
     T.StructField("submitted_at", T.TimestampType())]
    + [T.StructField(f"item{i}", T.StringType()) for i in range(1, 6)]
    + [T.StructField(f"score{i}", T.StringType()) for i in range(1, 6)]
)

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("searched_at", T.TimestampType()),
])

FACTORS = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "accounts": ACCOUNTS,
    "ratings": RATINGS,
    "rating_events": RATING_EVENTS,
    "rating_forms": RATING_FORMS,
    "searches": SEARCHES,
    "factors": FACTORS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def clicks_from_posts(spark: SparkSession, posts: list[tuple]) -> DataFrame:
    """A click relation from posted rows (event_id, user_ref, item_id, score, sent_at,
    received_at), typed like ``rating_events`` so the same jobs can apply them."""
    return spark.createDataFrame(posts, RATING_EVENTS)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
