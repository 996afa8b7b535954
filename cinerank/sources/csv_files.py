"""CSV exports of ratings and catalogs.

Exports are read by column position with declared types (no header names, no
inference). Ratings files have three columns (user, movie, score) or four (plus whole
epoch seconds); one four-column schema reads both, the missing column arriving as null.
Catalog files quote titles that hold commas, quotes or line breaks, double inner quotes
and write the empty string as two quotes, while an empty unquoted field is null; the
reader keeps that difference and every blank around a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_CSV = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_seconds", T.LongType()),
])

MOVIES_CSV = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# A marker no field holds: unquoted empty fields read as null, quoted "" as "".
_NULL_MARKER = "\u0000"


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, item_id, rating, rated_at) from a headed ratings export."""
    raw = (spark.read.schema(RATINGS_CSV)
           .option("header", True).option("enforceSchema", True)
           .option("mode", "PERMISSIVE").option("nanValue", "NaN")
           .csv(path))
    return raw.select("user_id", "item_id", "rating",
                      F.timestamp_seconds("epoch_seconds").alias("rated_at"))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """(item_id, title, genres) from a headed, double-quoted catalog export."""
    return (spark.read.schema(MOVIES_CSV)
            .option("header", True).option("enforceSchema", True)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .csv(path))


def _quoted(name: str) -> Column:
    """A field's text: quoted if it is empty or holds a comma, quote, line break or outer blank."""
    text = F.col(name).cast("string")
    special = (text == "") | text.rlike(r'[,"\r\n]|^\s|\s$')
    doubled = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(special, doubled).otherwise(text), F.lit(""))


def write_movies_csv(movies: DataFrame, path: str) -> None:
    """Export a catalog so that ``read_movies_csv`` gives back the same values.

    The lines are put together here, as Spark's CSV writer leaves padded titles unquoted, which
    other readers would trim. Every file begins with the header.
    """
    line = F.concat_ws(",", _quoted("item_id"), _quoted("title"), _quoted("genres"))
    first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    (movies.select(F.when(first_of_file, F.concat(F.lit("movieId,title,genres\n"), line)).otherwise(line))
     .write.mode("errorifexists").text(path))


def write_ratings_csv(ratings: DataFrame, path: str, with_time: bool = True) -> None:
    """Export ratings with header userId,movieId,rating[,timestamp] (epoch seconds)."""
    cols = [F.col("user_id").alias("userId"), F.col("item_id").alias("movieId"), "rating"]
    if with_time:
        secs = F.floor(F.unix_micros("rated_at") / F.lit(1_000_000)).cast("long")
        cols.append(secs.alias("timestamp"))
    (ratings.select(*cols).write.option("header", True).option("nullValue", "")
     .mode("errorifexists").csv(path))
