"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm import language_id, mixing, ngram_join, passages, pieces
from cinerank.session import work_dir


# Least cosine with the nearest language, for texts whose different words have so many characters.
LEAST_SCORE = 0.2
ENOUGH_CHARS = 250


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null texts, texts without a letter and texts in none of the labelled languages.

    Short or repetitive texts say too little about their language and stay, and so does every
    text with a letter if no row of ``docs`` has a ``lang``.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    words = F.array_distinct(F.split("text", r"\s+"))
    close = (F.col("score") >= LEAST_SCORE) | (F.char_length(F.array_join(words, " ")) < ENOUGH_CHARS)
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.where(close).drop("lang_pred", "score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group whose 5-word shingles overlap by 80% or more.

    The row with the group's smallest doc_id stays, one without a doc_id only if no other row
    has one. Different texts under one doc_id are rows of their own.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    # Copies without a doc_id share a key; one of them is enough to compare.
    once = keyed.where("doc_id IS NOT NULL").unionByName(
        keyed.where("doc_id IS NULL").dropDuplicates(["_key"]))
    groups = (ngram_join.near_duplicates(once.select(F.col("_key").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("_key"), "component_id").dropDuplicates(["_key"]))
    stay = (keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id")
            .agg(F.min_by("_key", F.struct(F.isnull("doc_id"), "doc_id", "_key")).alias("_key")))
    return keyed.join(stay, "_key").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of over 50 words that occur more than once, and documents left without text."""
    rows = passages.cut_repeats(docs, length=51, words=True).withColumn(
        "text", F.when(F.col("n_removed") > 0, F.trim(F.col("kept").cast("string"), F.lit(" \t\n\v\f\r")))
        .otherwise(F.col("text")))
    return (rows.where((F.col("n_removed") == 0) | (F.col("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights in words."""
    sizes = docs.select("doc_id", F.xxhash64("text").alias("_text"), "source",
                        mixing.word_count().alias("size"))
    taken = (mixing.mix_sources(sizes).groupBy("doc_id", "_text", "source")
             .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0")
             .toDF("_id", "_hash", "_source", "_copies", "_rows"))
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"])
                     & (F.xxhash64(docs["text"]) == taken["_hash"]))
    # Rows that are the same in all of this share their copies evenly, rounded up.
    copies = F.ceil(F.col("_copies") / F.col("_rows")).cast("int")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text with the 32k piece model; ``intact`` says whether it decodes to itself."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = F.replace("text", F.lit(pieces.SPACE), F.lit(" "))
    return pieces.encode_texts(docs, model).select(
        "doc_id", "lang", "source", "ids", "n_pieces", (F.col("decoded") == plain).alias("intact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_dir(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
