"""The corpus pipeline keeps its promises from stage to stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def steps(spark, sf001, tmp_path_factory):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = [docs]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "out")
        stage(spark, found[-1], sf001).write.parquet(path)
        found.append(spark.read.parquet(path))
    return found


def test_stages_keep_the_columns(steps):
    assert all(frame.columns == steps[0].columns for frame in steps[:-1])
    assert all(frame.count() > 0 for frame in steps)


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some text.", None), (2, "12 !?", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_only_unknown_languages_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text RLIKE '[a-z]'")
    # An invented language: the letters of the given texts, exchanged.
    strange = docs.where("lang = 'en' AND n_chars > 2000").limit(20).select(
        (-F.col("doc_id") - 1).alias("doc_id"), F.translate(F.lower("text"), "etaoinshr", "qxzjkvwyg").alias("text"),
        F.lit(None).cast("string").alias("lang"), "source", "n_chars")
    left = corpus_pipeline.keep_known_languages(spark, docs.unionByName(strange.select(docs.columns)), "")
    assert left.where("doc_id >= 0").count() == docs.count()
    assert left.where("doc_id < 0").count() <= 4


def test_near_duplicates_leave_one_each(steps):
    before, after = steps[1], steps[2]
    assert after.select("doc_id").distinct().count() == after.count() < before.count()
    copies = before.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n > 1")
    assert after.join(copies.select("text"), "text").groupBy("text").count().where("count > 1").count() == 0


def test_near_duplicates_are_judged_by_row(spark):
    def text(name: str, n: int = 60) -> str:
        return " ".join(f"{name}{k}" for k in range(n))
    rows = [(3, text("a")), (7, text("b")), (11, text("a", 61)), (11, text("b", 61)), (12, text("c")), (12, text("d")),
            (None, text("a")), (None, text("e")), (None, text("e")), (None, text("e", 61)), (13, text("f")), (13, text("f"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=lambda r: r[1]) == [(3, "a"), (7, "b"), (12, "c"), (12, "d"), (None, "e"), (13, "f")]


def test_passages_of_over_fifty_words_go(spark):
    # All texts are made up for the test.
    def words(name: str, n: int) -> str:
        return " ".join(f"{name}{k}" for k in range(n))
    long, short = words("p", 51), words("q", 50)
    texts = [f"{words(name, 9)} {part} {words(name, 5)}" for part in (long, short) for name in "ab"]
    docs = spark.createDataFrame([(k, x, "en", "web", len(x)) for k, x in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(long) < 400 and "p" not in left[0] + left[1]
    assert left[0].split() == (words("a", 9) + " " + words("a", 5)).split()
    assert (left[2], left[3]) == (texts[2], texts[3])


def test_texts_decode_to_themselves(steps):
    assert steps[-1].where("NOT intact").count() == 0


def test_empty_documents(spark, steps, sf001):
    docs = steps[0].limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
