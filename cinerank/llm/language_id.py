"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds (multiplies) the
vectors of its letters, each permuted by its place; a text's vector bundles (adds) those of
all its n-grams, and so does a language's prototype over all its training texts. A text
belongs to the language whose prototype has the highest cosine with it.

A text's vector is never built: its dot product with a prototype is the sum of the dot
products of its n-grams, which are tabulated once per model. The table's size is bounded by
the alphabet (59 byte classes) and the number of languages, not by the data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from cinerank.llm.texts import read_table, text_blocks, utf8

UNDETERMINED = "und"
DIMENSIONS = 2048
# Byte classes: 0 for anything that isn't a letter, 1-26 for A-Z and a-z, 27-58 for the low
# five bits of the bytes of other characters (there, upper and lower case mostly coincide).
CLASSES = 59
N_GRAMS = CLASSES ** 3
_CLASS = np.zeros(256, np.int32)
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27 + (np.arange(128, 256) & 31)
# Letters, and number signs such as a raised 2, which are told apart afterwards.
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``scores[n-gram, language]``: dot products with the unit-length prototypes."""

    languages: list[str]
    scores: np.ndarray


def _n_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram number at each byte; the last two bytes of a row continue as blanks."""
    kinds = _CLASS[data]
    ids = kinds * (CLASSES * CLASSES)
    for step, weight in ((1, CLASSES), (2, 1)):
        shifted = np.zeros(len(data), np.int32)
        shifted[:-step] = kinds[step:] if len(data) > step else 0
        for back in range(1, step + 1):
            ends = offsets[1:] - back
            shifted[ends[ends >= offsets[:-1]]] = 0
        ids += shifted * weight
    return ids


def _count_n_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for block in text_blocks(batches):
        data, offsets = utf8(block.column("text"))
        ids = _n_grams(data, offsets) if len(data) else np.zeros(0, np.int32)
        for row, lang in enumerate(block.column("lang").to_pylist()):
            own = ids[offsets[row]:offsets[row + 1]]
            if lang not in counts:
                counts[lang] = np.zeros(N_GRAMS, np.int64)
            used, n = np.unique(own, return_counts=True)
            counts[lang][used] += n
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
             pa.array(found[used])], names=["lang", "gram", "n"])


def _gram_vectors(grams: np.ndarray, seed: int) -> np.ndarray:
    letters = np.random.default_rng(seed).choice(
        np.array([-1, 1], np.int8), size=(CLASSES, DIMENSIONS))
    places = (grams // CLASSES ** 2, grams // CLASSES % CLASSES, grams % CLASSES)
    vectors = np.ones((len(grams), DIMENSIONS), np.int8)
    for shift, place in enumerate(places):
        vectors *= np.roll(letters, shift, axis=1)[place]
    return vectors


def train(docs: DataFrame, seed: int = 7) -> LanguageModel:
    """Learn a prototype per non-null ``lang`` from every row of ``docs`` (text, lang).

    Only n-gram counts per language reach the driver: at most 59**3 for each language.
    Without labelled rows the model knows no language and answers ``und``.
    """
    counts = (docs.where(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(_count_n_grams, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs = np.array(counts.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(langs))
    scores = np.zeros((N_GRAMS, len(languages)), np.float32)
    if not languages:
        return LanguageModel([], scores)
    grams, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
    used, place = np.unique(grams, return_inverse=True)
    share = np.zeros((len(languages), len(used)), np.float64)
    for k, lang in enumerate(languages):
        own = langs == lang
        share[k, place[own]] = n[own] / max(1, n[own].sum())
    prototypes = np.zeros((len(languages), DIMENSIONS))
    steps = range(0, len(used), 20_000)
    for at in steps:
        prototypes += share[:, at:at + 20_000] @ _gram_vectors(used[at:at + 20_000], seed)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    for at in steps:
        scores[used[at:at + 20_000]] = _gram_vectors(used[at:at + 20_000], seed) @ prototypes.T
    return LanguageModel(languages, scores)


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in _LETTER.finditer(text))


def _predict(model: LanguageModel) -> Callable[[pa.Array], tuple[list[str], np.ndarray]]:
    def predict(column: pa.Array) -> tuple[list[str], np.ndarray]:
        data, offsets = utf8(column)
        ids = _n_grams(data, offsets) if len(data) else np.zeros(0, np.int32)
        names, best = [], np.zeros(len(column))
        for row, text in enumerate(column.to_pylist()):
            own = ids[offsets[row]:offsets[row + 1]]
            if not model.languages or not text or not has_letter(text):
                names.append(UNDETERMINED)
                continue
            dots = model.scores[own].sum(axis=0, dtype=np.float64)
            # n-gram vectors are nearly orthogonal, so a bundle's length follows its counts.
            ordered = np.sort(own)
            runs = np.diff(np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True]))
            length = np.sqrt(DIMENSIONS * np.square(runs, dtype=np.float64).sum())
            k = int(np.argmax(dots))
            names.append(model.languages[k])
            best[row] = min(1.0, max(0.0, dots[k] / length))
        return names, best
    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, 0 to 1) to every row, judged by ``text`` alone.

    Null texts and texts without a letter get ``und`` and 0. Columns of these names that
    ``docs`` already has are replaced. Rows are neither lost nor moved to other partitions.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predict(shared.value)
        for block in text_blocks(batches):
            names, scores = predict(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(names, pa.string()), pa.array(scores)],
                names=[*block.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(add, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model of the documents not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
