"""Removing passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else, in
the same document or another. That is a question about the corpus's suffix array: which
suffixes share their first ``length`` bytes with a neighbour? Sorting a suffix per byte would
shuffle many times the corpus, so the suffixes are sorted in two steps:

1. Every string of ``length`` bytes has an **anchor**: the place in it where a short substring
   has the smallest hash. Equal strings have their anchor at the same place. Successive
   strings with one anchor form a *run*; runs are counted by anchor and content hash, which
   settles the inside of long repeats with one row for about ``length`` / 2 bytes.
2. Where runs with one anchor differ, a repeat begins or ends. Only those runs' texts are
   brought together by anchor. There, suffixes are compared by polynomial prefix hashes,
   merge-sorted, and equal neighbours are verified with a second hash.

The same search works on words in place of bytes: each word is then one 64-bit hash, and equal
passages may differ in the white space between their words.

Copies of a run are counted before the shuffle and sent on once. Runs of a very common anchor
are cut into tiles, one task for every two of them, so that no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from cinerank.llm.components import settle
from cinerank.llm.texts import PrefixHashes, mix, read_table, text_blocks, utf8, word_bounds

GRAM = 64
# Runs that one task compares at a time (about 600 bytes each).
TILE_RUNS = 20_000
_PLACE = np.uint64((1 << 28) - 1)


def _units(column: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, or a hash per word, and each row's offsets into them."""
    data, offsets = utf8(column)
    if not words:
        return data, offsets
    if not len(data):
        return np.zeros(0, np.uint64), offsets
    starts, ends = word_bounds(data, offsets)
    hashes = mix(PrefixHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values."""
    padded = np.full(-(-len(values) // width) * width, np.uint64(2 ** 64 - 1))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: row, first start, number of starts, anchor place."""
    gram = min(GRAM, max(1, length // 4))
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "at", "anchor", "run")}
    hashes = PrefixHashes(data)
    grams = mix(hashes.of_width(gram))
    least = _least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    cuts = np.union1d(np.flatnonzero(np.r_[True, least[1:] != least[:-1]]),
                      offsets[:-1][offsets[:-1] < len(least)])
    row = np.searchsorted(offsets, cuts, side="right") - 1
    ends = np.minimum(np.r_[cuts[1:], len(least)], offsets[row + 1] - length + 1)
    kept = ends > cuts
    row, start, n = row[kept], cuts[kept], (ends - cuts)[kept]
    at = (least[start] & _PLACE).astype(np.int64)
    shape = ((at - start) * (2 * length) + n).astype(np.uint64)
    run = mix(hashes.of(start, start + n - 1 + length) + mix(shape))
    return {"row": row, "start": start - offsets[row], "n": n, "at": at - start,
            "anchor": grams[at].view(np.int64), "run": run.view(np.int64)}


def _run_table(docs: DataFrame, length: int, words: bool) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = _runs(*_units(block.column("text"), words), length)
            rows = pa.array(found.pop("row"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(rows), block.column("text_hash").take(rows),
                 *(pa.array(x.astype(np.int32 if k in ("start", "n", "at") else np.int64))
                   for k, x in found.items())],
                names=["doc_id", "text_hash", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_hash", "text").mapInArrow(
        find, f"doc_id {kind}, text_hash long, start int, n int, at int, anchor long, run long")


def _edges(docs: DataFrame, runs: DataFrame, length: int, words: bool) -> DataFrame:
    """Repeated starts (doc_id, text_hash, start, n) in runs that occur once as a whole."""
    by_anchor = Window.partitionBy("anchor")
    partial = (runs.withColumn("kinds", F.count("*").over(by_anchor)).where("kinds > 1")
               .withColumn("tiles", F.ceil(F.col("kinds") / TILE_RUNS).cast("int")))
    asked = partial.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        "anchor", "run", "start", "n", "tiles", (F.col("copies") == 1).alias("open"))).alias("asked"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, offsets = _units(block.column("text"), words)
            asked = block.column("asked")
            rows = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
            parts = asked.flatten()
            starts = offsets[rows] + parts.field("start").to_numpy()
            ends = starts + parts.field("n").to_numpy() + length - 1
            texts = pa.array([data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(rows), block.column("text_hash").take(rows),
                 *(parts.field(k) for k in ("anchor", "run", "start", "n", "tiles")),
                 parts.field("open").cast(pa.int32()), texts],
                names=["doc_id", "text_hash", "anchor", "run", "start", "n", "tiles", "open", "part"])

    parts = asked.join(docs, (asked["doc_id"].eqNullSafe(docs["doc_id"]))
                       & (asked["text_hash"] == docs["text_hash"])).select(
        docs["doc_id"], docs["text_hash"], "asked", "text").mapInArrow(
        cut, f"doc_id {kind}, text_hash long, anchor long, run long, start int, n int, "
             "tiles int, open int, part binary")
    own = F.pmod(F.col("run"), F.col("tiles")).cast("int")
    spread = runs.count() // TILE_RUNS + 1
    parts = (parts.withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("tile", F.least("own", "with")).withColumn("other", F.greatest("own", "with"))
             .withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(spread))))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = rows.column("n").to_numpy().astype(np.int64)
        texts = rows.column("part").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint64 if words else np.uint8)
        bases = np.cumsum([0] + [len(x) // data.itemsize for x in texts])[:-1]
        firsts = np.cumsum(np.r_[0, sizes])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(owner)) - firsts[owner]
        suffixes = bases[owner] + step
        hashes = PrefixHashes(data).of(suffixes, suffixes + length)
        order = np.argsort(hashes, kind="stable")
        check = PrefixHashes(data ^ data.dtype.type(0x5A)).of(suffixes, suffixes + length)[order]
        same = (hashes[order][1:] == hashes[order][:-1]) & (check[1:] == check[:-1])
        repeated = np.zeros(len(owner) + 1, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated[:-1] &= (rows.column("open").to_numpy() == 1)[owner]
        begins = np.flatnonzero(repeated[:-1] & ~(np.r_[False, repeated[:-2]] & (step > 0)))
        last = np.flatnonzero(repeated[:-1] & ~(repeated[1:] & (np.r_[step[1:], 0] > 0)))
        at = pa.array(owner[begins])
        start = rows.column("start").to_numpy()[owner[begins]] + step[begins]
        return pa.table({"doc_id": rows.column("doc_id").take(at),
                         "text_hash": rows.column("text_hash").take(at),
                         "start": pa.array(start.astype(np.int32)),
                         "n": pa.array((last - begins + 1).astype(np.int32))})

    return parts.groupBy("bucket", "tile", "other").applyInArrow(
        compare, f"doc_id {kind}, text_hash long, start int, n int")


def cut_repeats(docs: DataFrame, length: int = 400, words: bool = False) -> DataFrame:
    """Add what is left of each text without the repeated strings of ``length`` bytes.

    With ``words``, strings are ``length`` whole words, whatever white space is between them.

    New columns: ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches removed) and
    ``kept`` (the remaining bytes; a cut may fall inside a character). Strings never cross
    documents and are judged on the given texts, not on what is left of them. A null text
    counts as empty, an empty one stays as it is; of rows that repeat as a whole, each loses
    its text if that has ``length`` bytes (or words) or more. Columns with the new names are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    # Spark shuffles the texts once for both joins if these two frames hold the same columns.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    table = _run_table(texts, length, words)
    runs = settle(table.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "text_hash", "start", "n"))))
    whole = table.join(runs.where("copies > 1").select("anchor", "run"), ["anchor", "run"])
    found = whole.select("doc_id", "text_hash", "start", "n").union(_edges(texts, runs, length, words))
    spans = found.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "n")).alias("_spans")).toDF("_id", "_text", "_spans")
    joined = keyed.join(spans, keyed["doc_id"].eqNullSafe(spans["_id"])
                        & (keyed["_hash"] == spans["_text"]), "left").drop("_id", "_text", "_hash")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, offsets = utf8(block.column("text"))
            removed = np.zeros(len(data) + 1, np.int32)
            spans = block.column("_spans")
            rows = np.repeat(np.arange(len(spans)), np.nan_to_num(
                spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            first = spans.flatten().field("start").to_numpy()
            last = first + spans.flatten().field("n").to_numpy() + length - 2
            if words and len(data):
                starts, ends = word_bounds(data, offsets)
                own = np.searchsorted(starts, offsets)[rows]
                np.add.at(removed, starts[own + first], 1)
                np.add.at(removed, ends[own + last], -1)
            else:
                np.add.at(removed, offsets[rows] + first, 1)
                np.add.at(removed, offsets[rows] + last + 1, -1)
            gone = np.cumsum(removed)[:-1] > 0
            begins = np.zeros(len(data), bool)
            begins[1:] = gone[1:] & ~gone[:-1]
            firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[firsts] = gone[firsts]
            total, spots = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(begins)]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            names = [k for k in block.schema.names if k != "_spans"]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(k) for k in names), pa.array(np.diff(offsets)),
                 pa.array(np.diff(total[offsets])), pa.array(np.diff(spots[offsets])),
                 pa.array(kept, pa.binary())],
                names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, T.StructType([
        *docs.schema.fields, *(T.StructField(k, T.LongType()) for k in ("n_bytes", "n_removed", "n_spans")),
        T.StructField("kept", T.BinaryType())]))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur again, and the rest.

    ``text`` is the rest as a string; a character that a cut went through shows as U+FFFD.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
