"""Exact similarity join of documents on their word shingles.

Documents are linked when the overlap of their shingle sets reaches a given share of the
union. Finding the links takes three steps, none of which compares all pairs:

1. **Blocks.** Two linked sets differ in few shingles. If the hash range is cut into more
   parts than that, some parts of both sets are the same, so their hashes are keys that
   linked sets share. As linked sets share several, each set can do without its most common
   keys: these are what documents share that only have a passage in common. Copies count
   once here, however many there are. Documents that share a remaining key, directly or
   through others, form a block.
2. **Count trees.** Within a block, an R-tree over group counts
   (:mod:`cinerank.llm.count_tree`) finds the pairs whose overlap can be large enough, and
   the shingle sets themselves decide. Large blocks are cut into tiles, one task for every
   two of them, so a task's memory stays bounded and no pair is missed.
3. **Components** of the verified links, and the number of links of each document. The links
   themselves are counted where they are found: a group's links grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cinerank.llm.components import components, settle
from cinerank.llm.count_tree import linked_groups
from cinerank.llm.texts import mix, read_table, shingle_sets, text_blocks

# Beyond so many shingles, a block is cut into tiles.
TILE_SHINGLES = 2_000_000
# Least number of parts more than the largest difference. So many parts of linked sets agree.
SPARE = 3


@cache
def _size_class(size: int, percent: int) -> tuple[int, int]:
    """Number and upper limit of the size class; a class spans more than a linked pair can."""
    top, k = 2, 0
    while top <= size:
        top, k = max(top + 1, top * 142 // 100, -(-top * 100 // percent) + 1), k + 1
    return k, top


def _block_keys(elements: np.ndarray, percent: int) -> list[tuple[np.ndarray, int, int]]:
    """(keys, size class, number of keys to drop) for each size class of a sorted set of hashes.

    Any two linked, different sets agree in ``spare`` parts of a common class. Of the agreeing
    parts, take the one whose key is the rarest in the corpus: in both sets, at least
    ``spare - 1`` parts have more common keys, so it is still there when each set drops that
    many of its most common ones. Empty parts are taken for the most common; a set with too
    many of them keeps all its keys.
    """
    classes = {_size_class(len(elements), percent),
               _size_class(len(elements) * 100 // percent, percent)}
    sums = np.r_[np.uint64(0), np.cumsum(mix(elements))]
    keys = []
    for k, top in sorted(classes):
        most = 2 * (top - 1) * (100 - percent) // (100 + percent)
        if not most:  # linked sets of this size are the same
            continue
        spare = SPARE + most // 2
        parts = most + spare
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        at = np.r_[0, np.searchsorted(elements, cuts), len(elements)]
        own = mix(sums[at[1:]] - sums[at[:-1]]
                  + mix(np.arange(parts, dtype=np.uint64) + np.uint64(k << 32)))
        filled = at[1:] > at[:-1]
        left = spare - 1 - int((~filled).sum())
        keys.append((own[filled], k, left) if left >= 0 else (own, k, 0))
    return keys


def _set_hashes(elements: np.ndarray) -> tuple[int, int]:
    """A 128-bit hash of a set, as two signed numbers."""
    return (int(mix(elements).sum().view(np.int64)),
            int(mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)))


def shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, h1, h2) per row: the size and a 128-bit hash of its shingle set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block.column("text"), width)
            hashes = np.array([_set_hashes(x) for x in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(hashes[:, 0]), pa.array(hashes[:, 1])],
                names=["doc_id", "n_shingles", "h1", "h2"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                 "n_shingles long, h1 long, h2 long")


def _key_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, h1, rule) for each key of each set, once per task however many copies it reads."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for block in text_blocks(batches):
            keys, sets = [], []
            for elements in shingle_sets(block.column("text"), width):
                h1 = _set_hashes(elements)[0]
                if len(elements) and h1 not in seen:
                    seen.add(h1)
                    for own, k, drop in _block_keys(elements, percent):
                        keys.append(own)
                        sets.append((len(own), h1, k << 32 | drop))
            if keys:
                sizes, h1, rule = np.array(sets, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(h1, sizes)),
                     pa.array(np.repeat(rule, sizes))], names=["key", "h1", "rule"])

    return docs.select("text").mapInArrow(emit, "key long, h1 long, rule long")


def _blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(h1, block) for the sets that share a key with a different set."""
    keys = _key_table(docs, width, percent)
    # Short sets have few keys, but a key gets only one row per task from all copies of a set.
    # A long set's rows are spread over many keys, so even a large group of near copies adds
    # to every task alike.
    ordered, whole = Window.partitionBy("key").orderBy("h1"), Window.partitionBy("key")
    new = F.coalesce(F.col("h1") != F.lag("h1").over(ordered), F.lit(True))
    shared = (keys.withColumn("new", new)
              .withColumn("n", F.sum(F.col("new").cast("int")).over(whole)).where("new AND n > 1"))
    common = F.row_number().over(Window.partitionBy("h1", "rule").orderBy(F.desc("n"), "key"))
    rare = shared.withColumn("common", common).where("common > (rule & 4294967295)")
    hub = F.min("h1").over(ordered)
    links = rare.select("h1", hub.alias("hub")).where("h1 <> hub").distinct()
    return components(links).toDF("h1", "block")


def _links_in_tiles(members: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b, h1, links) for each linked document: one that links reach, its set and number of links."""
    def link(key: tuple, rows: pa.Table) -> pa.Table:
        ids, meant = rows.column("doc_id").combine_chunks(), rows.column("h1").to_pylist()
        sets = [x for chunk in rows.column("text").chunks for x in shingle_sets(chunk, width)]
        # Another text under the same doc_id isn't meant; it may belong to another block.
        sets = [x if _set_hashes(x)[0] == h1 else x[:0] for x, h1 in zip(sets, meant)]
        # Two tiles meet to compare their sets with each other's; each tile's own pairs have a task too.
        sides = None if key[1] == key[2] else rows.column("own").to_numpy()
        group, links = linked_groups(sets, percent, rows.column("copies").to_numpy(), sides)
        tied = np.flatnonzero(links)
        return pa.table({"a": ids.take(pa.array(tied)), "b": ids.take(pa.array(group[tied])),
                         "h1": rows.column("h1").take(pa.array(tied)), "links": pa.array(links[tied])})

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.groupBy("block", "tile", "other").applyInArrow(
        link, f"a {kind}, b {kind}, h1 long, links long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and n_links.

    ``component_id`` is the smallest doc_id that links reach, itself included; ``n_links`` is the
    number of other rows that the document is linked with. A document
    shorter than ``width`` words has its whole word sequence as its one shingle; one without
    words (or with null text) is linked with nothing. A row without doc_id can't be named by
    others: it takes no part in links: its component_id is null, its n_links 0. Rows that repeat a
    doc_id are linked each by their own text. Other columns of ``docs`` are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be over 0 and at most 100")
    docs = docs.select("doc_id", "text")
    named = docs.where(F.col("doc_id").isNotNull())
    table = settle(shingle_table(docs, width))
    first = (table.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("h1", "h2")
             .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"),
                  F.count("*").alias("copies")))

    blocks = first.join(_blocks(named, width, percent), "h1")
    sizes = blocks.groupBy("block").agg(F.sum("n_shingles").alias("total"))
    tiles = F.ceil(F.col("total") / TILE_SHINGLES).cast("int")
    placed = (blocks.join(sizes, "block")
              .withColumn("own", F.pmod(F.xxhash64("first"), tiles).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), tiles - 1)))
              .select(F.col("first").alias("doc_id"), "h1", "copies", "block", "own",
                      F.least("own", "with").alias("tile"), F.greatest("own", "with").alias("other")))
    links = settle(_links_in_tiles(placed.join(named, "doc_id"), width, percent))
    roots = components(links.select("a", "b")).toDF("first", "root")
    counts = links.groupBy(F.col("a").alias("first"), "h1").agg(F.sum("links").alias("links"))

    sets = first.join(roots, "first", "left").join(counts, ["first", "h1"], "left").select(
        "h1", "h2", F.coalesce("root", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    has_id = F.col("doc_id").isNotNull()
    return table.join(sets, ["h1", "h2"], "left").select(
        "doc_id", "n_shingles", F.when(has_id, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(has_id, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90% or more, and each one's links."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
