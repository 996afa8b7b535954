"""Near-duplicate documents, found by a chosen-path join of their shingle sets.

Two sets with a large overlap often have the same smallest shingle under a random hash. So each
set descends a tree: at every node it follows the branch of its smallest shingle there.

1. **Trees.** A node with few sets is a leaf, and so is one whose sets nearly all take the same
   branch, because they are alike. Other nodes branch further. A linked pair may part on its way,
   so independent trees are repeated until the chance to miss it is below :data:`MISS`.
2. **Leaves.** All sets of a small leaf are compared by the parity of their shingles in 512
   groups. The parities of two sets differ in no more groups than the sets have shingles apart,
   so linked pairs pass. The sets of a large leaf are taken to be candidates as they are.
3. **Links.** Sets tied by candidates form a block, within which the full sets decide. A large
   block is cut into tiles that all hold its first set, which near copies are usually linked
   with; only sets that this leaves apart are compared with the other tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm.components import components, settle
from cinerank.llm.texts import mix, read_table, shingle_sets, text_blocks

LEVELS = 3
# Largest chance that no tree brings two linked sets into one leaf. It holds for the deepest
# leaves; at the first level it is its third power.
MISS = 1e-4
# A node with more sets branches further.
LEAF_SETS = 200
# Sets that one task compares at a time, in leaves and in blocks (in shingles).
BUCKET_SETS = 100_000
TILE_SHINGLES = 1_000_000
# A table of at most so many node numbers (16 bytes each) is broadcast.
BROADCAST_NODES = 500_000
GROUP_BITS = 9
# Elements of a set whose parities are taken, about.
SKETCHED = 500


def tree_count(percent: int) -> int:
    """Trees needed so that sets with this overlap share a leaf, however deep it lies."""
    together = (percent / 100) ** LEVELS
    return 1 if together == 1 else math.ceil(math.log(MISS) / math.log(1 - together))


def _halvings(sizes: np.ndarray) -> np.ndarray:
    """How often a set must be halved until about SKETCHED elements are left."""
    return np.ceil(np.log2(np.maximum(sizes, SKETCHED) / SKETCHED)).astype(np.int64)


def parities(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits that say whether each of 512 groups holds an odd number of a set's elements.

    Of a large set, only the elements that end in enough zero bits count. Each set has a second
    row of bits with one zero more, to be compared with sets of the next size.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    halved = np.repeat(_halvings(sizes), sizes).astype(np.uint64)
    group = (elements >> np.uint64(64 - GROUP_BITS)).astype(np.int64) + (owner << GROUP_BITS)
    rows = []
    for more in (0, 1):
        taken = elements & ((np.uint64(1) << (halved + np.uint64(more))) - np.uint64(1)) == 0
        odd = np.zeros(len(sizes) << GROUP_BITS, bool)
        groups, counts = np.unique(group[taken], return_counts=True)
        odd[groups[counts & 1 == 1]] = True
        rows.append(np.packbits(odd).view(np.uint64).reshape(len(sizes), -1))
    return np.stack(rows, axis=1)


def may_link(bits: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` may have ``percent`` of their union in common, by their parities."""
    own, other = _halvings(sizes[a]), _halvings(sizes[b])
    halved = np.maximum(own, other)
    most = (100 - percent) * (sizes[a] + sizes[b]) / (100 + percent)
    # Of a large set's elements, six standard deviations more may be taken than expected.
    expected = most / 2.0 ** halved
    apart = np.bitwise_count(bits[a, np.minimum(halved - own, 1)] ^ bits[b, np.minimum(halved - other, 1)])
    return ((np.abs(sizes[a] - sizes[b]) <= most)
            & (apart.sum(axis=-1, dtype=np.int64) <= expected + np.where(halved > 0, 6 * np.sqrt(expected), 0)))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links reach from it.

    A set is compared only with those not reached yet, so near copies cost few comparisons.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    bits = parities(np.concatenate(sets), sizes)
    left = np.flatnonzero(sizes)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            k = reached.pop()
            maybe = np.flatnonzero(may_link(bits, sizes, np.full(len(left), k), left, percent))
            if not len(maybe):
                continue
            others = np.concatenate([sets[x] for x in left[maybe]])
            at = np.minimum(np.searchsorted(sets[k], others), sizes[k] - 1)
            ends = np.cumsum(sizes[left[maybe]])
            common = np.diff(np.r_[0, np.cumsum(sets[k][at] == others)[ends - 1]])
            new = maybe[(100 + percent) * common >= percent * (sizes[k] + sizes[left[maybe]])]
            group[left[new]] = first
            reached.extend(left[new])
            left = np.delete(left, new)
    return group


def _set_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, a 128-bit id of the set, its parities and the
    node it passes at each level (p1, p2, p3; one element for each tree)."""
    trees = tree_count(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(1).integers(0, 2 ** 64, (LEVELS, trees), np.uint64) | np.uint64(1)
        for block in text_blocks(batches):
            sets = shingle_sets(block.column("text"), width)
            sizes = np.array([len(x) for x in sets], np.int64)
            elements, filled = np.concatenate(sets), np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            ids = np.zeros((len(sets), 2), np.uint64)
            node = np.zeros((len(sets), trees), np.uint64)
            node[:] = np.arange(trees, dtype=np.uint64)
            levels = []
            if len(filled):
                for k, salt in enumerate((0, 0x5851F42D4C957F2D)):
                    ids[filled, k] = np.add.reduceat(mix(elements ^ np.uint64(salt)), starts)
            for level in factors:
                if len(filled):
                    for tree, factor in enumerate(level):
                        node[filled, tree] += np.minimum.reduceat(elements * factor, starts)
                node = mix(node)
                levels.append(pa.ListArray.from_arrays(
                    np.arange(0, node.size + 1, trees, dtype=np.int32), node.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"), pa.array(sizes),
                 pa.array([x.tobytes() for x in ids], pa.binary()),
                 pa.array([x.tobytes() for x in parities(elements, sizes)], pa.binary()), *levels],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "bits", "p1", "p2", "p3"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {kind}, text_hash long, n_shingles long, set_id binary, "
                                     "bits binary, p1 array<long>, p2 array<long>, p3 array<long>")


def _with_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join a table of few nodes, each a group of more than LEAF_SETS rows, to the rows."""
    nodes = settle(nodes)
    return rows.join(F.broadcast(nodes) if nodes.count() <= BROADCAST_NODES else nodes, "node", "left")


def _leaves(sets: DataFrame) -> DataFrame:
    """(node, set_id, n_shingles, bits, hub) per set and tree; large leaves have a hub, a set of theirs."""
    rows = (sets.select("set_id", "n_shingles", "bits", F.inline(F.arrays_zip("p1", "p2", "p3")))
            .withColumnRenamed("p1", "node"))
    for branch in ("p2", "p3"):
        sizes = (rows.groupBy("node", branch).count().groupBy("node")
                 .agg(F.sum("count").alias("n"), F.max("count").alias("most")))
        varied = sizes.where((F.col("n") > LEAF_SETS) & (2 * F.col("most") <= F.col("n")))
        rows = (_with_nodes(rows, varied.select("node", F.lit(True).alias("varied")))
                .withColumn("node", F.when(F.col("varied"), F.col(branch)).otherwise(F.col("node")))
                .drop("varied"))
    large = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("set_id").alias("hub"))
    return _with_nodes(rows.drop("p2", "p3"), large.where(F.col("n") > LEAF_SETS).select("node", "hub"))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that tie together all sets which may be linked."""
    leaves = _leaves(sets)
    buckets = sets.count() * tree_count(percent) // BUCKET_SETS + 1

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        node, sizes = rows.column("node").to_numpy(), rows.column("n_shingles").to_numpy()
        bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(node), 2, -1)
        left, right, step = [], [], 1
        pairs = np.flatnonzero(node[1:] == node[:-1])
        while len(pairs):
            near = pairs[may_link(bits, sizes, pairs, pairs + step, percent)]
            left.append(near)
            right.append(near + step)
            step += 1
            pairs = pairs[pairs + step < len(node)]
            pairs = pairs[node[pairs] == node[pairs + step]]
        first, before = np.arange(len(node)), None
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            while before is None or (first != before).any():
                before = first.copy()
                np.minimum.at(first, b, before[a])
                np.minimum.at(first, a, before[b])
        tied = np.flatnonzero(first != np.arange(len(node)))
        ids = rows.column("set_id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(tied)), "b": ids.take(pa.array(first[tied]))})

    small = (leaves.where("hub IS NULL").drop("hub")
             .groupBy(F.pmod("node", F.lit(buckets)).alias("bucket")).applyInArrow(compare, "a binary, b binary"))
    return small.union(leaves.where("hub IS NOT NULL").select("set_id", "hub"))


def _links(placed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) of set ids that connect what is connected among the sets placed together."""
    def link(rows: pa.Table) -> pa.Table:
        group = linked_groups([x for chunk in rows.column("text").chunks for x in shingle_sets(chunk, width)],
                              percent)
        tied = np.flatnonzero(group != np.arange(len(group)))
        ids = rows.column("set_id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(tied)), "b": ids.take(pa.array(group[tied]))})

    texts = placed.join(docs, ["doc_id", "text_hash"])
    return (texts.select("block", "tile", "other", "set_id", "text").groupBy("block", "tile", "other")
            .applyInArrow(link, "a binary, b binary"))


def _verified(sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_id, root) for the sets that are linked with others."""
    blocks = components(_candidates(sets, percent)).toDF("set_id", "block")
    members = blocks.join(sets.select("set_id", "doc_id", "text_hash", "n_shingles"), "set_id")
    tiles = F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles")
    members = settle(members.join(members.groupBy("block").agg(tiles), "block")
                     .withColumn("own", F.pmod(F.xxhash64("set_id"), "tiles").cast("int")))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    places = F.when(F.col("set_id") == F.col("block"), every).otherwise(F.array("own"))
    links = settle(_links(members.withColumn("tile", F.explode(places)).withColumn("other", F.lit(0)),
                          docs, width, percent))
    roots = components(links).toDF("set_id", "root")

    rooted = (members.where("tiles > 1").join(roots, "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    hubs = rooted.where(F.col("set_id") == F.col("block")).select("block", F.col("root").alias("main"))
    apart = settle(rooted.join(hubs, "block").where("root <> main").drop("root", "main"))
    if apart.isEmpty():
        return roots
    asked = apart.select("block", F.col("own").alias("tile")).distinct()
    pairs = (apart.withColumn("tile", F.col("own")).withColumn("other", F.explode(every))
             .unionByName(members.join(asked, "block").withColumn("other", F.col("own"))))
    return components(links.union(_links(pairs, docs, width, percent))).toDF("set_id", "root")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked if the overlap of their ``width``-word shingles is at least ``percent``
    of the union. ``component_id`` is the smallest doc_id that links reach, itself included; the
    document with that id is ``kept``. A document shorter than ``width`` words has its whole word
    sequence as its one shingle; one without words (or with null text) is linked with nothing
    and kept. So is a row without doc_id, which can't be named by others: its component_id is
    null. Rows that repeat a doc_id are linked each by their own text, and exact copies among
    them are kept or left out alike. Other columns of ``docs`` are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be over 0 and at most 100")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    table = settle(_set_table(docs, width, percent))
    sets = settle(table.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_id")
                  .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"),
                       *(F.first(c).alias(c) for c in ("n_shingles", "bits", "p1", "p2", "p3")))
                  .select("first.*", "set_id", "n_shingles", "bits", "p1", "p2", "p3"))
    roots = _verified(sets, docs, width, percent)

    tied = sets.select("set_id", "doc_id").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    least = tied.groupBy("root").agg(F.min("doc_id").alias("component"))
    classes = tied.join(least, "root").select("set_id", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (table.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that no two share 80% of their 2-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2, percent=80)
