"""The most similar items by the cosine of their vectors, exact over all pairs.

Comparing every item with every other grows with the square of the catalog. So items are put into
blocks around a centre, with the widest angle between the centre and a member as the block's
radius. Two items lie no closer than their blocks' centres less both radii. Each block first
finds its items' neighbours within itself; another block is only asked if it may hold
something closer than the worst of these.

Vectors and centres meet in Spark tasks, one per pair of blocks. Only the centres, about one row for
:data:`BLOCK_ITEMS` items, go to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cinerank.operators.topk import EPS64, exact_scores
from cinerank.session import checkpoint_root

BLOCK_ITEMS = 1_000
_NEIGHBOURS = "item_id long, similar_item_id long, similarity double"


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(exact_scores(vectors, vectors, *[np.arange(len(vectors))] * 2))[:, None]


def nearest(ids: np.ndarray, vectors: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, other row, cosine) of each row's ``k`` most similar others, ties to the lower id.

    A fast product finds all that may be among them; their cosines are then computed anew, in the
    order of the elements, so that equal vectors are equally similar.
    """
    keep = min(k + 1, len(others))  # one more, as an item may meet itself
    rows, columns = [], []
    unit, other_unit = _unit(vectors), _unit(others)
    for start in range(0, len(ids), 1000):
        cosines = unit[start:start + 1000] @ other_unit.T
        least = np.partition(cosines, len(others) - keep, axis=1)[:, len(others) - keep]
        row, column = np.nonzero(cosines >= least[:, None] - 16 * vectors.shape[1] * EPS64)
        rows.append(row + start)
        columns.append(column)
    row, column = np.concatenate(rows), np.concatenate(columns)
    differ = ids[row] != other_ids[column]
    row, column = row[differ], column[differ]
    own, other = (np.sqrt(exact_scores(x, x, *[np.arange(len(x))] * 2)) for x in (vectors, others))
    cosine = exact_scores(vectors, others, row, column) / (own[row] * other[column])
    order = np.lexsort((other_ids[column], -cosine, row))
    row, column, cosine = row[order], column[order], cosine[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], cosine[best]


def similar_items(vectors: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, position, similar_item_id, similarity): each item's ``k`` most similar others.

    ``vectors`` holds one (item_id, item_vec) per item, all of one length with finite elements.
    Vectors of zeros have no direction and are left out.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    items = (vectors.where(F.exists("item_vec", lambda x: x != 0)).select("item_id", "item_vec").checkpoint())
    blocks = items.count() // BLOCK_ITEMS + 1
    # The centres are the items with the smallest hashes: a sample that depends on the ids alone.
    centres = items.orderBy(F.xxhash64("item_id"), "item_id").limit(blocks).toArrow()
    if not centres.num_rows:
        return spark.createDataFrame([], "item_id long, position int, similar_item_id long, similarity double")
    shared = spark.sparkContext.broadcast(_unit(_matrix(centres.column("item_vec"), len(centres))))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                cosines = _unit(_matrix(batch.column("item_vec"), batch.num_rows)) @ shared.value.T
                angles = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cosines.argmax(axis=1)), pa.array(angles)],
                    names=["item_id", "item_vec", "block", "angle"])

    vector = vectors.schema["item_vec"].dataType.simpleString()
    placed = items.mapInArrow(place, f"item_id long, item_vec {vector}, block long, angle double").checkpoint()
    radius = np.full(blocks, -1.0)
    for row in placed.groupBy("block").agg(F.max("angle").alias("radius")).collect():  # a row per centre
        radius[row.block] = row.radius

    def within(table: pa.Table) -> pa.Table:
        """The blocks that may hold closer items than an item's own block does."""
        ids, own = table.column("item_id").to_numpy(), _matrix(table.column("item_vec"), len(table))
        block = table.column("block")[0].as_py()
        row, _, cosine = nearest(ids, own, ids, own, k)
        worst = np.full(len(ids), np.pi)
        full = np.bincount(row, minlength=len(ids)) == k
        last = np.searchsorted(row, np.arange(len(ids)), side="right") - 1
        worst[full] = np.arccos(np.clip(cosine[last[full]], -1, 1))
        gap = np.arccos(np.clip(_unit(own) @ shared.value.T, -1, 1)) - radius
        item, other = np.nonzero((gap <= worst[:, None] + 1e-7) & (radius >= 0) | (np.arange(blocks) == block))
        return pa.table({"item_id": ids[item], "item_vec": table.column("item_vec").take(item), "block": other})

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            return pa.table({"item_id": np.zeros(0, np.int64), "similar_item_id": np.zeros(0, np.int64),
                             "similarity": np.zeros(0)})
        ids, other = asking.column("item_id").to_numpy(), held.column("item_id").to_numpy()
        row, column, cosine = nearest(ids, _matrix(asking.column("item_vec"), len(asking)), other,
                                      _matrix(held.column("item_vec"), len(held)), k)
        return pa.table({"item_id": ids[row], "similar_item_id": other[column], "similarity": cosine})

    asking = placed.groupBy("block").applyInArrow(within, f"item_id long, item_vec {vector}, block long")
    found = asking.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(compare, _NEIGHBOURS)
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id")
    return (found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("item_id", "position", "similar_item_id", "similarity"))
