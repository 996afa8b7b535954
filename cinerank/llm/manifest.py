"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of each group are leaves in the order of a key. Every 16 consecutive nodes become the
digest of their concatenated digests until one is left, the group's subroot; the subroots form a
tree of the same kind, up to the root. A row that changed no longer folds to the root.

A digest is 64 hex digits, so a level of the tree can be kept as one long string in which every
node has its place. Leaves are dealt into aligned blocks of 4,096. In a block, each level is a
string; its substrings of 1,024 digits give the level above, and what stands left and right of a
node within such a substring are its siblings. The block's top is a leaf of a smaller tree of the
same kind, so the tree of any group is built in a few steps, each with short rows only: texts never
leave the task that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinerank.llm.components import settle

# Three levels of 16 nodes to a parent.
BLOCK = 16 ** 3

# Levels are binary: Spark finds a place in a string by counting characters, in bytes at once.
_PARENTS = """CAST(array_join(transform(sequence(0, (length({0}) - 1) DIV 1024),
    run -> sha2(substring({0}, run * 1024 + 1, 1024), 256)), '') AS BINARY)"""
# Siblings of node number {0} of a block, level by level; a run is the 16 nodes of one parent.
_SIBLINGS = """transform(levels, (level, up) -> named_struct(
    'left', substring(level, shiftright({0}, 4 * up + 4) * 1024 + 1, (shiftright({0}, 4 * up) % 16) * 64),
    'right', substring(level, shiftright({0}, 4 * up) * 64 + 65, (15 - shiftright({0}, 4 * up) % 16) * 64)))"""
_NO_SIBLINGS = "CAST(array() AS ARRAY<STRUCT<left: BINARY, right: BINARY>>)"


def digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields' lengths and values, so that no other fields give the same text."""
    texts = [F.col(x).cast("string") if isinstance(x, str) else x for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def fold(leaf: str, siblings: str = "siblings") -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.expr(f"""CAST(aggregate({siblings}, CAST({leaf} AS BINARY), (node, level) ->
        CAST(sha2(concat(level.left, node, level.right), 256) AS BINARY)) AS STRING)""")


def proof_digest(siblings: str = "siblings") -> Column:
    """SHA-256 of all siblings from the leaf to the root, left to right."""
    return F.expr(f"""sha2(aggregate({siblings}, CAST('' AS BINARY), (text, level) ->
        concat(text, level.left, level.right)), 256)""")


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its ``grp`` and the group's size ``n``, without sorting a group in one task."""
    rows = settle(rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
                  .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    parts = rows.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("grp")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("grp", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(whole).alias("n"))
    return rows.join(offsets, ["grp", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(grp, block, n, rows, levels, top) from nodes (grp, place, n, node, row).

    A group's only block ends with the level that has a single node, others after three levels.
    """
    blocks = (nodes.groupBy("grp", F.expr(f"place DIV {BLOCK}").alias("block"))
              .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("rows"))
              .withColumn("level0", F.expr("CAST(array_join(rows.node, '') AS BINARY)")))
    for k in range(3):
        more = f"n > {BLOCK} OR length(level{k}) > 64"
        blocks = blocks.withColumn(f"level{k + 1}", F.expr(f"IF({more}, {_PARENTS.format(f'level{k}')}, NULL)"))
    top = F.coalesce("level3", "level2", "level1", "level0").cast("string")
    levels = F.expr("array_compact(array(" + ", ".join(
        f"IF(level{k + 1} IS NULL, NULL, level{k})" for k in range(3)) + "))")
    return settle(blocks.select("grp", "block", "n", F.col("rows.row").alias("rows"), levels.alias("levels"),
                                top.alias("top")))


def _heights(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all groups, then those of their tops, until every group has a single block."""
    heights = [_blocks(nodes)]
    while not (wide := heights[-1].where(F.col("n") > BLOCK)).isEmpty():
        heights.append(_blocks(wide.select(
            "grp", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
            F.col("top").alias("node"), F.lit(None).cast("string").alias("row"))))
    return heights


def _tops(heights: list[DataFrame]) -> DataFrame:
    """(grp, top) of every group's last block."""
    tops = [blocks.where(F.col("n") <= BLOCK).select("grp", "top") for blocks in heights]
    for other in tops[1:]:
        tops[0] = tops[0].union(other)
    return tops[0]


def _with_siblings(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """(grp, top, row, siblings) for each leaf, given (grp, top, siblings) of every group's top."""
    above = above.withColumnRenamed("siblings", "above")
    passed = None
    for blocks in reversed(heights):
        blocks = blocks.drop("top")
        placed = blocks.where(F.col("n") <= BLOCK).join(above, "grp")
        if passed is not None:
            placed = placed.unionByName(blocks.where(F.col("n") > BLOCK).join(passed, ["grp", "block"]))
        leaves = placed.select("grp", "top", "block", F.expr(
            "inline(transform(rows, (row, k) -> named_struct('k', k, 'row', row, "
            f"'siblings', concat({_SIBLINGS.format('k')}, above))))"))
        passed = leaves.select("grp", "top", (F.col("block") * BLOCK + F.col("k")).alias("block"),
                               F.col("siblings").alias("above"))
    return leaves.select("grp", "top", "row", "siblings")


def with_proofs(leaves: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings`` to rows that hold a digest in column ``leaf``.

    ``siblings`` lists for each level, from the leaf up, the digests left and right of the row's
    node below its parent; it is empty if the row is all there is. Groups are strings in the order
    of their bytes, rows of a group ascend by ``key``; nulls come first and are a group of their
    own. Rows with equal keys are ordered by their digests. An empty table has no root and gives
    no rows. Columns of the new names are replaced.
    """
    row = F.struct(*(f"`{c}`" for c in leaves.columns if c not in ("subroot", "root", "siblings")))
    # A prefix sets null apart from the empty string and keeps it first.
    grp = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    nodes = leaves.select(grp.alias("grp"), F.col(key).alias("key"), F.col(leaf).alias("node"), row.alias("row"))
    heights = _heights(_ranked(nodes, ["key", "node"]).drop("key"))
    tops = _tops(heights)
    upper = _heights(_ranked(tops.select(F.lit("").alias("grp"), F.col("top").alias("node"),
                                         F.col("grp").alias("row")), ["row"]))
    root = _tops(upper)
    below = _with_siblings(upper, root.withColumn("siblings", F.expr(_NO_SIBLINGS)))
    above = tops.join(below.select(F.col("row").alias("grp"), "siblings"), "grp")
    found = root.first()
    return _with_siblings(heights, settle(above)).select(
        "row.*", F.col("top").alias("subroot"), F.lit(found and found.top).cast("string").alias("root"), "siblings")
