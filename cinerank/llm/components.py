"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank.session import checkpoint_root


def settle(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared checkpoint folder and cut its lineage there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def _with_least(edges: DataFrame) -> DataFrame:
    """Add ``least``, the smallest ``b`` of each ``a``.

    The second key makes Spark shuffle both sides for this join alone, which lets it split
    the links of a hub over several tasks.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("spread", F.xxhash64("a"))
    return edges.withColumn("spread", F.xxhash64("a")).join(least, ["a", "spread"]).drop("spread")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_with_least(both).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    tied = _with_least(edges)
    return (tied.select(F.explode(F.array(
        F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        .select("col.*").where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of one orderable type).

    ``root`` is the smallest node that can be reached. Links to itself and links with a null
    end are ignored, so a node without other links has no row. Each pass aggregates per node
    before its shuffle and keeps at most one link per node and neighbour; passes double the
    distance covered, and the table of links never leaves the executors.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = settle(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = new
        edges = settle(_small_star(_large_star(edges)))
