"""Dataset manifests against a tree built step by step. All rows are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cinerank.llm import manifest
from tests.llm.test_operators import odd_docs

__all__ = ["odd_docs"]


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The root and, for each leaf, its siblings to the left and right at every level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append((nodes[run[0]:k], nodes[k + 1:run[-1] + 1]))
        below = [sum((below[k] for k in run), []) for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def test_manifest_matches_a_plain_tree(spark):
    # Sizes around the borders of runs and blocks; "" and null are groups of their own.
    sizes = {None: 1, "": 16, "B": 17, "a": 257, "é": 4096, "Ω": 4096 + 17}
    rows = [(k, source, sha(str(source), str(k))) for source, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "key long, source string, leaf string").repartition(7)
    found = manifest.with_proofs(leaves, "source", "key", "leaf").select(
        "*", manifest.proof_digest().alias("proof"), manifest.fold("leaf").alias("folded"),
        F.expr("transform(siblings, s -> length(s.left) + length(s.right))").alias("lengths")).drop("siblings")
    subroots = {s: tree([leaf for _, source, leaf in rows if source == s]) for s in sizes}
    root, upper = tree([subroots[s][0] for s in sizes])
    found = {(r.source, r.key): r for r in found.collect()}
    assert len(found) == len(rows)
    for (source, (subroot, paths)), above in zip(subroots.items(), upper):
        for k, path in enumerate(paths):
            r = found[source, k]
            path = path + above
            assert (r.subroot, r.root, r.folded) == (subroot, root, root)
            assert r.proof == sha(*(x for left, right in path for x in left + right))
            assert r.lengths == [64 * len(left + right) for left, right in path]


def test_changed_rows_do_not_fold_to_the_root(odd_docs):
    columns = ["doc_id", "source", "lang", "text"]
    leaves = odd_docs.withColumn("leaf", manifest.digest(*columns)).withColumn("root", F.lit("replaced"))
    rows = manifest.with_proofs(leaves, "source", "doc_id", "leaf")
    changed = manifest.digest("doc_id", "source", "lang", F.concat("text", F.lit("!")))
    found = (rows.withColumn("changed", changed)
             .select("text", "root", manifest.fold("leaf").alias("same"), manifest.fold("changed").alias("other")).collect())
    assert len(found) == odd_docs.count() and len({r.root for r in found}) == 1
    assert all(r.same == r.root and (r.other == r.root) == (r.text is None) for r in found)


def test_fields_cannot_be_mistaken(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("-", None), ("1:a", "b")], "x string, y string")
    assert rows.select(manifest.digest("x", "y").alias("d")).distinct().count() == 6
    assert rows.select(manifest.digest("x", "y").alias("d")).first().d == sha("1:a1:b")


def test_an_empty_table_has_no_root(spark):
    empty = spark.createDataFrame([], "source string, key long, leaf string")
    assert manifest.with_proofs(empty, "source", "key", "leaf").count() == 0
