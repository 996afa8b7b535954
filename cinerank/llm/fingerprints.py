"""Merkle tree fingerprints of documents.

A text is cut into sections (paragraphs with the line breaks behind them) and these into
sentences or pieces of bounded length. Sentence hashes are the leaves, a section's hash
covers its leaves, and the root covers the sections. Equal texts have equal roots; where two
roots differ, only sections with different hashes need to be opened to find the edits.
Everything here is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cinerank.llm.texts import read_table

# Rows of a doc_id range, about, and the most ranges.
RANGE_ROWS = 2_000
RANGES = 1 << 16
_SECTION = r"(?s)[^\n]+\n*|\n+"
_SENTENCE = r"(?s)[^.!?|\n]{1,64}[.!?|\n]*\s?|[.!?|\n]+\s?"


def tree(text: str) -> Column:
    """array<struct<hash, leaves>> of a text column: its sections with their leaf hashes."""
    return F.expr(f"""
        transform(regexp_extract_all(coalesce({text}, ''), r'{_SECTION}', 0), s ->
            transform(array(transform(regexp_extract_all(s, r'{_SENTENCE}', 0), p -> xxhash64(p))),
                      x -> named_struct('hash', xxhash64(x), 'leaves', x))[0])""")


def root(sections: str) -> Column:
    """The fingerprint: a SHA-256 over the hashes of the sections, which cover the leaves."""
    hashes = F.transform(F.col(sections), lambda s: F.hex(s["hash"]))
    return F.sha2(F.array_join(hashes, "-").cast("binary"), 256)


def likeness(a: str, b: str) -> Column:
    """Share of different leaves that two trees have in common, 0 to 1; 1 for equal trees."""
    def leaves(sections: str) -> Column:
        return F.array_distinct(F.flatten(F.col(f"{sections}.leaves")))
    total = F.size(leaves(a)) + F.size(leaves(b))
    common = F.size(F.array_intersect(leaves(a), leaves(b)))
    return F.when(F.col(a) == F.col(b), 1.0).when(total == 0, 1.0).otherwise(
        F.try_divide(2.0 * common, total))


def edits(a: str, b: str) -> Column:
    """Where tree ``b`` departs from ``a``: array<struct<section, leaves>>, counted from 0.

    ``leaves`` lists the leaves of a section of ``b`` that the same section of ``a`` lacks;
    sections with equal hashes aren't opened.
    """
    return F.expr(f"""
        filter(transform({b}, (s, i) -> named_struct('section', i, 'leaves',
            if(s.hash <=> get({a}, i).hash, array(),
               filter(transform(s.leaves, (x, k) ->
                          if(array_contains(coalesce(get({a}, i).leaves, array()), x), -1, k)), k -> k >= 0)))),
            x -> size(x.leaves) > 0)""")


def _constants(values: list, kind: str) -> Column:
    """An array of numbers, sent as one string instead of a literal for each."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def _place(docs: DataFrame, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are at or below a doc_id, by binary search; null for null."""
    array = _constants(bounds, docs.schema["doc_id"].dataType.simpleString())
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))] or [1]
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(array, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    return F.when(F.col("doc_id").isNotNull(), found)


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next doc_id; the first follows the last.

    Documents are dealt into ranges of doc_id, a number, with about equally many rows, and the
    first of each range is copied to the end of the range before it, so that neighbours meet
    without a global sort. Null doc_ids share the last range; rows with one doc_id are ordered
    by a hash of their text.
    """
    least, count = docs.agg(F.min("doc_id"), F.count("doc_id")).first()
    parts = min(RANGES, count // RANGE_ROWS + 2)
    shares = _constants([k / parts for k in range(1, parts)], "double")
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 4 * parts + 100)).first()[0] or []
    rows = docs.withColumn("_range", F.coalesce(_place(docs, sorted(set(bounds))), F.lit(RANGES)))

    # One row per range, so these windows see RANGES + 1 rows at the most, and so does the broadcast.
    ranges = (rows.groupBy("_range").agg(F.min("doc_id").alias("_first"))
              .withColumn("_before", F.lag("_range").over(Window.orderBy("_range")))
              .withColumn("_last", F.max("_range").over(Window.partitionBy())))
    same = F.col("doc_id").eqNullSafe(F.col("_first"))

    def place(target: str, copy: int) -> Column:
        return F.struct(F.col(target).alias("range"), F.lit(copy).alias("copy"))
    places = F.filter(F.array(
        place("_range", 0), F.when(same & F.col("_before").isNotNull(), place("_before", 1)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(least)), place("_last", 2))), lambda x: x.isNotNull())
    order = Window.partitionBy("_at.range").orderBy(
        "_at.copy", F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return (rows.join(F.broadcast(ranges), "_range").withColumn("_at", F.explode(places))
            .withColumn("next_text", F.lead("text").over(order)).where("_at.copy = 0")
            .drop("_range", "_first", "_last", "_before", "_at"))


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike their trees are.

    The edited version has its last half (rounded down) replaced by as many characters from
    the start of the next document. ``near_edited`` compares a text with its edited version,
    ``near_next`` with the next document. A null text counts as empty; two empty texts are
    alike. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = (F.col("n_chars") / 2).cast("int")
    return (with_next(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", F.concat(
                F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                F.substring("next_text", F.lit(1), half)))
            .withColumns({"tree": tree("text"), "edited_tree": tree("edited"), "next_tree": tree("next_text")})
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    root("tree").alias("fingerprint"), root("edited_tree").alias("edited_fingerprint"),
                    likeness("tree", "edited_tree").alias("near_edited"),
                    likeness("tree", "next_tree").alias("near_next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_with_edit(read_table(spark, data_dir, "documents"))
