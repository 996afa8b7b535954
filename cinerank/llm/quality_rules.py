"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule; policies are versioned masks over those bits, so that another policy, or the
effect of dropping a rule, needs no second look at the texts. Everything here is Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.texts import read_table

_BLANK = r"[\x20\x09-\x0D]+"


def _measures() -> dict[str, Column]:
    """Measurements of a row that has ``_words`` and ``_lines`` (arrays) and ``text``."""
    windows = F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
                             (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) AS h, i AS i)))""")
    return {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": windows,
    }


# A window of three words is repeated if one of its neighbours in hash order is the same; its
# words are the places i, i + 1 and i + 2.
_REPEATED_WORDS = """
    size(array_distinct(flatten(transform(
        filter(_windows, (x, k) -> x.h = get(_windows, k - 1).h OR x.h = get(_windows, k + 1).h),
        x -> array(x.i, x.i + 1, x.i + 2)))))"""


@dataclass(frozen=True)
class Rule:
    """A named condition, in SQL over the measurements, under which a document fails."""

    name: str
    fails: str


# The place of a rule is its bit: add new rules at the end, never reuse a place.
RULES = (
    Rule("short", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 5 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A version of what is asked of a document: no failure among these rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        places = {rule.name: k for k, rule in enumerate(RULES)}
        return sum(1 << places[name] for name in self.rules)


BASE = Policy("base-1", ("short", "repeated_words"))
WEB_TEXT = Policy("web-text-1", tuple(rule.name for rule in RULES))


def ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements and ``failures``, the bits of the rules that a text fails.

    Words are runs of characters other than white space. A null text has no words, no lines
    and no symbols, like an empty one. Columns with the new names are replaced. Rows are
    judged where they are: there is no shuffle.
    """
    words = F.filter(F.split("_text", _BLANK, -1), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.length(F.trim(
        line, F.lit(" \t\u000b\f\r"))) > 0)
    names = [c for c in docs.columns if c not in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "failures")]
    measured = (docs.select(*(F.col(f"`{c}`") for c in names), F.coalesce("text", F.lit("")).alias("_text"))
                .withColumns({"_words": words, "_lines": lines}))
    measures = {k: v for k, v in _measures().items()}
    measures["n_symbols"] = F.coalesce(measures["n_symbols"], F.lit(0).cast("long"))
    measured = (measured.withColumns(measures | {"n_lines": F.size("_lines").cast("long")})
                .withColumn("n_repeat_words", F.expr(_REPEATED_WORDS).cast("long"))
                .drop("_text", "_words", "_lines", "_windows"))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger meets a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that fail nothing else.

    The second number is what leaving the rule out would let in. Rules nobody fails show 0.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    sums = [F.struct(
        F.lit(rule.name).alias("rule"),
        F.coalesce(F.sum((failed.bitwiseAND(F.lit(1 << k)) != 0).cast("long")), F.lit(0)).alias("failed"),
        F.coalesce(F.sum((failed == 1 << k).cast("long")), F.lit(0)).alias("failed_alone"))
        for k, rule in enumerate(RULES) if rule.name in policy.rules]
    return rows.agg(F.array(*sums).alias("r")).select(F.inline("r"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements and whether the base rules and the web policy keep it."""
    rows = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes(BASE)).alias("base_failed"),
                       (passes(BASE) & passes(WEB_TEXT)).alias("kept"), "failures")
