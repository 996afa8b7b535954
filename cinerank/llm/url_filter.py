"""URL filtering by rules, and by a classifier where no rule fits.

A rule names a host and a path; it fits the host and all its subdomains if the URL's path
starts with the rule's, and the longest rule wins. URLs that rules judge are also the labels
from which a logistic regression on hashed character n-grams of host and path learns to judge
the others. Everything here is DataFrame operations and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.texts import read_table

FEATURES = 1 << 12
GRAM = 4
# Labelled URLs that the classifier learns from, at most; they are chosen by hash.
TRAINING_URLS = 20_000


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def apply_rules(rows: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``ruled`` (its verdict) from ``host`` and ``path``; null if none fits."""
    best = F.lit(None).cast("struct<rule:string,ruled:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host)))
                & F.startswith("path", F.lit(rule.path)))
        best = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruled"))
                      ).otherwise(best)
    return rows.withColumn("_best", best).withColumns(
        {"rule": F.col("_best.rule"), "ruled": F.col("_best.ruled")}).drop("_best")


def _features(rows: DataFrame) -> DataFrame:
    """Add hashed n-grams of the host's name (without its ending) and of the path."""
    # Rules judge by the host's ending, so the classifier mustn't learn it as the reason.
    name = F.regexp_replace("host", r"\.[^.]*$", "")
    marked = F.concat(F.lit("^"), name, F.lit("$"), F.col("path"), F.lit("   "))
    grams = F.transform(F.sequence(F.lit(1), F.length("_marked") - (GRAM - 1)),
                        lambda i: F.substring(F.col("_marked"), i, F.lit(GRAM)))
    rows = rows.withColumn("_marked", marked).withColumn("_grams", grams)
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="_features",
                     binary=True).transform(rows).drop("_marked", "_grams")


def train(labelled: DataFrame, most: int = TRAINING_URLS) -> LogisticRegressionModel | None:
    """Fit the classifier on ``host``, ``path`` and ``ruled`` (allow or block).

    At most ``most`` different host and path pairs are used, those with the smallest hashes.
    Without both kinds of labels there is nothing to learn, and the result is None.
    """
    sample = (labelled.select("host", "path", "ruled").distinct()
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(most)
              .withColumn("label", (F.col("ruled") == "block").cast("double")))
    sample = _features(sample).select("label", "_features").persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=30).fit(sample)
    finally:
        sample.unpersist()


def judge(pages: DataFrame, rules: Sequence[UrlRule] = RULES, most: int = TRAINING_URLS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row with ``url``.

    The verdict is that of the longest rule that fits, else the classifier's. If the rules'
    URLs don't show both verdicts, what no rule judges is allowed, and so are rows without a
    host. Columns with the new names are replaced.
    """
    host, path = host_and_path()
    rows = apply_rules(pages.drop("host", "path", "rule", "ruled", "verdict")
                       .withColumns({"host": host, "path": path}), rules)
    model = train(rows.where("ruled IS NOT NULL"), most)
    if model is None:
        return rows.withColumn("verdict", F.coalesce("ruled", F.lit("allow"))).drop("ruled")
    model.setPredictionCol("_blocked").setRawPredictionCol("").setProbabilityCol("")
    guess = F.when((F.col("_blocked") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return (model.transform(_features(rows)).withColumn("verdict", F.coalesce("ruled", guess))
            .drop("ruled", "_features", "_blocked"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
