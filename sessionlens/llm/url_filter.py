"""Judge URLs by hand-kept rules, and by a classifier where no rule speaks.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a labelled URL table.  All work is done by Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.small_tables import others_apart
from sessionlens.session import materialize

FEATURES = 1 << 16
GRAMS = (3, 4, 5)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for URLs without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of (host and path start, verdict) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fitting = []
    for rule, verdict in rules:
        owner, slash, start = rule.partition("/")
        fits = ((host == owner) | host.endswith("." + owner)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size: int, rule: string, verdict: string>")


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by which of the two they come from."""

    def cut(text: Column, n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                           lambda i: F.substr(text, i, F.lit(n)))

    parts = (F.concat(F.lit("h^"), host, F.lit("$")), F.concat(F.lit("p^"), path, F.lit("$")))
    marked = [F.transform(cut(x, n), lambda g, m=m: F.concat(F.lit(m), g)) for x, m in zip(parts, "hp") for n in GRAMS]
    return F.concat(*marked)


def train_url_model(labelled: DataFrame, max_labels: int = 100_000):
    """Fit the classifier to (url, blocked: boolean); None if the table lacks one of the two verdicts.

    Of more than ``max_labels`` rows, those with the least hashes are taken.
    """
    host, path = url_parts(F.col("url"))
    known = labelled.where("url is not null and blocked is not null")
    chosen = materialize(known.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_labels), "url-labels")
    # The few rows of a training table are one split, which would leave the fitting to one task.
    rows = chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism).select(
        _grams(host, path).alias("_grams"), F.col("blocked").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(rows)
    return LogisticRegression(featuresCol="_features", maxIter=30, regParam=0.01, probabilityCol="_p",
                              rawPredictionCol="_raw", predictionCol="_blocked").fit(hashed)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """Add a struct ``url_check`` (host, path, rule, verdict) to every row of ``pages``.

    The longest fitting rule decides (``allow`` or ``block``).  Elsewhere a model decides that
    is trained on ``labelled`` (url, blocked), or by default on the distinct URLs of ``pages``
    that the rules cover, which carries the rules over to similar hosts and paths.  Without
    labels of both kinds the rest is allowed.  A null or malformed URL has an empty host and
    path and is judged as such; repeated rows are judged alike; an empty table gives no rows;
    an input column named url_check is replaced.
    """
    return others_apart(pages, ["url"], "url_check", lambda x: _judged(x, rules, labelled))


def _judged(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None) -> DataFrame:
    host, path = url_parts(F.col("url"))
    rule = longest_rule(host, path, rules)
    if labelled is None:
        labelled = (pages.select("url", (rule["verdict"] == "block").alias("blocked"))
                    .where("blocked is not null").distinct())
    model = train_url_model(labelled)
    checked = pages.withColumn("url_check", F.struct(host.alias("host"), path.alias("path"), rule.alias("rule")))
    if model:
        grams = _grams(F.col("url_check.host"), F.col("url_check.path"))
        hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
        checked = model.transform(hashing.transform(checked.withColumn("_grams", grams)))
        guess = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    else:
        guess = F.lit("allow")
    found = F.col("url_check")
    verdict = F.struct(found["host"].alias("host"), found["path"].alias("path"), found["rule"]["rule"].alias("rule"),
                       F.coalesce(found["rule"]["verdict"], guess).alias("verdict"))
    return checked.withColumn("url_check", verdict).drop("_grams", "_features", "_raw", "_p", "_blocked")
