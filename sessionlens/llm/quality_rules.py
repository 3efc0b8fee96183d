"""Quality rules whose cutoffs are certified on labelled documents.

Each rule scores documents in units of a limit that is unusual in any language, and a document
is as bad as its worst score.  So a stratum needs a single cutoff for all rules.  It may be used
only if an exact binomial test on the stratum's labelled good documents shows that no more than
the allowed rate is falsely rejected.  Cutoffs are tested from the most lenient on and testing
ends at the first failure, so the grid needs no correction; the error level is divided by the
number of strata.  Scores depend on no label, or the test would not hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sessionlens.functions.joins import bounded_broadcast
from sessionlens.llm.small_tables import others_apart
from sessionlens.llm.words import Words, bounded_batches, mix, rolling_hash, text_slices
from sessionlens.session import materialize

SYMBOLS = "#*$%&|<>"
MARKS = "!?~^=+_{}[]\\@/"
STEPS = 200
MAX_STRATA = 100_000

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")


def _repeated(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How often each value occurs for its owner."""
    _, which, times = np.unique(mix(value + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                return_inverse=True, return_counts=True)
    return times[which]


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    data, inside, at = words.bytes, words.inside, words.text_at

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])

    # Lines end at a line feed or with their text.
    feed = np.flatnonzero(data == 10)
    end = np.sort(np.concatenate((feed, at[1:])))
    start = np.sort(np.concatenate((feed + 1, at[:-1])))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(at, start, "right") - 1
    line_hash = rolling_hash(words.values, start, end)
    n_lines = np.bincount(line_text, minlength=len(texts))
    distinct = np.unique(np.stack((line_text.astype(np.uint64), line_hash)), axis=1)[0].astype(np.int64)
    first, window, window_at = words.windows(3)
    owner = np.repeat(np.arange(len(texts)), np.diff(window_at))
    again = first[_repeated(owner, window) > 1]
    in_window = np.zeros(len(words.start) + 1, bool)
    for step in range(3):
        in_window[again + step] = True
    marked = np.concatenate(([0], np.cumsum(in_window)))[words.word_at]
    return [words.counts, per_text(inside & (data & 0xC0 != 0x80)), per_text(np.isin(data, list(SYMBOLS.encode()))),
            n_lines - np.bincount(distinct, minlength=len(texts)), np.diff(marked), n_lines,
            per_text((data >= 65) & (data <= 90)), per_text(np.isin(data, list(MARKS.encode())))]


@F.arrow_udf(StructType([StructField(x, LongType()) for x in _COUNTS]))
def quality_counts(text: pa.Array) -> pa.Array:
    """Words, their characters, symbols, repeated lines and three-word runs, and more, of whole texts."""
    parts = [_measure(text.slice(a, b - a)) for a, b in text_slices(text)]
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], names=list(_COUNTS))


def base_failed(counts: str) -> Column:
    """Too few words to judge, or more than half of them in repeated three-word runs."""
    words = F.col(f"{counts}.n_words")
    return (words < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * words)


def rule_scores(counts: str, usual_length: str) -> dict[str, Column]:
    """Scores from 0 by rule; the higher, the worse, and 1 is at the rule's limit.

    Words are long or short compared with ``usual_length``, as languages differ in what
    stands between spaces.
    """

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}")), F.lit(0.0))

    length, usual = share("word_chars", "n_words"), F.col(usual_length)

    def excess(one: Column, other: Column) -> Column:
        return F.greatest(F.coalesce(F.try_divide(one, other), F.lit(0.0)) - 1, F.lit(0.0))

    return {"symbols": share("n_symbols", "n_words") / 0.1, "repeated_lines": share("n_dup_lines", "n_lines") / 0.3,
            "repeated_words": share("n_repeat_words", "n_words") / 0.5, "long_words": excess(length, usual),
            "short_words": excess(usual, length), "capitals": share("n_capitals", "word_chars") / 0.3,
            "marks": share("n_marks", "n_words") / 0.1}


def binomial_tail(rejected: int, good: int, rate: float) -> float:
    """Probability of at most ``rejected`` of ``good`` rejections if the true rate is ``rate``."""
    i = np.arange(rejected)
    steps = np.log((good - i) / (i + 1.0)) + np.log(rate / (1 - rate))
    log_p = good * np.log1p(-rate) + np.concatenate(([0.0], np.cumsum(steps)))
    return float(min(1.0, np.exp(log_p).sum()))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, level: float) -> int:
    """The best certified cutoff, as a grid step; documents at or above it are rejected.

    ``good`` and ``bad`` count labelled documents per grid step.  Of the cutoffs that pass,
    the one is taken that rejects most bad documents, each good one weighing as ten.
    """
    total, best, value = int(good.sum()), len(good), 0
    for cutoff in range(len(good) - 1, -1, -1):
        rejected = int(good[cutoff:].sum())
        if binomial_tail(rejected, total, rate) > level:
            break
        if (gain := int(bad[cutoff:].sum()) - 10 * rejected) > value:
            best, value = cutoff, gain
    return best


def _grid(score: Column) -> Column:
    """Grid step of a score; the limit of 1 is in the middle."""
    return F.greatest(F.least(F.floor(score / (1 + score) * STEPS), F.lit(STEPS - 1)), F.lit(0)).cast("int")


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def certify_rules(counted: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.05,
                  level: float = 0.05) -> DataFrame:
    """The cutoff of every stratum: (stratum, usual_length, cutoff: grid step).

    ``counted`` has doc_id, the stratum and the counts of :func:`quality_counts` as ``quality``;
    ``labels`` is as in :func:`judge`; a document is good if all of its labels say so.  With probability 1 - ``level`` every stratum loses at most
    ``false_rejections`` of its good documents.  Strata with too few labels get
    no cutoff that a score can reach: with four strata, each needs 86 good documents at least.
    """
    passed = counted.where(~base_failed("quality")).select("doc_id", _stratum(stratum).alias("stratum"), "quality")
    # All documents count, labelled or not, so the labels have no part in the scores.
    usual = materialize(passed.groupBy("stratum").agg(
        (F.sum("quality.word_chars") / F.sum("quality.n_words")).alias("usual_length")), "usual-lengths")
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    worst = F.greatest(*rule_scores("quality", "usual_length").values())
    # One row per stratum and grid step, whatever the number of documents.
    # Repeated rows of a document are no further evidence, so each labelled doc_id counts once.
    judged = (passed.join(known, "doc_id").join(bounded_broadcast(usual, MAX_STRATA), "stratum")
              .groupBy("doc_id", "good").agg(F.max(F.struct("stratum", _grid(worst).alias("step"))).alias("x")))
    steps = materialize(judged.select("good", "x.*").groupBy("stratum", "step")
                        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "label-steps")
    corrected = level / max(1, steps.select("stratum").distinct().count())

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = np.zeros(STEPS, np.int64), np.zeros(STEPS, np.int64)
        good[rows.step], bad[rows.step] = rows.good, rows.bad
        return pd.DataFrame({"stratum": [key[0]], "cutoff": [certified_cutoff(good, bad, false_rejections, corrected)]})

    return usual.join(steps.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff int"), "stratum", "left")


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add a struct ``quality``: the counts, base_failed, the rules broken, and kept.

    ``documents`` has doc_id and text; ``labels`` has doc_id and quality (1: good, 0: bad;
    null: ignored).  Strata are the values of column ``stratum``, null being one of its own.
    All labelled documents take part in choosing cutoffs.  A null text has no words and fails;
    repeated rows are judged alike; without labels only the base rule rejects; an empty table
    gives no rows; an input column named quality is replaced.
    """
    def checked(held: DataFrame) -> DataFrame:
        counted = materialize(held.withColumn("quality", quality_counts("text")), "quality-counts")
        return apply_rules(counted, certify_rules(counted, labels, stratum), stratum)

    return others_apart(bounded_batches(documents), list(dict.fromkeys(("doc_id", "text", stratum))), "quality", checked)


def apply_rules(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge documents that carry their counts as ``quality`` by the cutoff of their stratum."""
    joined = counted.withColumn("_stratum", _stratum(stratum)).join(
        bounded_broadcast(cutoffs.toDF("_stratum", "_usual", "_cutoff"), MAX_STRATA), "_stratum", "left")
    broken = F.filter(F.array(*[F.when(_grid(x) >= F.col("_cutoff"), F.lit(k))
                                for k, x in rule_scores("quality", "_usual").items()]), lambda x: x.isNotNull())
    verdict = F.struct(*[F.col(f"quality.{x}") for x in _COUNTS], base_failed("quality").alias("base_failed"),
                       broken.alias("broken"), (~base_failed("quality") & (F.size(broken) == 0)).alias("kept"))
    return joined.withColumn("quality", verdict).drop("_stratum", "_usual", "_cutoff")
