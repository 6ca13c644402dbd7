"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects a document whose ratio (symbols per character, repeated
lines, ...) is above a cutoff. Cutoffs are chosen for each length band from
labelled documents: going from the most lenient cutoff downwards, one counts
as safe while the exact binomial upper bound of its false rejections stays
below the limit. The error level is shared out over all rules and bands; within
a rule the fixed order of the tests needs no further correction.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm.text_measures import share, text_measures
from vectorloom.session import materialize, read_table

#: Largest share of a band's good documents that all rules together may reject.
FALSE_REJECTION_LIMIT = 0.05
#: Chance that this limit fails in any band.
ERROR_LEVEL = 0.05
#: Cutoffs are multiples of 1 / GRID.
GRID = 100


#: What each rule bounds, from 0 to 1.
RATIOS = {
    "symbols": share("n_symbols", "word_chars"),
    "capitals": share("n_upper", "word_chars"),
    "repeated_lines": share("n_dup_lines", "n_lines"),
    "repeated_words": share("n_repeat_words", "n_words"),
    "commonest_word": share("n_top_word", "n_words"),
}
#: Ratios scatter more in short texts, so each length band has cutoffs of its own.
BAND = "case when n_words < 200 then 'short' when n_words < 1000 then 'medium' else 'long' end"


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (Lentz's method)."""
    tiny = 1e-300
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or tiny)
    value = d
    for m in range(1, 10_000):
        for term in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d = 1 / (1 + term * d or tiny)
            c = 1 + term / c or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return value


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of chance p."""
    if k >= n or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    a, b, x = n - k, k + 1, 1 - p
    front = math.exp(math.lgamma(n + 1) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(p))
    if x < (a + 1) / (a + b + 2):
        return front * _beta_fraction(a, b, x) / a
    return 1 - front * _beta_fraction(b, a, p) / b


def upper_bound(k: int, n: int, level: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a chance after k hits in n trials."""
    if k >= n:
        return 1.0
    low, high = k / n, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if binomial_cdf(k, n, middle) > level else (low, middle)
    return high


def safe_cutoff(good: dict[int, int], bad: dict[int, int], limit: float, level: float) -> float | None:
    """The cutoff of one rule in one band, from documents counted by grid step.

    Of the safe cutoffs it is the one that best parts bad from good documents,
    and the middle one of equals. None: no safe cutoff rejects a larger share
    of the bad documents than of the good ones.
    """
    n_good, n_bad = sum(good.values()), sum(bad.values())
    gains: dict[int, float] = {}
    lost = caught = 0
    for step in range(GRID - 1, -1, -1):
        lost += good.get(step + 1, 0)
        caught += bad.get(step + 1, 0)
        if not n_good or upper_bound(lost, n_good, level) > limit:
            break
        gains[step] = caught / max(1, n_bad) - lost / n_good
    best = max(gains.values(), default=0)
    if best <= 0:
        return None
    equal = [step for step, gain in gains.items() if gain == best]
    return equal[len(equal) // 2] / GRID


def learn_cutoffs(
    labelled: DataFrame, limit: float = FALSE_REJECTION_LIMIT, level: float = ERROR_LEVEL
) -> dict[tuple[str, str], float]:
    """Cutoffs by (band, rule) from rows with the text measures and ``quality`` (1 good, 0 bad).

    All labelled rows count. Only their counts by band, rule, grid step and
    label reach the driver: at most 3 x 5 x 101 x 2 numbers.
    """
    steps = F.array(*[F.struct(F.lit(k).alias("rule"), F.ceil(F.expr(v) * GRID).cast("int").alias("step")) for k, v in RATIOS.items()])
    counted = (
        labelled.where(F.col("quality").isin(0, 1))
        .select("quality", F.expr(BAND).alias("band"), F.explode(steps).alias("at"))
        .groupBy("band", "at.rule", "at.step", "quality")
        .count()
    )
    seen: dict[tuple[str, str], tuple[dict, dict]] = defaultdict(lambda: ({}, {}))
    for band, rule, step, quality, n in counted.collect():
        seen[band, rule][quality][min(step, GRID)] = n
    bands = len({band for band, _ in seen})
    found = {
        key: safe_cutoff(good, bad, limit / len(RATIOS), level / (len(RATIOS) * bands)) for key, (bad, good) in seen.items()
    }
    return {key: cutoff for key, cutoff in found.items() if cutoff is not None}


def broken_rules(cutoffs: dict[tuple[str, str], float]) -> Column:
    """Names of the rules that a row of text measures breaks."""
    checks = [F.when((F.expr(BAND) == band) & (F.expr(RATIOS[rule]) > cutoff), rule) for (band, rule), cutoff in sorted(cutoffs.items())]
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


#: Too few words, or more than half of them in repeated windows.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures, broken rules and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``; other columns are left out. A NULL or empty text fails the
    base rule. Without labels only the base rule applies. Repeated rows are
    judged each on their own.
    """
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    measured = materialize(measured, "quality_measures")  # numbers only: read for the cutoffs and for the verdicts
    labelled = measured.join(labels.select("doc_id", "quality"), "doc_id")
    return measured.select(
        "*", F.expr(BASE_FAILED).alias("base_failed"), broken_rules(learn_cutoffs(labelled)).alias("broken_rules")
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, broken rules and verdict of every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )
