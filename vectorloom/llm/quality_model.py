"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature is cut into bins. Cyclic boosting fits one shallow tree at a time
to the residuals, feature after feature and then pair after pair; the trees of
a feature add up to a lookup table over its bins. A score is the sum of the
tables' entries, taken for whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm.text_measures import share, text_measures
from vectorloom.session import materialize, read_table

#: Labelled documents that the model is fitted on at most: those with the least hashed id.
TRAINING_ROWS = 20_000
#: Documents with this score or more count as good.
GOOD_SCORE = 0.7
BINS = 24
ROUNDS = 60
PAIRS = 5
RATE = 0.2
_LEAST_WEIGHT = 3.0  # keeps the leaves of rare values small


FEATURES = {
    "length": "log1p(n_words)",
    "word_length": share("word_chars", "n_words"),
    "symbols": share("n_symbols", "word_chars"),
    "capitals": share("n_upper", "word_chars"),
    "digits": share("n_digits", "word_chars"),
    "marks": share("n_marks", "word_chars"),
    "line_length": share("n_words", "n_lines"),
    "repeated_lines": share("n_dup_lines", "n_lines"),
    "repeated_words": share("n_repeat_words", "n_words"),
    "distinct_words": share("n_distinct_words", "n_words"),
    "commonest_word": share("n_top_word", "n_words"),
}


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + _LEAST_WEIGHT)


def line_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin for the best tree over one feature; g, h: sums of residuals and weights by bin."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(left_g):
        split = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(split.argmax()) + 1
        if split[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate((line_tree(g[:cut], h[:cut], depth - 1), line_tree(g[cut:], h[cut:], depth - 1)))
    return np.full(len(g), g.sum() / (h.sum() + _LEAST_WEIGHT))


def plane_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values for the best cut of two features into four quarters, and its gain."""
    corner = [np.cumsum(np.cumsum(x, 0), 1) for x in (g, h)]
    quarters = []
    for c in corner:
        a = c[:-1, :-1]
        quarters.append((a, c[:-1, -1:] - a, c[-1:, :-1] - a, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + a))
    gains = sum(_gain(qg, qh) for qg, qh in zip(*quarters))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    values = [float(qg[i, j] / (qh[i, j] + _LEAST_WEIGHT)) for qg, qh in zip(*quarters)]
    table = np.empty(g.shape)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return table, float(gains[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables over feature bins; without training rows every score is 0.5."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edge, column, side="right") for edge, column in zip(self.edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for table, bins in zip(self.tables, at):
            total += table[bins]
        for (i, j), table in self.pairs.items():
            total += table[at[i], at[j]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        if not len(y):
            return cls()
        model = cls([np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T])
        at = model.bins(x)
        sizes = [len(edge) + 1 for edge in model.edges]
        chance = (y.sum() + 1) / (len(y) + 2)
        model.base = float(np.log(chance / (1 - chance)))
        model.tables = [np.zeros(size) for size in sizes]
        total = np.full(len(y), model.base)

        def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

        for _ in range(ROUNDS):
            for table, bins, size in zip(model.tables, at, sizes):
                step = RATE * line_tree(*sums(bins, size))
                table += step
                total += step[bins]
        both = {
            (i, j): (at[i] * sizes[j] + at[j], sizes[i] * sizes[j], (sizes[i], sizes[j]))
            for i, j in combinations(range(len(sizes)), 2)
            if sizes[i] > 1 and sizes[j] > 1
        }
        plane = lambda bins, size, shape: plane_tree(*(s.reshape(shape) for s in sums(bins, size)))
        chosen = sorted(both, key=lambda pair: -plane(*both[pair])[1])[:PAIRS]
        model.pairs = {pair: np.zeros(both[pair][2]) for pair in chosen}
        for _ in range(ROUNDS):
            for pair, table in model.pairs.items():
                step = RATE * plane(*both[pair])[0]
                table += step
                total += step.ravel()[both[pair][0]]
        return model


def learned_from(doc_id: Column) -> Column:
    """Whether a document's label may be learned; the others are held out for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def fit_quality_model(measured: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on up to ``TRAINING_ROWS`` labelled documents (``doc_id`` and text measures)."""
    known = labels.where(F.col("quality").isin(0, 1) & learned_from(F.col("doc_id"))).select("doc_id", "quality")
    rows = (
        measured.join(known, "doc_id")
        .select(F.xxhash64("doc_id").alias("turn"), "quality", *[F.expr(v).alias(k) for k, v in FEATURES.items()])
        .orderBy("turn", *FEATURES)
        .limit(TRAINING_ROWS)
        .toPandas()
    )
    return AdditiveModel.fit(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))


def quality_score(model: AdditiveModel) -> Column:
    """The model's score of a row that holds the text measures."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        columns = [column.to_numpy(zero_copy_only=False) for column in features.flatten()]
        return pa.array(model.score(np.column_stack(columns)))

    return score(F.struct(*[F.expr(v).alias(k) for k, v in FEATURES.items()]))


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and text measures of every document, written once for fitting and scoring."""
    return materialize(docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*"), "quality_features")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model takes for good, with their columns as they were.

    A NULL or empty text is scored by its zero counts like any other. The
    documents are written with their measures, so each text is measured once
    and no task needs two Python functions.
    """
    measured = docs.select(F.struct("*").alias("doc"), text_measures(F.col("text")).alias("m")).select("doc", "m.*")
    measured = materialize(measured, "measured_documents")
    model = fit_quality_model(measured.withColumn("doc_id", F.col("doc.doc_id")), labels)
    return measured.where(quality_score(model) >= GOOD_SCORE).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    measured = measured_documents(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(measured, read_table(spark, data_dir, "labels"))
    scored = measured.select("doc_id", (~learned_from(F.col("doc_id"))).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
