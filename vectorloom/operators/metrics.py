"""Classification metrics as one aggregation each (one pass, any grouping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

EPS = 1e-15


def _grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df


def misclassification_error(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows with both sides present and different; NULLs count only
    in the denominator. Empty input gives NULL."""
    miss = F.count_if(F.col(prediction) != F.col(label))
    return _grouped(df, by).agg(F.try_divide(miss.cast("double"), F.count(F.lit(1))).alias("error"))


def accuracy(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    hit = F.count_if(F.col(prediction) == F.col(label))
    return _grouped(df, by).agg(F.try_divide(hit.cast("double"), F.count(F.lit(1))).alias("accuracy"))


def confusion_f_measure(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Micro-averaged F-measure from confusion counts: diagonal over total.

    The confusion table ``(by, label, prediction, count)`` is small (classes
    squared per group), so the second aggregation is cheap.
    """
    confusion = df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n"))
    diagonal = F.sum(F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0))
    return _grouped(confusion, by).agg(F.try_divide(diagonal.cast("double"), F.sum("n")).alias("f_measure"))


def mean_squared_error(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean of (prediction - label)^2 over rows where both are present."""
    diff = F.col(prediction).cast("double") - F.col(label).cast("double")
    return _grouped(df, by).agg(F.avg(diff * diff).alias("mse"))


def neg_log(p: Column, eps: float | None = None) -> Column:
    """-ln p; p = 0 gives +Infinity unless clipped to [eps, 1 - eps]."""
    if eps is not None:
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.when(p <= 0.0, F.lit(float("inf"))).otherwise(-F.log(p))


def true_label_probability(probabilities: Column, label: Column) -> Column:
    """p of the ``(trip_type, p)`` entry matching the label, 0 when absent."""
    match = F.filter(probabilities, lambda e: e["trip_type"] == label)
    return F.coalesce(F.get(F.transform(match, lambda e: e["p"]), 0), F.lit(0.0))


def log_loss_from_p(df: DataFrame, p: Column, by: Sequence[str] = ()) -> DataFrame:
    """Mean -ln p, unclipped and clipped to [1e-15, 1 - 1e-15]."""
    return _grouped(df, by).agg(
        F.avg(neg_log(p)).alias("log_loss"),
        F.avg(neg_log(p, EPS)).alias("log_loss_clipped"),
    )


def vector_probability(probability_col: str, index: Column) -> Column:
    """Probability at a (double) class index of an ML probability vector;
    NULL index (a label unseen in training) gives 0."""
    arr = vector_to_array(F.col(probability_col))
    return F.coalesce(F.get(arr, index.cast("int")), F.lit(0.0))


class LogLossEvaluator(Evaluator):
    """Multiclass log loss as a ``pyspark.ml`` evaluator (smaller is better).

    Reads a probability vector and a double label index; an index outside
    the vector (a label unseen in training) has probability 0. With ``eps``
    the probabilities are clipped to [eps, 1 - eps] first.
    """

    def __init__(self, probabilityCol: str = "probability", labelCol: str = "label_index", eps: float | None = None):
        super().__init__()
        self.probability_col = probabilityCol
        self.label_col = labelCol
        self.eps = eps

    def _evaluate(self, dataset: DataFrame) -> float:
        fields = {f.name: f.dataType for f in dataset.schema.fields}
        if not isinstance(fields.get(self.probability_col), VectorUDT):
            raise TypeError(f"{self.probability_col} must be a vector column")
        if not isinstance(fields.get(self.label_col), DoubleType):
            raise TypeError(f"{self.label_col} must be a double column")
        p = vector_probability(self.probability_col, F.col(self.label_col))
        value = dataset.agg(F.avg(neg_log(p, self.eps)).alias("v")).first()["v"]
        return float("nan") if value is None else float(value)

    def isLargerBetter(self) -> bool:
        return False
