"""Feature transforms over columns and vectors, built on ``pyspark.ml`` stages."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    DCT,
    Bucketizer,
    IndexToString,
    Normalizer,
    OneHotEncoder,
    PolynomialExpansion,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")

# Session duration edges in seconds: -inf, 0.1 s, 1 min, 5 min, 10 min,
# 30 min, 1 h, 5 h, 10 h, 10 days, 70 days, +inf.
DURATION_EDGES = [-INF, 0.1, 60.0, 300.0, 600.0, 1800.0, 3600.0, 18000.0, 36000.0, 864000.0, 6048000.0, INF]

# Frequency edges for product-code counts: 0, 500, 1000, 1001, 2001, 3001,
# 4001, 5001, 7001, 11000, 17000, then +inf for anything larger.
FREQUENCY_EDGES = [0.0, 500.0, 1000.0, 1001.0, 2001.0, 3001.0, 4001.0, 5001.0, 7001.0, 11000.0, 17000.0, INF]


def bucketize(df: DataFrame, input_col: str, output_col: str, splits: Sequence[float]) -> DataFrame:
    """Index of the ``[lo, hi)`` interval holding the value (last one closed).

    NULL stays NULL; a value outside the edges is an error.
    """
    return Bucketizer(splits=list(splits), inputCol=input_col, outputCol=output_col).transform(df)


def equal_width_edges(start: float = 0, stop: float = 9999, step: float = 300) -> list[float]:
    """Edges start, start+step, ... below stop, then +inf so the top values fit."""
    n = int(math.floor((stop - start) / step))
    edges = [float(start + i * step) for i in range(n + 1) if start + i * step < stop]
    return edges + [INF]


def equal_width_buckets(df: DataFrame, input_col: str, output_col: str, start=0, stop=9999, step=300) -> DataFrame:
    src = f"__{output_col}_src"
    staged = df.withColumn(src, F.col(input_col).cast("double"))
    return bucketize(staged, src, output_col, equal_width_edges(start, stop, step)).drop(src)


def string_index_table(df: DataFrame, col: str) -> DataFrame:
    """``(label, visits, index)``: commonest first, equal counts by text.

    Only the distinct labels reach the window, so its single partition holds
    one row per label.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    w = Window.orderBy(F.col("visits").desc(), F.col("label").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def string_indexer(input_col: str, output_col: str, handle_invalid: str = "error") -> StringIndexer:
    """Zero-based index, commonest first, ties alphabetical."""
    return StringIndexer(
        inputCol=input_col,
        outputCol=output_col,
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def index_to_string(df: DataFrame, input_col: str, output_col: str, labels: Sequence[str]) -> DataFrame:
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(labels)).transform(df)


def one_hot(df: DataFrame, index_col: str, output_col: str, drop_last: bool = True) -> DataFrame:
    """Indicator vector of an index; with ``drop_last`` the last index is all zeros."""
    model = OneHotEncoder(inputCols=[index_col], outputCols=[output_col], dropLast=drop_last).fit(df)
    return model.transform(df)


def assemble(df: DataFrame, input_cols: Sequence[str], output_col: str) -> DataFrame:
    """Concatenate numeric and vector columns in order."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col).transform(df)


def l2_normalize(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Each vector over its Euclidean length; all-zero stays zero."""
    return Normalizer(p=2.0, inputCol=input_col, outputCol=output_col).transform(df)


def _with_nulls(stage: Transformer, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Apply a vector stage that rejects NULL; a NULL vector gives NULL."""
    filled = f"__{output_col}_filled"
    source = F.coalesce(F.col(input_col), array_to_vector(F.array(F.lit(0.0))))
    out = stage.setInputCol(filled).setOutputCol(output_col).transform(df.withColumn(filled, source))
    return out.withColumn(output_col, F.when(F.col(input_col).isNotNull(), F.col(output_col))).drop(filled)


def polynomial_expand(
    df: DataFrame, input_col: str, output_col: str, degree: int = 2, max_width: int | None = 1_000_000
) -> DataFrame:
    """All products of up to ``degree`` inputs, without the constant term.

    The output width grows as C(n + degree, degree) - 1; expansions wider
    than ``max_width`` are refused. A NULL vector gives NULL.
    """
    known = df.where(F.col(input_col).isNotNull())
    first = known.select(F.unwrap_udt(F.col(input_col)).alias("u")).limit(1).collect() if max_width else []
    if first:
        u = first[0]["u"]
        n = u["size"] if u["type"] == 0 else len(u["values"])
        width = math.comb(n + degree, degree) - 1
        if width > max_width:
            raise ValueError(f"polynomial expansion of {n} features to degree {degree} gives {width} > {max_width} slots")
    return _with_nulls(PolynomialExpansion(degree=degree), df, input_col, output_col)


def dct(df: DataFrame, input_col: str, output_col: str, inverse: bool = False) -> DataFrame:
    """Orthonormal DCT-II (or its inverse) of each vector; NULL stays NULL."""
    return _with_nulls(DCT(inverse=inverse), df, input_col, output_col)
