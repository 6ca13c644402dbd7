"""Splits, metrics and model invariants."""

import inspect
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from vectorloom.operators import metrics
from vectorloom.operators.relational import signed_pivot_vector


def test_log_loss_and_error_edges(spark):
    probs = spark.createDataFrame([(1, 0.0)], "k int, p double")
    row = metrics.log_loss_from_p(probs, F.col("p")).first()
    assert math.isinf(row["log_loss"]) and abs(row["log_loss_clipped"] - 34.538776) < 1e-6
    pairs = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "p int, l int")
    assert abs(metrics.misclassification_error(pairs, "p", "l").first()["error"] - 1 / 3) < 1e-12


def test_signed_pivot_layouts(spark):
    lines = spark.createDataFrame([(1, "A", -1, 5), (1, "B", 3, 5), (2, None, 4, 6)], "v int, c string, q int, t int")
    dictionary = spark.createDataFrame([("A", 1), ("B", 2)], "c string, ordinal int")
    sep = {r["v"]: r["features"].toArray().tolist() for r in signed_pivot_vector(lines, dictionary, "v", "c", "q", "t", 2).collect()}
    assert sep == {1: [0.0, 3.0, -1.0, 0.0], 2: [0.0, 0.0, 0.0, 0.0]}
    over = signed_pivot_vector(lines, dictionary, "v", "c", "q", "t", 2, layout="overlap")
    assert {r["v"]: r["features"].toArray().tolist() for r in over.collect()} == {1: [0.0, 2.0, 0.0, 0.0], 2: [0.0] * 4}


def _learnable(spark, n=600):
    # Made-up points: the label is the index of the largest of three inputs.
    rows = []
    for i in range(n):
        x = [((i * 37 + j * 11) % 17) / 17.0 for j in range(3)]
        rows.append((i, ["a", "b", "c"][x.index(max(x))], x))
    df = spark.createDataFrame(rows, "id long, label string, x array<double>")
    return df.select("id", "label", array_to_vector("x").alias("features"))


def test_log_loss_evaluator(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import DoubleType, StructField, StructType

    from vectorloom.operators.metrics import LogLossEvaluator

    df = spark.createDataFrame(
        [(Vectors.dense([0.5, 0.5]), 0.0), (Vectors.dense([0.25, 0.75]), 1.0), (Vectors.dense([1.0, 0.0]), 1.0)],
        StructType([StructField("probability", VectorUDT()), StructField("label_index", DoubleType())]),
    )
    ev = LogLossEvaluator()
    assert not ev.isLargerBetter()
    assert math.isinf(ev.evaluate(df))
    clipped = LogLossEvaluator(eps=1e-15).evaluate(df)
    assert abs(clipped - (-math.log(0.5) - math.log(0.75) + 34.538776394910684) / 3) < 1e-9


def test_ordinal_dictionary_across_partitions(spark):
    from vectorloom.operators.relational import ordinal_dictionary

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        values = [f"v{(i * 7919) % 5000:05d}" for i in range(10000)] + [None]
        df = spark.createDataFrame([(v,) for v in values], "d string").repartition(6)
        got = {r["d"]: r["ordinal"] for r in ordinal_dictionary(df, "d").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {v: i + 1 for i, v in enumerate(sorted({v for v in values if v is not None}))}
    assert got == want
