"""Vector transforms on small vectors, checked value by value."""

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from vectorloom.operators.features import assemble, dct, one_hot, polynomial_expand
from vectorloom.plans.sessions import hash_encode_columns

ROW = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("x", VectorUDT())])


def vectors(spark, *rows):
    return spark.createDataFrame([(i, None if r is None else Vectors.dense(r)) for i, r in enumerate(rows)], ROW)


def test_dct_values_and_inverse(spark):
    df = vectors(spark, [1.0, 2.0, 3.0, 4.0], None)
    out = dct(df, "x", "y").orderBy("id").collect()
    assert out[0]["y"].toArray().tolist() == pytest.approx([5.0, -2.230442497, 0.0, -0.158512667])
    assert out[1]["y"] is None
    back = dct(dct(df, "x", "y"), "y", "z", inverse=True).orderBy("id").collect()
    assert back[0]["z"].toArray().tolist() == pytest.approx([1, 2, 3, 4]) and back[1]["z"] is None


def test_polynomial_values(spark):
    out = polynomial_expand(vectors(spark, [2.0, 3.0], None), "x", "p").orderBy("id").collect()
    assert out[0]["p"].toArray().tolist() == [2, 4, 3, 6, 9] and out[1]["p"] is None
    with pytest.raises(ValueError):
        polynomial_expand(vectors(spark, [1.0] * 10), "x", "p", 2, max_width=20)


def test_one_hot_and_assemble(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 6.0), (2.0, 7.0)], "i double, v double")
    out = assemble(one_hot(df, "i", "h"), ["v", "h"], "a").orderBy("i").collect()
    assert [r["a"].toArray().tolist() for r in out] == [[5, 1, 0], [6, 0, 1], [7, 0, 0]]


def test_hashed_attributes(spark):
    # Made-up profiles: equal texts share their slots, each word counts once.
    df = spark.createDataFrame([(1, "Mac Desktop"), (2, "mac desktop"), (3, None)], "id int, device string")
    out = [r["device_v"].toArray().tolist() for r in hash_encode_columns(df, (("device", 16),)).orderBy("id").collect()]
    assert out[0] == out[1] and sum(out[0]) == 2 and sum(out[2]) == 1
