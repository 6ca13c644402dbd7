"""Additive model: learned interactions, held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from vectorloom.llm.quality_model import AdditiveModel, document_quality, good_documents, line_tree
from vectorloom.session import read_table


def test_tree_parts_levels():
    g, h = np.array([5.0, 5, -5, -5, -5, 5]), np.full(6, 50.0)
    assert list(np.sign(line_tree(g, h))) == [1, 1, -1, -1, -1, 1]


def test_interaction_is_learned():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_held_out_accuracy(spark, sf01):
    found = document_quality(spark, sf01)
    assert found.count() == read_table(spark, sf01, "documents").count()
    held = found.where("held_out").join(read_table(spark, sf01, "labels"), "doc_id")
    right = held.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93


def test_odd_rows(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    docs = read_table(spark, sf001, "documents").withColumn("m", F.lit("kept"))
    extra = docs.limit(1).withColumn("text", F.lit(None).cast("string"))
    kept = good_documents(docs.unionByName(extra), labels)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count() + 1
    assert good_documents(docs.limit(0), labels).count() == 0
    # Without labels every score is 0.5, below the mark for good documents.
    assert good_documents(docs, labels.limit(0)).count() == 0
