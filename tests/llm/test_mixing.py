"""Source targets against step-by-step filling, and words taken near the targets."""

import random

import pytest
from pyspark.sql import functions as F

from vectorloom.llm.mixing import WEIGHTS, document_mix, mixed_documents, plan_mix, source_targets, with_plan, copies_taken


def filled(sizes):
    """Targets by resharing the excess until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    left = 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    draw = random.Random(seed)
    sizes = {name: draw.choice([0, 10, 500, 4000]) for name in ["b", "a", "é", "Z", "", None, "~"]}
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(filled(sizes))


def test_words_taken(spark, sf01):
    rows = document_mix(spark, sf01).collect()
    assert {r.doc_id: r for r in rows} == {r.doc_id: r for r in document_mix(spark, sf01).collect()}
    taken, target = {}, {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source, r.target] = taken.get((r.source, r.target), 0) + r.taken
    for (_, goal), words in taken.items():
        assert words == pytest.approx(goal, rel=0.02)


def test_large_document_and_odd_rows(spark):
    rows = [(i, "s", 100) for i in range(60)] + [(99, "s", 5000), (100, None, 0), (101, None, 7), (101, None, 7), (102, "t", 3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    planned = with_plan(sizes, plan_mix(sizes)).withColumn("times", copies_taken())
    words = {}
    for r in planned.collect():
        assert 0 <= r.times <= 2
        words.setdefault((r.source, r.target), []).append(r.times * r.size)
    for (source, target), taken in words.items():
        assert abs(sum(taken) - target) <= 101
    assert plan_mix(sizes.limit(0)).count() == 0


def test_rows_repeat(spark):
    rows = [(i, "w " * 10, "s", "kept") for i in range(40)] + [(41, None, None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert 55 <= mixed.count() <= 62


def test_larger_documents_have_larger_odds(spark):
    sizes = spark.createDataFrame([(i, "s", 100 if i % 2 else 400) for i in range(8000)], "doc_id long, source string, size long")
    times = with_plan(sizes, plan_mix(sizes)).select("size", (copies_taken() - F.col("copies")).alias("drawn"))
    share = {r["size"]: r["share"] for r in times.groupBy("size").agg(F.avg("drawn").alias("share")).collect()}
    odds = {size: p / (1 - p) for size, p in share.items()}
    assert odds[400] / odds[100] == pytest.approx(2, rel=0.15)
