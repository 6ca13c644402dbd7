"""Near-duplicate embeddings against all cosines."""

import math

import numpy as np

from vectorloom.llm import embedding_dedup
from vectorloom.llm.embedding_dedup import HashPlan, meeting_chance, similar_vectors
from vectorloom.session import read_table


def all_links(vectors, least=0.9):
    x = np.asarray(vectors, float)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    return linked


def test_meeting_chance_by_simulation():
    draw = np.random.default_rng(1)
    for distance in (0.3, 0.447, 1.414):
        gap = draw.standard_normal(200_000) * distance
        start = draw.random(200_000)
        met = np.floor(start) == np.floor(start + gap / embedding_dedup.WIDTH)
        assert abs(met.mean() - meeting_chance(distance)) < 0.005


def test_recall_and_odd_rows(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf01, "embeddings").where("embedding is not null").collect()]
    ids = [i for i, _ in rows]
    linked = all_links([v for _, v in rows])
    unusable = [None, [], [0.0] * 64, [math.nan] * 64, [None, 1.0], [math.inf, 1.0], [1.0, 2.0]]
    odd = [(10**6 + k, v) for k, v in enumerate(unusable)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, node string")
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    for i, _ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    counted = np.array([found[i].n_links for i in ids])
    assert (counted <= linked.sum(axis=1)).all()
    assert counted.sum() >= 0.95 * linked.sum()


def test_large_bucket_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", 16)
    draw = np.random.default_rng(4)
    near = draw.standard_normal(32) + 0.05 * draw.standard_normal((70, 32))
    rows = [(i, v.tolist()) for i, v in enumerate([*near, *draw.standard_normal((30, 32)), *[near[0]] * 5])]
    linked = all_links([v for _, v in rows])
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i, _ in rows] == linked.sum(axis=1).tolist()
    assert {found[i].component_id for i in [*range(70), *range(100, 105)]} == {0}
    assert HashPlan.of(10**9).projections > HashPlan.of(1000).projections
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
