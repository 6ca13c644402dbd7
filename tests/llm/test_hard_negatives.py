"""Hard negatives against a plain search over all rows."""

import math
from itertools import product

import numpy as np
import pytest

from vectorloom.llm import hard_negatives as mining
from vectorloom.llm.hard_negatives import hard_negatives, hilbert_keys
from vectorloom.session import read_table


def plain(rows, step):
    rows = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows}
    found = set()
    for anchor in (i for i in rows if i % step == 0):
        own, a = rows[anchor]
        scored = [(-sum(x * y for x, y in zip(a, v)), i, label) for i, (label, v) in rows.items() if i != anchor]
        scored.sort()
        for p, positive in [(-s, i) for s, i, label in scored if label == own][:5]:
            inside = [(-s, i) for s, i, label in scored if label != own and 50 * p <= -100 * s <= 95 * p][:3]
            found |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside, 1)}
    return found


def test_curve_visits_neighbours():
    cells = np.array(list(product(range(8), repeat=3)))
    order = np.argsort(hilbert_keys(cells, 3))
    assert sorted(hilbert_keys(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block_rows,part", [(4096, 4096), (32, 3)])
def test_against_plain_search(spark, sf01, monkeypatch, block_rows, part):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mining, "PART_ANCHORS", part)
    table = read_table(spark, sf01, "embeddings").where("embedding is not null and label is not null")
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    rows += [(10_000 + i, 3, rows[5][2]) for i in range(60)]  # many equal vectors
    odd = [(1, None, [1.0]), (2, 1, None), (3, 1, [None]), (4, 1, [math.nan]), (5, 1, [-math.inf]), (None, 1, [1.0])]
    odd = [(None if i is None else 20_000 + i, label, v) for i, label, v in odd]
    everything = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, rows[0]]], "vec_id long, label int, embedding array<float>, block string")
    found = hard_negatives(everything.repartition(3), anchor_step=10).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, 10)


def test_few_rows(spark):
    rows = [(0, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 2, [0.7]), (3, 2, []), (50, 7, [1e30, -1e30]), (4, 7, [1e30, 1e29])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    # Row 3 counts as zeros. The large components are cut, which makes the score of rows 50 and 4 zero.
    assert sorted(tuple(r) for r in hard_negatives(table).collect()) == [(0, 1, 1, 2, 65536, 45824), (50, 4, 1, 3, 0, 0)]
    assert hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives(table.where("vec_id = 3")).count() == 0
