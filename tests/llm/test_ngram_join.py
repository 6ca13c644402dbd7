"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from vectorloom.llm import ngram_join
from vectorloom.llm.components import connected_components
from vectorloom.llm.ngram_join import similar_documents, without_near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def texts():
    """Made-up texts: families of edited copies, shared passages, and odd ones."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randrange(1, 7)))
    passage = [word() for _ in range(60)]
    found = [None, "", "  \n ", "one", "One", "one two three four", "one two three four five", "one  TWO three\tfour five"]
    for size in (8, 30, 120, 400):
        for _ in range(6):
            base = [word() for _ in range(size)]
            if draw.random() < 0.6:
                base += passage
            for _ in range(draw.randrange(1, 9)):
                copy = list(base)
                for _ in range(draw.randrange(0, max(1, size // 25) + 1)):
                    copy[draw.randrange(len(copy))] = word()
                found.append(" ".join(copy))
    base = [word() for _ in range(200)]
    for _ in range(40):  # a large family of near copies
        copy = list(base)
        for _ in range(draw.randrange(0, 7)):
            copy[draw.randrange(200)] = word()
        found.append(" ".join(copy))
    draw.shuffle(found)
    return found


@pytest.mark.parametrize("block_sets", [512, 7])
def test_against_all_pairs(spark, block_sets):
    rows = texts()
    sets = [shingles(t) for t in rows]
    links = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, node string")
    found = {r.doc_id: r for r in similar_documents(docs.repartition(5), block_sets=block_sets).collect()}
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(rows))] == components(len(rows), links)


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b c d e f", "x"), (3, None, "x"), (4, None, "x"), (5, "z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string")
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert without_near_copies(docs.limit(0)).count() == 0


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    hub = [(900, i) for i in range(901, 950)]
    odd = [(None, 5), (7, 7)]
    links = spark.createDataFrame(chain + hub + odd, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {found[i] for i in range(100, 401)} == {100} and {found[i] for i in range(900, 950)} == {900}
    assert 7 not in found and 5 not in found


def test_one_row_of_each_group_stays_with_odd_ids(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(50)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "c"), (3, "d"), (None, "a")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string")
    kept = sorted((r.text[0], r.doc_id) for r in without_near_copies(docs).collect())
    assert kept == [("a", 1), ("b", None), ("c", 2), ("d", 3)]


def test_template_pages_grow_linearly(spark, monkeypatch):
    """Pages that share a template but stay just under the similarity: no links, and no comparison of all parts."""
    sent, compare = [], ngram_join._compare
    monkeypatch.setattr(ngram_join, "_compare", lambda blocks, percent: sent.append(blocks.count()) or compare(blocks, percent))
    template = [f"t{k}" for k in range(320)]
    compared = []
    for pages in (100, 200, 400):
        rows = [(i, " ".join([*template, *(f"own{i}x{k}" for k in range(50))])) for i in range(pages)]
        found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), block_sets=20).collect()
        assert all(r.component_id == r.doc_id for r in found)
        compared.append(sum(sent))
        sent.clear()
    assert compared[0] >= 100 and compared[2] <= 2.2 * compared[1] <= 5 * compared[0]
