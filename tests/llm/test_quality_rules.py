"""Text counts by hand, binomial bounds by summation, and cutoffs that keep good documents."""

import math
import random
from collections import Counter

import pytest

from vectorloom.llm.quality_rules import binomial_cdf, judge_documents, safe_cutoff, upper_bound
from vectorloom.llm.text_measures import MEASURES, measure


def test_measures_by_hand():
    text = "Ab cd ef ab\nAb cd ef #x*\n\n \nAb cd ef ab\né z 12"
    got = dict(zip(MEASURES, measure(text.encode())))
    assert got == {
        "n_words": 14,
        "word_chars": 30,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 11,
        "n_lines": 4,
        "n_distinct_words": 7,
        "n_top_word": 3,
        "n_upper": 3,
        "n_digits": 2,
        "n_marks": 0,
    }
    assert measure(b"") == (0,) * len(MEASURES)


def test_repeated_words_against_all_windows():
    draw = random.Random(3)
    for _ in range(50):
        words = [draw.choice("abc") for _ in range(draw.randrange(0, 25))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert measure(" ".join(words).encode())[4] == len(covered)


@pytest.mark.parametrize("k,n,p", [(0, 10, 0.2), (3, 40, 0.1), (30, 40, 0.7), (5, 1000, 0.01)])
def test_binomial(k, n, p):
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_cdf(k, n, p) == pytest.approx(exact, rel=1e-9)
    assert binomial_cdf(k, n, upper_bound(k, n, 0.05)) == pytest.approx(0.05, rel=1e-6)


def test_cutoff_needs_evidence():
    bad = {60: 50}
    assert safe_cutoff({0: 20}, bad, 0.01, 0.01) is None  # too few good documents to prove anything
    assert 0 <= safe_cutoff({0: 2000}, bad, 0.01, 0.01) < 0.6
    assert safe_cutoff({70: 2000}, bad, 0.01, 0.01) is None  # only good ones would go


def test_verdicts(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    clean = lambda: " ".join(word() for _ in range(80))
    good = [(i, clean(), 1) for i in range(900)]
    bad = [(1000 + i, " ".join(word() + "##" for _ in range(80)), 0) for i in range(100)]
    odd = [(5000, None, None), (5001, "", None), (5002, "short text", 1), (5003, clean(), None), (5003, clean(), None), (5004, "same word here " * 60, 1)]
    rows = good + bad + odd
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, n_words string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if q is not None], "doc_id long, quality int")
    kept = {}
    for row in judge_documents(docs, labels).collect():
        kept.setdefault(row.doc_id, []).append(row.kept)
    assert all(kept[i] == [True] for i, *_ in good)
    assert not any(kept[i][0] for i, *_ in bad)
    assert [kept[i] for i in range(5000, 5005)] == [[False], [False], [False], [True, True], [False]]
    only_base = judge_documents(docs, labels.limit(0)).where("doc_id >= 1000 and doc_id < 1100").select("kept").distinct()
    assert [r.kept for r in only_base.collect()] == [True]
