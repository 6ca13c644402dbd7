"""Tokens, hashed counts and IDF against the stock stages on bag texts."""

import math

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import functions as F

from vectorloom.functions.aggregates import word_counts
from vectorloom.operators.text import (
    bag_token_counts,
    hash_slots,
    hashing_tf,
    idf_weights,
    ngrams,
    slot_counts,
    tokenize,
    tokens_expr,
)


def test_tokens_pairs_and_counts(spark):
    # Made-up product texts.
    texts = ["Red  Kite", "kite red kite", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    found = hashing_tf(ngrams(tokenize(df, "t", "tokens"), "tokens", "pairs"), "tokens", "tf", 64).orderBy("id").collect()
    assert [r["tokens"] for r in found] == [["red", "", "kite"], ["kite", "red", "kite"], [""], [""]]
    assert [r["pairs"] for r in found] == [["red ", " kite"], ["kite red", "red kite"], [], []]
    assert [sorted(r["tf"].values) for r in found] == [[1, 1, 1], [1, 2], [1], [1]]
    slot = lambda word: {r["slot"] for r in hash_slots(spark.createDataFrame([(word,)], "w string"), "w", 64).collect()}
    assert set(found[1]["tf"].indices) == slot("kite") | slot("red")
    assert found[1]["tf"][slot("kite").pop()] == 2


def test_idf_weights(spark):
    rows = [(1, 0, 2.0), (2, 0, 1.0), (2, 3, 5.0)]
    weights = idf_weights(spark, spark.createDataFrame(rows, "doc int, slot int, tf double"), 2, 4)
    got = {r["slot"]: (r["df"], r["weight"]) for r in weights.collect()}
    assert {slot: df for slot, (df, _) in got.items()} == {0: 2, 1: 0, 2: 0, 3: 1}
    assert got[0][1] == 0 and abs(got[3][1] - math.log(3 / 2)) < 1e-12 and abs(got[1][1] - math.log(3)) < 1e-12


def test_tokens_expr_matches_tokenizer(spark):
    # Made-up texts with unusual white space.
    texts = ["", " ", "a", "A b", " a", "a ", "a  b", "a\tb\t", "\t", "x\r", "Mac Laptop"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    stock = Tokenizer(inputCol="t", outputCol="s").transform(df).withColumn("e", tokens_expr(F.col("t")))
    for r in stock.collect():
        assert list(r["s"]) == list(r["e"]), repr(r["t"])


def test_bag_token_counts_match_tokenizer(spark):
    # Made-up words, some ending in tabs or carriage returns.
    rows = [(1, "b A"), (1, "c\t"), (1, "a"), (2, None), (3, "z\r"), (3, "a"), (4, "x\t\ty"), (5, "\t"), (5, "\t")]
    df = spark.createDataFrame(rows, "k int, t string")
    counts = word_counts(df, ["k"], F.col("t"))
    got = slot_counts(bag_token_counts(counts, ["k"]), ["k"], 64)
    got = {(r["k"], r["slot"]): r["tf"] for r in got.collect()}
    # The same bags written out and tokenised by the stock stages.
    bags = spark.createDataFrame(
        [(1, "A a b c\t"), (2, ""), (3, "a z\r"), (4, "x\t\ty"), (5, "\t \t")], "k int, bag string"
    )
    tok = Tokenizer(inputCol="bag", outputCol="t").transform(bags)
    tf = HashingTF(inputCol="t", outputCol="tf", numFeatures=64).transform(tok)
    want = {}
    for r in tf.collect():
        for i, v in zip(r["tf"].indices, r["tf"].values):
            want[(r["k"], int(i))] = v
    assert got == want
