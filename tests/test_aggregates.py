"""Aggregates and scalar expressions on small rows built here."""

from pyspark.sql import functions as F

from vectorloom.functions.aggregates import group_row_count, pick_value, sorted_concat, sorted_concat_multi
from vectorloom.functions.scalar import repeat_signed_token, replace_value
from vectorloom.plans.sessions import session_rollup

SESSION_SCHEMA = (
    "user_id string, action string, action_type string, action_detail string, device_type string, secs_elapsed double"
)
# Made-up clicks on a ticket site, with a comma, an empty part and a NULL.
CLICKS = [
    ("ana", "open_seat_map", "tap", "hall, left", "Tablet", 12.0),
    ("ana", "buy", "", "row_7", "Tablet", 4.0),
    ("ben", "buy", None, "row_7", "Phone", 90.0),
    ("ana", "buy", "", "row_7", "Phone", 33.0),
    ("ben", None, "tap", "row_1", "Phone", 1.0),
]


def test_multi_column_bag(spark):
    df = spark.createDataFrame(CLICKS, SESSION_SCHEMA)
    cols = [F.col("action"), F.col("action_type"), F.col("action_detail")]
    bags = {r["user_id"]: r["bag"] for r in sorted_concat_multi(df, ["user_id"], cols).collect()}
    assert bags == {"ana": "_buy__row_7 _buy__row_7 _open_seat_map_tap_hall left", "ben": "_buy__row_7"}


def test_row_count_per_group(spark):
    df = spark.createDataFrame(CLICKS, SESSION_SCHEMA)
    got = {r["device_type"]: r["n"] for r in df.groupBy("device_type").agg(group_row_count().alias("n")).collect()}
    assert got == {"Tablet": 2, "Phone": 3}


def test_row_count_includes_nulls(spark):
    df = spark.createDataFrame([("k", "a"), ("k", None)], "k string, v string")
    assert df.groupBy("k").agg(group_row_count().alias("n")).first()["n"] == 2


def test_sorted_concat_words_and_nulls(spark):
    df = spark.createDataFrame([(1, "b a"), (1, "c,d"), (1, None), (1, "a"), (2, None)], "k int, t string")
    got = {r["k"]: r["bag"] for r in sorted_concat(df, ["k"], F.col("t")).collect()}
    assert got == {1: "a a b cd", 2: ""}


def test_multi_column_null_rules(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "a", None)], "k int, a string, b string")
    row = sorted_concat_multi(df, ["k"], [F.col("a"), F.col("b")]).first()
    assert row["bag"] == "_a_"


def test_pick_value_with_and_without_order(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, None, 2), (2, "Tuesday", 1), (2, "Wednesday", 2)], "k int, v string, o int")
    ordered = {r["k"]: r["v"] for r in df.groupBy("k").agg(pick_value(F.col("v"), F.col("o")).alias("v")).collect()}
    assert ordered == {1: None, 2: "Wednesday"}
    unordered = {r["k"]: r["v"] for r in df.groupBy("k").agg(pick_value(F.col("v")).alias("v")).collect()}
    assert unordered == {1: "a", 2: "Wednesday"}


def test_repeat_signed_token(spark):
    df = spark.createDataFrame([("A B", 2), ("A B", 0), ("A B", -3), (None, 2)], "t string, n int")
    got = [r[0] for r in df.select(repeat_signed_token(F.col("t"), F.col("n"))).collect()]
    assert got == ["A B A B", "A B", "-A B", None]


def test_replace_value_exact_only(spark):
    df = spark.createDataFrame([("-unknown-",), ("-Unknown-",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(replace_value(F.col("v"), "-unknown-", "-1")).collect()]
    assert got == ["-1", "-Unknown-", "", None]


def test_rollup_heavy_user_equals_row_by_row(spark):
    """A user with many repeated clicks: pre-aggregated counts give the same
    bag as sorting every word, under different partition counts."""
    rows = [("heavy", "view", "click", "detail one", "Phone", float(i % 7 * 100)) for i in range(3000)]
    rows += [("light", "-unknown-", None, "-unknown-", "Mac Laptop", None), (None, None, "x", "y", "Phone", 1.0)]
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    a = {r["user_id"]: tuple(r) for r in session_rollup(df.repartition(1)).collect()}
    b = {r["user_id"]: tuple(r) for r in session_rollup(df.repartition(7)).collect()}
    assert a == b
    heavy = a["heavy"]
    words = sorted(w for i in range(3000) for w in f"_view_click_detail one_{float(min(i % 7 * 100, 1e9))}".split(" "))
    assert heavy[3] == "Phone" and heavy[4] == 3000
    assert a["light"][1] == "_-1__-1_" and a["light"][2] == "_-1__-1"
    assert a[None][1] == "" and a[None][4] == 1
    assert len(heavy[1].split(" ")) == len(words)


def test_bucket_edges(spark):
    from vectorloom.operators.features import DURATION_EDGES, bucketize, equal_width_buckets

    secs = spark.createDataFrame([(0.0,), (60.0,), (0.1,), (6048000.0,), (None,), (3.2e6,)], "s double")
    got = [r["b"] for r in bucketize(secs, "s", "b", DURATION_EDGES).collect()]
    assert got == [0.0, 2.0, 1.0, 10.0, None, 9.0]
    codes = spark.createDataFrame([(9999,), (9900,), (9899,), (0,), (None,)], "c int")
    got = [r["b"] for r in equal_width_buckets(codes, "c", "b").collect()]
    assert got == [33.0, 33.0, 32.0, 0.0, None]


def test_frequency_bucket_edges(spark):
    from vectorloom.operators.features import FREQUENCY_EDGES, bucketize

    counts = spark.createDataFrame([(1.0,), (500.0,), (1000.0,), (1001.0,), (17000.0,), (50000.0,)], "n double")
    got = [r["b"] for r in bucketize(counts, "n", "b", FREQUENCY_EDGES).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 10.0, 10.0]
