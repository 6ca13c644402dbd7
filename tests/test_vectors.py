"""Feature vectors against the stock stages applied to the bag texts."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, IDF, Normalizer, Tokenizer, VectorAssembler
from pyspark.sql import functions as F

from vectorloom.plans import baskets, feature_jobs, sessions
from vectorloom.session import read_table


def _stock_session_vectors(rollup):
    stages = [
        Tokenizer(inputCol="agg_action", outputCol="t1"),
        HashingTF(inputCol="t1", outputCol="h1", numFeatures=2000),
        IDF(inputCol="h1", outputCol="v1"),
        Tokenizer(inputCol="agg_action_wo_buck", outputCol="t2"),
        HashingTF(inputCol="t2", outputCol="h2", numFeatures=2000),
        IDF(inputCol="h2", outputCol="v2"),
        Tokenizer(inputCol="agg_device_first", outputCol="t3"),
        HashingTF(inputCol="t3", outputCol="v3", numFeatures=50),
        VectorAssembler(inputCols=["v1", "v2", "v3", "count"], outputCol="raw"),
        Normalizer(inputCol="raw", outputCol="scaled"),
    ]
    return Pipeline(stages=stages).fit(rollup).transform(rollup)


def test_session_vectors_equal_stock_pipeline(spark, sf001):
    clicks = read_table(spark, sf001, "web_sessions")
    ours = {r["user_id"]: r for r in sessions.session_vectors(spark, clicks).vectors.collect()}
    rollup = sessions.session_rollup(clicks).withColumn("count", F.col("count").cast("double"))
    stock = {r["user_id"]: r for r in _stock_session_vectors(rollup).collect()}
    assert set(ours) == set(stock)
    for user, r in stock.items():
        assert ours[user]["session_features"].size == sessions.SESSION_WIDTH
        np.testing.assert_allclose(ours[user]["session_features"].toArray(), r["raw"].toArray(), rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(ours[user]["scaled_session_features"].toArray(), r["scaled"].toArray(), rtol=1e-12, atol=1e-12)


def _visit_bags(lines):
    """One row per visit: the text of its department words and its weekday."""
    kept = baskets.kept_lines(lines).withColumn(
        "text",
        F.when(F.col("scan_count") < 0, F.concat(F.lit("-"), "department_description")).otherwise(
            F.array_join(F.array_repeat("department_description", F.greatest("scan_count", F.lit(1))), " ")
        ),
    )
    words = kept.select("visit_number", F.explode(F.split(F.replace("text", F.lit(","), F.lit("")), " ")).alias("w"))
    bags = words.where(F.col("w") != "").groupBy("visit_number").agg(F.array_join(F.sort_array(F.collect_list("w")), " ").alias("bag"))
    visits = kept.groupBy("visit_number").agg(F.max("weekday").alias("weekday"))
    return visits.join(bags, "visit_number", "left").withColumn("bag", F.coalesce("bag", F.lit("")))


def _visit_stages():
    return [
        Tokenizer(inputCol="bag", outputCol="t1"),
        HashingTF(inputCol="t1", outputCol="h1", numFeatures=1000),
        IDF(inputCol="h1", outputCol="v1"),
        Tokenizer(inputCol="weekday", outputCol="t2"),
        HashingTF(inputCol="t2", outputCol="v2", numFeatures=7),
        VectorAssembler(inputCols=["v1", "v2"], outputCol="features"),
    ]


def test_basket_vectors_equal_stock_pipeline(spark, sf001):
    lines = read_table(spark, sf001, "trip_lines")
    vectors, model = baskets.basket_features(spark, lines)
    ours = {r["visit_number"]: r for r in vectors.collect()}
    labels = baskets.kept_lines(lines).groupBy("visit_number").agg(F.max("trip_type").cast("string").alias("label"))
    docs = _visit_bags(lines).join(labels, "visit_number")
    stock = {r["visit_number"]: r for r in Pipeline(stages=_visit_stages()).fit(docs).transform(docs).collect()}
    assert set(ours) == set(stock)
    for visit, r in stock.items():
        assert ours[visit]["label"] == r["label"]
        np.testing.assert_allclose(ours[visit]["features"].toArray(), r["features"].toArray(), rtol=1e-12, atol=1e-12)
    assert model.n_docs == len(stock)


def test_action_bag_tfidf_equals_stock_stages(spark, sf001):
    from vectorloom.plans import feature_jobs

    for use_idf in (True, False):
        ours = {r["user_id"]: r["v"].toArray() for r in feature_jobs.action_bag_tfidf(spark, sf001, 2000, use_idf).collect()}
        stock = {r["user_id"]: r["v"].toArray() for r in feature_jobs.action_bag_tfidf_stock(spark, sf001, 2000, use_idf).collect()}
        assert set(ours) == set(stock)
        for k in stock:
            np.testing.assert_allclose(ours[k], stock[k], rtol=1e-12, atol=1e-12)


def test_vector_categories_match_vector_indexer(spark, sf001):
    from pyspark.ml.feature import VectorIndexer

    from vectorloom.plans import feature_jobs

    vectors, _ = baskets.basket_features(spark, read_table(spark, sf001, "trip_lines"))
    ours = {}
    for r in feature_jobs.vector_categories(spark, vectors, baskets.BASKET_WIDTH, 2).collect():
        ours.setdefault(r["slot"], {})[r["value"]] = r["category"]
    stock = VectorIndexer(inputCol="features", outputCol="i", maxCategories=2).fit(vectors).categoryMaps
    assert {k: {float(v): c for v, c in m.items()} for k, m in stock.items()} == ours


def test_code_blocks_equal_stock_pipeline(spark, sf001):
    lines = read_table(spark, sf001, "trip_lines")
    bucket_map = baskets.fineline_bucket_map(lines, read_table(spark, sf001, "trip_lines_unlabelled"))
    ours = {r["visit_number"]: r for r in baskets.basket_code_features(spark, lines, bucket_map).collect()}
    kept = baskets.kept_lines(lines).join(bucket_map, "fineline_number", "left").withColumn(
        "b", F.coalesce(F.col("buck_count"), F.lit(-1.0)).cast("string")
    )
    docs = kept.groupBy("visit_number").agg(
        F.array_join(F.sort_array(F.collect_list("b")), " ").alias("bucket_bag"),
        F.array_join(F.sort_array(F.collect_list(F.col("fineline_number").cast("string"))), " ").alias("code_bag"),
    )
    stages = [
        Tokenizer(inputCol="bucket_bag", outputCol="t1"),
        HashingTF(inputCol="t1", outputCol="bucket_tf", numFeatures=11),
        Tokenizer(inputCol="code_bag", outputCol="t2"),
        HashingTF(inputCol="t2", outputCol="h2", numFeatures=1000),
        IDF(inputCol="h2", outputCol="code_tfidf"),
    ]
    stock = {r["visit_number"]: r for r in Pipeline(stages=stages).fit(docs).transform(docs).collect()}
    assert set(ours) == set(stock)
    for visit, r in stock.items():
        np.testing.assert_allclose(ours[visit]["bucket_tf"].toArray(), r["bucket_tf"].toArray(), rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(ours[visit]["code_tfidf"].toArray(), r["code_tfidf"].toArray(), rtol=1e-12, atol=1e-12)


def test_profile_vectors_width_and_zero_fill(spark, sf001):
    clicks = read_table(spark, sf001, "web_sessions")
    profiles = read_table(spark, sf001, "user_profiles")
    sv = sessions.session_vectors(spark, clicks).vectors
    users = {r["user_id"] for r in sv.select("user_id").collect()}
    scaled = {r["user_id"]: r["scaled_session_features"].toArray() for r in sv.collect()}
    rows = sessions.profile_vectors(profiles, sv).collect()
    assert len(rows) == profiles.count()
    head = sum(w for _, w in sessions.PROFILE_ATTRIBUTES)
    for r in rows:
        v = r["features"].toArray()
        assert v.size == sessions.PROFILE_WIDTH == 4183
        tail = v[head:]
        if r["id"] in users:
            np.testing.assert_allclose(tail, scaled[r["id"]], rtol=1e-12, atol=1e-12)
        else:
            assert not tail.any()
        # Every hashed attribute contributes at least one token ('' included).
        assert v[:head].sum() >= len(sessions.PROFILE_ATTRIBUTES)


def test_vectors_to_score_use_the_labelled_weights(spark, sf001):
    """Vectors of unlabelled visits against stock stages fitted on the labelled ones."""
    labelled, new = (_visit_bags(read_table(spark, sf001, name)) for name in ("trip_lines", "trip_lines_unlabelled"))
    stock = {r["visit_number"]: r["features"].toArray() for r in Pipeline(stages=_visit_stages()).fit(labelled).transform(new).collect()}
    ours = {r["visit_number"]: r["features"].toArray() for r in baskets.basket_features_unlabelled_job(spark, sf001).collect()}
    assert set(ours) == set(stock)
    for visit, features in stock.items():
        np.testing.assert_allclose(ours[visit], features, rtol=1e-12, atol=1e-12)


def test_rollup_moves_clicks_twice(spark, sf001):
    plan = sessions.session_rollup_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


CLICK = "user_id string, action string, action_type string, action_detail string, device_type string, secs_elapsed double"


def test_clicks_are_hashed_once_for_all_users(spark):
    rows = [(f"u{k % 7}", "show", "view", "p" if k % 2 else "q", "Phone", 30.0) for k in range(70)]
    clicks = spark.createDataFrame(rows, CLICK).select("user_id", F.struct("action", "action_type", "action_detail", F.lit(1).alias("bucket")).alias("click"))
    found = sessions.click_entries(clicks, ("a", "b"), 100)
    assert found.count() == 2


def test_common_clicks_are_not_moved_to_their_entries(spark):
    """However large the table of clicks is, only uses of rare ones meet their entries in a shuffle."""
    rows = [(k, ("show", None if k % 2 else "view", f"p{k if k > 90 else 0}", 1)) for k in range(100)]
    clicks = spark.createDataFrame(rows, "id long, click struct<action: string, action_type: string, action_detail: string, bucket: int>")
    known = sessions.click_entries(clicks, ("a", "b"), 100).persist()
    entries = {r["click"]: r["entries"] for r in known.collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for common, merged in ((0, 1), (2, 1), (50, 0)):
            found = sessions.with_entries(clicks, known, common)
            assert sorted((r["id"], r["entries"]) for r in found.collect()) == sorted((r["id"], entries[r["click"]]) for r in clicks.collect())
            plan = found._jdf.queryExecution().sparkPlan().toString()
            assert plan.count("SortMergeJoin") == merged and "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_action_bags_with_white_space_equal_stock_stages(spark, tmp_path):
    """Made-up clicks: bags that are empty or whose greatest word ends in white space."""
    rows = [
        ("none", None, "view", "p", "Phone", 1.0),
        ("tab", "show", "view", "Z\t\t Q", "Phone", 1.0),
        ("tab", "show", None, "\t", "Tablet", None),
        ("inner", "show", "a\t\tb", "x\t zz", "Phone", 70.0),
        ("inner", "show", "a\t\tb", "x\t zz", "Phone", 70.0),
        ("comma", ",", ",", "-unknown-", "Phone", 5.0),
        (None, "show", "view", "y\n B", "Phone", 5.0),
    ]
    spark.createDataFrame(rows, CLICK).write.parquet(str(tmp_path / "web_sessions.parquet"))
    for use_idf in (True, False):
        ours = {r["user_id"]: r["v"].toArray() for r in feature_jobs.action_bag_tfidf(spark, str(tmp_path), 50, use_idf).collect()}
        stock = {r["user_id"]: r["v"].toArray() for r in feature_jobs.action_bag_tfidf_stock(spark, str(tmp_path), 50, use_idf).collect()}
        assert set(ours) == set(stock) == {r[0] for r in rows}
        for user, v in stock.items():
            np.testing.assert_allclose(ours[user], v, rtol=1e-12, atol=1e-12)
