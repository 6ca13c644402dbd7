"""Feature transforms applied to the given tables: tokens, n-grams, hashed
counts, IDF weights, indexers, encoders, assembly and normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.functions.vectors import vector_entries
from vectorloom.operators import features, text
from vectorloom.operators.sampling import random_split
from vectorloom.plans import baskets, sessions
from vectorloom.session import read_table


def _profiles(spark, data_dir):
    return read_table(spark, data_dir, "user_profiles")


def browser_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of each profile's browser name."""
    profiles = _profiles(spark, data_dir).select("id", "first_browser")
    return text.tokenize(profiles, "first_browser", "tokens").select("id", "tokens")


def provider_word_pairs(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Word n-grams (pairs by default) of each profile's affiliate provider."""
    profiles = _profiles(spark, data_dir).select("id", "affiliate_provider")
    tokens = text.tokenize(profiles, "affiliate_provider", "__tokens")
    return text.ngrams(tokens, "__tokens", "grams", n).select("id", "grams")


def device_type_counts(spark: SparkSession, data_dir: str, width: int = 9) -> DataFrame:
    """Hashed token counts of each profile's first device type."""
    profiles = _profiles(spark, data_dir).select("id", "first_device_type")
    tokens = text.tokenize(profiles, "first_device_type", "__tokens")
    return text.hashing_tf(tokens, "__tokens", "tf", width).select("id", "tf")


def profile_attribute_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed count vectors of the eight categorical profile attributes."""
    hashed = sessions.hash_encode_columns(_profiles(spark, data_dir))
    return hashed.select("id", *[f"{c}_v" for c, _ in sessions.PROFILE_ATTRIBUTES])


def signup_app_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index and one-hot vector (last category dropped) of the signup app."""
    profiles = _profiles(spark, data_dir).select("id", "signup_app")
    indexed = features.string_indexer("signup_app", "app_index").fit(profiles).transform(profiles)
    return features.one_hot(indexed, "app_index", "app_vec").select("id", "app_index", "app_vec")


def profile_small_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """signup_flow then the hashed signup method and app: 9 slots."""
    hashed = sessions.hash_encode_columns(
        _profiles(spark, data_dir), (("signup_method", 4), ("signup_app", 4))
    ).withColumn("__flow", F.col("signup_flow").cast("double"))
    return features.assemble(hashed, ["__flow", "signup_method_v", "signup_app_v"], "features").select("id", "features")


def visit_label_index_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index table computed from the visit keys alone (no vectors)."""
    counts = baskets.visit_word_counts(read_table(spark, data_dir, "trip_lines"))
    return features.string_index_table(baskets.visit_keys(counts), "label")


def unit_visit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit vectors scaled to unit Euclidean length."""
    vectors, _ = baskets.basket_features(spark, read_table(spark, data_dir, "trip_lines"))
    return features.l2_normalize(vectors, "features", "unit").select("visit_number", "unit")


def department_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF weight of every hashed department slot over the visits."""
    counts = baskets.visit_word_counts(read_table(spark, data_dir, "trip_lines")).persist()
    model = baskets.fit_basket_text(spark, counts)
    return model.weights.select("slot", "df", "weight")


def action_bag_tfidf(spark: SparkSession, data_dir: str, width: int = 2000, use_idf: bool = True) -> DataFrame:
    """TF (or TF-IDF) of each user's action bag at ``width`` slots.

    Equal to tokenising the roll-up's ``agg_action`` text and applying the
    stock hashing and IDF stages, but computed from per-user slot counts, so
    a user with a very large bag never becomes one huge text.
    """
    users = sessions.user_slots(read_table(spark, data_dir, "web_sessions"), (sessions.KIND_ACTION,), width)
    if use_idf:
        users = sessions.weighted_slots(users, sessions.slot_weights(users, users.count(), width), "__weighted")
    return features.assemble(users, ["__weighted" if use_idf else "tf"], "v").select("user_id", "v")


def action_bag_tfidf_stock(spark: SparkSession, data_dir: str, width: int = 2000, use_idf: bool = True) -> DataFrame:
    """The same through the stock tokenize / hash / IDF stages on the bag text."""
    rollup = sessions.session_rollup_job(spark, data_dir).select("user_id", "agg_action")
    model = text.fit_text_features(rollup, "agg_action", "v", width, use_idf)
    return model.transform(rollup).select("user_id", "v")


def vector_categories(spark: SparkSession, vectors: DataFrame, width: int, max_categories: int = 2, col: str = "features") -> DataFrame:
    """``(slot, value, category)`` for slots taking at most ``max_categories``
    distinct values over all rows; category 0 is 0.0 when it occurs, then
    the other values ascending.

    Distinct values are counted per slot before any are gathered, so a slot
    with many values (a continuous weight) never has them listed; only the
    few values of categorical slots reach the final window.
    """
    vectors = vectors.select(col).persist()
    n_rows = vectors.count()
    entries = vectors.select(F.explode(vector_entries(F.col(col))).alias("e")).select("e.slot", "e.value")
    values = entries.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("rows")).persist()
    per_slot = values.groupBy("slot").agg(F.count(F.lit(1)).alias("n_values"), F.sum("rows").alias("nonzero_rows"))
    all_slots = spark.range(width).select(F.col("id").cast("int").alias("slot"))
    per_slot = all_slots.join(per_slot, "slot", "left").select(
        "slot",
        F.coalesce(F.col("n_values"), F.lit(0)).alias("n_values"),
        (F.coalesce(F.col("nonzero_rows"), F.lit(0)) < n_rows).alias("has_zero"),
    )
    categorical = per_slot.where(F.col("n_values") + F.col("has_zero").cast("int") <= max_categories)
    zeros = categorical.where("has_zero").select("slot", F.lit(0.0).alias("value"), F.lit(0).alias("rank0"))
    nonzero = values.join(categorical.select("slot"), "slot").select("slot", "value", F.lit(1).alias("rank0"))
    w = Window.partitionBy("slot").orderBy("rank0", "value")
    both = zeros.unionByName(nonzero)
    return both.select("slot", "value", (F.row_number().over(w) - 1).cast("int").alias("category"))


def visit_vector_categories(spark: SparkSession, data_dir: str, max_categories: int = 2) -> DataFrame:
    """Slots of the visit vectors with at most ``max_categories`` distinct values."""
    vectors, _ = baskets.basket_features(spark, read_table(spark, data_dir, "trip_lines"))
    return vector_categories(spark, vectors, baskets.BASKET_WIDTH, max_categories)


def visit_parts(spark: SparkSession, data_dir: str, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Repeatable hash split of the visits into parts by weight."""
    counts = baskets.visit_word_counts(read_table(spark, data_dir, "trip_lines"))
    visits = counts.select("visit_number").distinct()
    return random_split(visits, "visit_number", list(weights), seed, "part")
