"""Booking workflow: click log and user profiles to labelled feature vectors.

The click log is rolled up to one row per user (NULL user_id is one group):
two sorted action bags (with and without a duration bucket), one device and
the row count. The roll-up is computed from ``(user, kind, word)`` counts so
that a user holding a large share of all clicks is pre-aggregated on every
mapper instead of being shipped row by row to one task.

Session vector (4051 slots): TF-IDF of the action bag (2000), TF-IDF of the
action bag without bucket (2000), TF of the device (50), row count (1); also
L2-normalised. Profile vector (4183 slots): eight hashed attributes
(4 + 26 + 8 + 18 + 8 + 4 + 9 + 55) then the normalised session vector.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Tokenizer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.aggregates import bag_from_entries
from vectorloom.functions.scalar import UNKNOWN_MARKER, delete_commas, replace_value, words
from vectorloom.functions.vectors import compress, sparse_parts, vector_entries, vector_schema, with_size
from vectorloom.operators.features import DURATION_EDGES, assemble, bucketize, l2_normalize
from vectorloom.operators.text import extra_empty_tokens, hashing_tf, idf_weights, tokens_expr, word_tokens
from vectorloom.session import input_version, job_dir, materialize, read_table
from vectorloom.sources.files import csv_sink, parquet_sink, persisted_lookup

ACTION_COLS = ("action", "action_type", "action_detail")
ACTION_WIDTH = 2000
DEVICE_WIDTH = 50
SESSION_WIDTH = 2 * ACTION_WIDTH + DEVICE_WIDTH + 1

# Hashed profile attributes and their widths, in vector order.
PROFILE_ATTRIBUTES = (
    ("signup_method", 4),
    ("language", 26),
    ("affiliate_channel", 8),
    ("affiliate_provider", 18),
    ("first_affiliate_tracked", 8),
    ("signup_app", 4),
    ("first_device_type", 9),
    ("first_browser", 55),
)
PROFILE_WIDTH = sum(w for _, w in PROFILE_ATTRIBUTES) + SESSION_WIDTH

KIND_ACTION, KIND_ACTION_WO_BUCKET, KIND_DEVICE = "a", "b", "d"


def clean_actions(sessions: DataFrame, marker: str = UNKNOWN_MARKER, value: str = "-1") -> DataFrame:
    """Replace the unknown marker by ``value`` in the three action columns."""
    return sessions.withColumns({c: replace_value(F.col(c), marker, value) for c in ACTION_COLS})


def action_tokens(sessions: DataFrame) -> DataFrame:
    """Add ``token_a`` ('_a_t_d_b') and ``token_b`` ('_a_t_d') per row with a ``__bucket``.

    Rows with a NULL action get NULL tokens. Parts have commas deleted;
    NULL type, detail or bucket give an empty part. The bucket is written
    like '3.0'.
    """
    cleaned = clean_actions(sessions)
    part = lambda c: F.coalesce(delete_commas(F.col(c)), F.lit(""))
    token_b = F.concat(
        F.lit("_"), delete_commas(F.col("action")),
        F.lit("_"), part("action_type"),
        F.lit("_"), part("action_detail"),
    )
    bucket = F.coalesce(F.col("__bucket").cast("string"), F.lit(""))
    token_a = F.concat(token_b, F.lit("_"), bucket)
    has_action = F.col("action").isNotNull()
    return cleaned.withColumns(
        {"token_a": F.when(has_action, token_a), "token_b": F.when(has_action, token_b)}
    ).drop("__bucket")


def _entries(kind: str, text) -> F.Column:
    return F.transform(
        F.coalesce(words(text), F.array().cast("array<string>")),
        lambda w: F.struct(F.lit(kind).alias("kind"), w.alias("word")),
    )


def user_word_counts(sessions: DataFrame) -> DataFrame:
    """``(user_id, kind, word, n)``: the whole click log in bounded form.

    kind 'a' / 'b' are words of the two action bags; 'd' rows carry a device
    and the user's clicks on it. The log is read once and equal clicks of a
    user are counted on each mapper before any text is built, so the size is
    bounded by the distinct clicks per user, not by their number. These are
    then brought together by user once, which serves every later grouping.
    """
    bucketed = bucketize(sessions, "secs_elapsed", "__bucket", DURATION_EDGES)
    clicks = bucketed.groupBy("user_id", *ACTION_COLS, "__bucket", "device_type").agg(F.count(F.lit(1)).alias("n"))
    tokens = action_tokens(clicks.repartition("user_id"))
    device = F.array(F.struct(F.lit(KIND_DEVICE).alias("kind"), F.col("device_type").alias("word")))
    entries = F.concat(
        _entries(KIND_ACTION, F.col("token_a")),
        _entries(KIND_ACTION_WO_BUCKET, F.col("token_b")),
        device,
    )
    exploded = tokens.select("user_id", F.explode(entries).alias("e"), "n")
    return exploded.groupBy("user_id", F.col("e.kind").alias("kind"), F.col("e.word").alias("word")).agg(
        F.sum("n").alias("n")
    )


def _kind_entries(kind: str):
    return F.collect_list(F.when(F.col("kind") == kind, F.struct("word", "n")))


def rollup_from_counts(counts: DataFrame) -> DataFrame:
    """One row per user from :func:`user_word_counts` (or a sum of several)."""
    is_user_row = F.col("kind") == KIND_DEVICE
    return counts.groupBy("user_id").agg(
        bag_from_entries(_kind_entries(KIND_ACTION)).alias("agg_action"),
        bag_from_entries(_kind_entries(KIND_ACTION_WO_BUCKET)).alias("agg_action_wo_buck"),
        F.max(F.when(is_user_row, F.col("word"))).alias("agg_device_first"),
        F.sum(F.when(is_user_row, F.col("n"))).cast("long").alias("count"),
    )


def session_rollup(sessions: DataFrame) -> DataFrame:
    """``(user_id, agg_action, agg_action_wo_buck, agg_device_first, count)``."""
    return rollup_from_counts(user_word_counts(sessions))


#: Stands for a slot in the one entry of each click that counts it for its device.
DEVICE_ENTRY = -1
#: Clicks whose entries every task keeps at hand, those with the most uses.
COMMON_CLICKS = 50_000


def _last_word(kind: int) -> int:
    """Stands for a slot in entries that hold a greatest word of the bag at place ``kind``."""
    return DEVICE_ENTRY - 1 - kind


def click_entries(clicks: DataFrame, kinds: Sequence[str], width: int) -> DataFrame:
    """``(click, uses, entries)`` for every distinct ``click``: ``(slot, word, value)`` with the term counts of its words.

    Many users share a click, so its text is built and hashed once for all of
    them. Trailing white space of a bag's greatest word is no token of the bag;
    words that may be that one are handed on in entries of their own. One more
    entry is for the device, which is not part of ``click``.
    """
    named = clicks.groupBy("click").agg(F.count(F.lit(1)).alias("uses")).select("click", "uses", "click.*")
    tokens = action_tokens(named.withColumn("__bucket", F.col("bucket").cast("double")))
    for kind in kinds:
        tokens = tokens.withColumn("__tokens", word_tokens(F.coalesce(words(F.col(f"token_{kind}")), F.array().cast("array<string>"))))
        tokens = hashing_tf(tokens, "__tokens", f"tf_{kind}", width).withColumn(f"last_{kind}", F.array_max(words(F.col(f"token_{kind}"))))
    entry = lambda slot, word, value: F.struct(slot.cast("int").alias("slot"), word.cast("string").alias("word"), value.alias("value"))
    shifted = lambda k: lambda e: entry(e["slot"] + k * width, F.lit(None), e["value"])
    slots = F.concat(*[F.transform(vector_entries(F.col(f"tf_{kind}")), shifted(k)) for k, kind in enumerate(kinds)])
    lasts = [F.col(f"last_{kind}") for kind in kinds]
    known = materialize(tokens.select("click", "uses", slots.alias("entries"), *lasts), "click_entries")
    # Below the first word that ends in white space, no greatest word does.
    first = known.agg(*[F.min(F.when(last.rlike(r"\s\z"), last)) for last in lasts]).first()
    greatest = [F.when(last >= F.lit(first[k]), entry(F.lit(_last_word(k)), last, F.lit(0.0))) for k, last in enumerate(lasts)]
    device = entry(F.lit(DEVICE_ENTRY), F.lit(None), F.lit(1.0))
    return known.select("click", "uses", F.concat("entries", F.array_compact(F.array(device, *greatest))).alias("entries"))


def with_entries(clicks: DataFrame, known: DataFrame, common: int | None = None) -> DataFrame:
    """``clicks`` with their ``entries`` from :func:`click_entries`.

    The log stays where it is for the ``common`` most used clicks (by default
    ``COMMON_CLICKS``), however many others there are. Only uses of the others,
    each of which has few, are moved to meet their entries.
    """
    most = known.select("uses").orderBy(F.desc("uses")).offset(COMMON_CLICKS if common is None else common).head()
    if most is None:
        return clicks.join(F.broadcast(known.drop("uses")), "click")
    at_hand = known.where(F.col("uses") > most["uses"]).drop("uses")
    others = clicks.join(F.broadcast(at_hand.select("click")), "click", "left_anti")
    rare = known.where(F.col("uses") <= most["uses"]).drop("uses")
    return clicks.join(F.broadcast(at_hand), "click").unionByName(others.join(rare, "click"))


def user_slots(sessions: DataFrame, kinds: Sequence[str], width: int = ACTION_WIDTH) -> DataFrame:
    """``(user_id, device, count, tf)`` per user: term counts of the bags of ``kinds``, ``width`` slots for each.

    Only slots and their counts are moved between tasks, added up on each
    mapper before. The table is written once, as the weights are fitted on it
    before they are applied to it.
    """
    click = F.struct(*ACTION_COLS, F.col("__bucket").cast("int").alias("bucket"))
    clicks = bucketize(sessions, "secs_elapsed", "__bucket", DURATION_EDGES).select("user_id", "device_type", click.alias("click"))
    entries = with_entries(clicks, click_entries(clicks, kinds, width)).select("user_id", "device_type", F.explode("entries").alias("e"))
    word = F.when(F.col("e.slot") == DEVICE_ENTRY, F.col("device_type")).otherwise(F.col("e.word"))
    sums = entries.groupBy("user_id", F.col("e.slot").alias("slot"), word.alias("word")).agg(F.sum("e.value").alias("value"))

    empty = [k * width + HashingTF(numFeatures=width).indexOf("") for k in range(len(kinds))]
    special = (F.col("slot") < 0) | F.col("slot").isin(empty)
    users = sums.repartition("user_id").groupBy("user_id").agg(
        F.collect_list(F.when(~special, F.struct("slot", "value"))).alias("slots"),
        F.collect_list(F.when(special, F.struct("slot", "word", "value"))).alias("others"),
    )
    at = lambda slot: F.filter("others", lambda e: e["slot"] == slot)
    total = lambda entries: F.aggregate(entries, F.lit(0.0), lambda n, e: n + e["value"])

    def empty_tokens(k: int) -> F.Column:
        last = F.array_max(at(_last_word(k)))["word"]
        filled = F.exists("slots", lambda e: (e["slot"] >= k * width) & (e["slot"] < (k + 1) * width)) | (F.size(at(empty[k])) > 0)
        more = F.when(filled & last.isNull(), 0).otherwise(extra_empty_tokens(last))
        return F.struct(F.lit(empty[k]).alias("slot"), (total(at(empty[k])) + more).alias("value"))

    empties = F.filter(F.array(*[empty_tokens(k) for k in range(len(kinds))]), lambda e: e["value"] > 0)
    device, count = F.array_max(at(DEVICE_ENTRY))["word"], total(at(DEVICE_ENTRY)).cast("long")
    tf = sparse_parts(F.concat("slots", empties), len(kinds) * width)
    columns = users.select("user_id", device.alias("device"), count.alias("count"), tf.alias("tf"))
    return materialize(columns, "user_slots", schema=vector_schema(columns, "tf"))


def slot_weights(users: DataFrame, n_users: int, width: int) -> DataFrame:
    """IDF weights ``(slot, df, weight)`` fitted on all rows of :func:`user_slots`."""
    filled = users.select(F.explode(vector_entries(F.col("tf"))).alias("e")).select("e.slot", F.col("e.value").alias("tf"))
    return idf_weights(users.sparkSession, filled, n_users, width)


def weighted_slots(users: DataFrame, weights: DataFrame, out: str) -> DataFrame:
    """Add ``tf`` times the weights, of which there is one per slot."""
    by_slot = Vectors.dense([r["weight"] for r in weights.orderBy("slot").collect()])
    return ElementwiseProduct(scalingVec=by_slot, inputCol="tf", outputCol=out).transform(users)


@dataclass
class SessionVectors:
    """Session vectors and the fitted weights behind them."""

    vectors: DataFrame
    action_weights: DataFrame
    action_wo_bucket_weights: DataFrame
    n_users: int


def session_vectors(spark: SparkSession, sessions: DataFrame) -> SessionVectors:
    """``(user_id, session_features, scaled_session_features)``.

    Both IDF weightings are fitted on the whole roll-up (N = users).
    """
    users = user_slots(sessions, (KIND_ACTION, KIND_ACTION_WO_BUCKET))
    n_users = users.count()
    weights = slot_weights(users, n_users, 2 * ACTION_WIDTH).persist()
    tokens = F.coalesce(tokens_expr(F.col("device")), F.array().cast("array<string>"))
    devices = hashing_tf(users.withColumn("__tokens", tokens), "__tokens", "__device", DEVICE_WIDTH)
    weighted = weighted_slots(devices, weights, "__actions")
    vectors = assemble(weighted, ["__actions", "__device", "count"], "session_features").select("user_id", "session_features")
    vectors = l2_normalize(vectors, "session_features", "scaled_session_features")
    without_bucket = weights.where(F.col("slot") >= ACTION_WIDTH).withColumn("slot", F.col("slot") - ACTION_WIDTH)
    return SessionVectors(vectors, weights.where(F.col("slot") < ACTION_WIDTH), without_bucket, n_users)


def hashed_attribute_stages(attributes=PROFILE_ATTRIBUTES) -> list:
    """Tokenizer + HashingTF per attribute, reading ``<col>__text``."""
    stages = []
    for col, width in attributes:
        stages.append(Tokenizer(inputCol=f"{col}__text", outputCol=f"{col}__tokens"))
        stages.append(HashingTF(inputCol=f"{col}__tokens", outputCol=f"{col}_v", numFeatures=width))
    return stages


def prepare_attributes(profiles: DataFrame, attributes=PROFILE_ATTRIBUTES) -> DataFrame:
    """NULL attributes become '' and an unknown language becomes ''."""
    texts = {}
    for col, _ in attributes:
        c = F.coalesce(F.col(col), F.lit(""))
        if col == "language":
            c = replace_value(c, UNKNOWN_MARKER, "")
        texts[f"{col}__text"] = c
    return profiles.withColumns(texts)


def hash_encode_columns(profiles: DataFrame, attributes=PROFILE_ATTRIBUTES) -> DataFrame:
    """Add ``<col>_v`` count vectors for each categorical attribute."""
    staged = prepare_attributes(profiles, attributes)
    model = Pipeline(stages=hashed_attribute_stages(attributes)).fit(staged)
    out = model.transform(staged)
    temp = [f"{c}__text" for c, _ in attributes] + [f"{c}__tokens" for c, _ in attributes]
    return out.drop(*temp)


def fill_null_vector(df: DataFrame, col: str, width: int) -> DataFrame:
    """Replace a NULL vector by an all-zero one of ``width`` slots (stored sparse).

    The zeros are built once and shared by all rows.
    """
    zeros = df.sparkSession.range(1).select(F.array_repeat(F.lit(0.0), width).alias("__zeros"))
    zero = compress(zeros, "__zeros", "__zero", width).select("__zero")
    filled = df.crossJoin(F.broadcast(zero)).withColumn(col, F.coalesce(F.col(col), F.col("__zero"))).drop("__zero")
    return with_size(filled, col, width)


def with_session_vector(profiles: DataFrame, scaled_sessions: DataFrame) -> DataFrame:
    """Add each profile's normalised ``session_vector``, zeros when the user has no sessions.

    Each task keeps its profiles at hand, which are small, and lets the vectors pass by unsorted.
    """
    vectors = scaled_sessions.select(F.col("user_id").alias("id"), F.col("scaled_session_features").alias("session_vector"))
    return fill_null_vector(profiles.hint("shuffle_hash").join(vectors, "id", "left"), "session_vector", SESSION_WIDTH)


def profile_vectors(profiles: DataFrame, scaled_sessions: DataFrame) -> DataFrame:
    """``(id, features, country_destination)`` with 4183 slots per profile."""
    hashed = hash_encode_columns(with_session_vector(profiles, scaled_sessions))
    cols = [f"{c}_v" for c, _ in PROFILE_ATTRIBUTES] + ["session_vector"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(hashed)
    return assembled.select("id", "features", "country_destination")


def session_device_counts(sessions: DataFrame) -> DataFrame:
    """``(user_id, agg_device_first, count)``: the roll-up without the bags."""
    return sessions.groupBy("user_id").agg(
        F.max("device_type").alias("agg_device_first"), F.count(F.lit(1)).alias("count")
    )


# ---------------------------------------------------------------- jobs


def session_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the greatest device and the click count."""
    return session_device_counts(read_table(spark, data_dir, "web_sessions"))


def session_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: both action bags, one device and the click count."""
    return session_rollup(read_table(spark, data_dir, "web_sessions"))


def _vectors_path(spark: SparkSession, data_dir: str, clicks: DataFrame) -> str:
    """Where the feature table of this very click log lies; one that was written anew has a table of its own."""
    return os.path.join(job_dir(spark, "session_vectors", data_dir), input_version(clicks))


def saved_session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session feature table of the click log: read where it is saved, else built and saved."""
    clicks = read_table(spark, data_dir, "web_sessions")
    return persisted_lookup(spark, _vectors_path(spark, data_dir, clicks), lambda: session_vectors(spark, clicks).vectors)


def session_features_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Session vectors per user, built anew; overwrites the Parquet feature table that the profile jobs read.

    With an ``output_path`` that table is written instead.
    """
    clicks = read_table(spark, data_dir, "web_sessions")
    return parquet_sink(session_vectors(spark, clicks).vectors, output_path or _vectors_path(spark, data_dir, clicks))


def session_vector_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-zero slots of every user's session vector in long form."""
    entry = F.explode(vector_entries(F.col("session_features"))).alias("e")
    return saved_session_vectors(spark, data_dir).select("user_id", entry).select("user_id", "e.slot", "e.value")


def profile_features_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled 4183-slot profile vectors, written as CSV (vector as text) and Parquet."""
    profiles = read_table(spark, data_dir, "user_profiles")
    out = profile_vectors(profiles, saved_session_vectors(spark, data_dir))
    root = output_dir or job_dir(spark, "profile_features", data_dir)
    # Compute once: the CSV copy is written from the saved Parquet table.
    saved = parquet_sink(out, os.path.join(root, "parquet"))
    csv_sink(saved, os.path.join(root, "csv"))
    return saved
