"""Tokens, hashed term frequencies and inverse document frequencies.

Tokens follow ``pyspark.ml.feature.Tokenizer``: lower case, split at every
single white-space character, trailing empty tokens dropped (leading and
inner ones kept), and '' giving one empty token. Hash slots are those of
``pyspark.ml.feature.HashingTF`` (MurmurHash3 x86-32, seed 42, non-negative
modulo the width), computed by that stage itself.

For bags that may be huge (one key can hold a large share of all rows) the
term counts are derived from pre-aggregated ``(key, word, n)`` rows instead of
tokenising one long text, which gives identical counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, NGram, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WS = r"\s"


def tokens_expr(text: Column) -> Column:
    """Tokenizer semantics as a column expression (NULL stays NULL)."""
    low = F.lower(text)
    trimmed = F.regexp_replace(low, r"\s+\z", "")
    return (
        F.when(low == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WS, -1))
    )


def tokenize(df: DataFrame, input_col: str, output_col: str, null_as_empty: bool = True) -> DataFrame:
    """Stock ``Tokenizer``; NULL text becomes '' first, since the stage rejects NULL."""
    src = input_col
    if null_as_empty:
        src = f"__{output_col}_text"
        df = df.withColumn(src, F.coalesce(F.col(input_col), F.lit("")))
    out = Tokenizer(inputCol=src, outputCol=output_col).transform(df)
    return out.drop(src) if src != input_col else out


def ngrams(df: DataFrame, tokens_col: str, output_col: str, n: int = 2) -> DataFrame:
    """Space-joined runs of n consecutive tokens; n = 1 returns the tokens."""
    return NGram(n=n, inputCol=tokens_col, outputCol=output_col).transform(df)


def hashing_tf(df: DataFrame, tokens_col: str, output_col: str, width: int = 1 << 18) -> DataFrame:
    """Token counts in hashed slots (stock ``HashingTF``)."""
    return HashingTF(inputCol=tokens_col, outputCol=output_col, numFeatures=width).transform(df)


def text_feature_stages(input_col: str, output_col: str, width: int, use_hashing: bool = True, use_idf: bool = True):
    """Pipeline stages: tokenize, optionally hash, optionally weight by IDF.

    Intermediate columns are named after ``output_col``
    (``<out>__tokens``, ``<out>__tf``).
    """
    stages = []
    tok = f"{output_col}__tokens" if (use_hashing or use_idf) else output_col
    stages.append(Tokenizer(inputCol=input_col, outputCol=tok))
    if use_hashing:
        tf = f"{output_col}__tf" if use_idf else output_col
        stages.append(HashingTF(inputCol=tok, outputCol=tf, numFeatures=width))
        if use_idf:
            stages.append(IDF(inputCol=tf, outputCol=output_col))
    return stages


def fit_text_features(df: DataFrame, input_col: str, output_col: str, width: int, use_idf: bool = True):
    """Fit tokenize + hash (+ IDF) on ``df``; returns the ``PipelineModel``."""
    return Pipeline(stages=text_feature_stages(input_col, output_col, width, True, use_idf)).fit(df)


def hash_slots(df: DataFrame, token_col: str, width: int, out: str = "slot") -> DataFrame:
    """Add the ``HashingTF`` slot of each single token."""
    arr, vec = f"__{out}_arr", f"__{out}_vec"
    staged = df.withColumn(arr, F.array(F.col(token_col)))
    hashed = HashingTF(inputCol=arr, outputCol=vec, numFeatures=width).transform(staged)
    return hashed.withColumn(out, F.unwrap_udt(F.col(vec))["indices"][0]).drop(arr, vec)


def bag_token_counts(word_counts: DataFrame, keys: Sequence[str], last_words: DataFrame | None = None) -> DataFrame:
    """``(keys, token, n)`` equal to tokenising each key's sorted bag text.

    ``word_counts`` holds ``(keys, word, n)`` with words free of spaces. The
    bag text is the words sorted and joined by single spaces, so its tokens
    are the lower-cased pieces of every word split at white space, except
    that trailing empty pieces of the whole text (those of the greatest word)
    are dropped and an empty text gives one empty token.

    ``last_words`` gives ``(keys, last_word)`` for every key, the greatest
    word or NULL for an empty bag; callers usually get it from an
    aggregation they run anyway. Without it, it is computed from
    ``word_counts`` (where a NULL word with n = 0 must mark empty keys).
    """
    present = word_counts.where(F.col("word").isNotNull())
    pieces = present.select(
        *keys,
        F.explode(F.split(F.lower(F.col("word")), WS, -1)).alias("token"),
        F.col("n").cast("long").alias("n"),
    )
    if last_words is None:
        last_words = word_counts.groupBy(*keys).agg(F.max("word").alias("last_word"))
    correction = last_words.select(*keys, F.lit("").alias("token"), extra_empty_tokens(F.col("last_word")).alias("n")).where(F.col("n") != 0)
    return pieces.unionByName(correction)


def word_tokens(words: Column) -> Column:
    """The tokens of each of ``words`` in one array.

    The same rules as in :func:`bag_token_counts`: those of a whole bag differ by :func:`extra_empty_tokens`.
    """
    return F.flatten(F.transform(words, lambda w: F.split(F.lower(w), WS, -1)))


def extra_empty_tokens(last: Column) -> Column:
    """Empty tokens that a bag text has beyond those of its words; ``last`` is its greatest word, NULL for an empty bag."""
    rtrimmed = F.regexp_replace(last, r"\s+\z", "")
    return (
        F.when(last.isNull(), F.lit(1))
        # The whole bag is white space and has no token: negative counts are dropped later.
        .when(rtrimmed == F.lit(""), F.lit(-(1 << 50)))
        .otherwise(-(F.length(last) - F.length(rtrimmed)))
        .cast("long")
    )


def slot_counts(token_counts: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """``(keys, slot, tf)``: token counts summed per hashed slot (positive only)."""
    hashed = hash_slots(token_counts, "token", width)
    return (
        hashed.groupBy(*keys, "slot")
        .agg(F.sum("n").cast("double").alias("tf"))
        .where(F.col("tf") > 0.0)
    )


def idf_weights(spark: SparkSession, tf_rows: DataFrame, n_docs: int, width: int) -> DataFrame:
    """``(slot, df, weight)`` for every slot in [0, width).

    df = documents with a non-zero count in the slot; weight =
    ln((n_docs + 1) / (df + 1)), the ``pyspark.ml.feature.IDF`` rule.
    """
    df_counts = tf_rows.where(F.col("tf") > 0).groupBy("slot").agg(F.count(F.lit(1)).alias("df"))
    slots = spark.range(width).select(F.col("id").cast("int").alias("slot"))
    weights = slots.join(F.broadcast(df_counts), "slot", "left").select(
        "slot",
        F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df"),
    )
    return weights.withColumn(
        "weight", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df").cast("double") + 1.0))
    )


def apply_idf(tf_rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Multiply each ``(slot, tf)`` by its slot weight.

    ``weights`` has exactly one row per slot of the width, so it is bounded
    by the width and safe to broadcast.
    """
    return tf_rows.join(F.broadcast(weights.select("slot", "weight")), "slot", "left").select(
        *[c for c in tf_rows.columns if c not in ("slot", "tf")],
        "slot",
        (F.col("tf") * F.col("weight")).alias("tf"),
    )
