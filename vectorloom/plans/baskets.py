"""Basket workflow: receipt lines to visit vectors, a forest, and scores.

Visit vector (1007 slots): TF-IDF of the visit's department words (1000),
where each line contributes its department ``scan_count`` times (once for
0, and once with a leading '-' for returns), then the TF of the visit's
weekday (7). Words are counted per ``(visit, word)`` before anything is
grouped per visit, and the IDF weights are a ``(slot, df, weight)`` table of
at most 1000 rows: that table plus the number of fitting visits is the text
model that scoring rows reuse.
"""

from __future__ import annotations

import os

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.aggregates import word_entries
from vectorloom.functions.scalar import repeat_count, signed_text
from vectorloom.functions.vectors import vectors_from_blocks
from vectorloom.operators.features import FREQUENCY_EDGES, bucketize
from vectorloom.operators.metrics import neg_log
from vectorloom.operators.models import FIT_ROWS_PER_PARTITION, FittedClassifier, load_forest, random_forest, save_forest
from vectorloom.operators.relational import (
    filter_not_sentinel,
    filter_present_nonzero,
    lookup_with_default,
    union_common_columns,
)
from vectorloom.operators.sampling import part_index
from vectorloom.operators.text import (
    apply_idf,
    bag_token_counts,
    idf_weights,
    slot_counts,
    tokens_expr,
)
from vectorloom.session import input_version, job_dir, materialize, read_table
from vectorloom.sources.files import csv_sink, path_exists, persisted_lookup

DEPARTMENT_WIDTH = 1000
WEEKDAY_WIDTH = 7
BUCKET_WIDTH = 11
CODE_WIDTH = 1000
BASKET_WIDTH = DEPARTMENT_WIDTH + WEEKDAY_WIDTH

# The 38 trip classes of the probability table, in column order.
TRIP_CLASSES = [3, 4, 5, 6, 7, 8, 9, 12, 14, 15] + list(range(18, 45)) + [999]

KEY = "visit_number"


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines with a known department (not NULL, not the text 'NULL')."""
    return filter_not_sentinel(lines, "department_description", "NULL")


def visit_word_counts(lines: DataFrame) -> DataFrame:
    """``(visit_number, word, n, weekday, trip_type)`` over kept lines.

    ``weekday`` and ``trip_type`` are the greatest seen with that word; a
    visit whose kept lines have no words still appears with a NULL word.
    """
    kept = kept_lines(lines)
    n = F.col("scan_count")
    entries = word_entries(signed_text(F.col("department_description"), n), repeat_count(n))
    label = F.col("trip_type") if "trip_type" in lines.columns else F.lit(None).cast("int")
    exploded = kept.select(KEY, F.explode_outer(entries).alias("e"), "weekday", label.alias("trip_type"))
    return exploded.groupBy(KEY, F.col("e.word").alias("word")).agg(
        F.coalesce(F.sum("e.n"), F.lit(0)).cast("long").alias("n"),
        F.max("weekday").alias("weekday"),
        F.max("trip_type").alias("trip_type"),
    )


def saved_word_counts(lines: DataFrame) -> DataFrame:
    """:func:`visit_word_counts`, written once: vectors and weights look at them several times."""
    return materialize(visit_word_counts(lines), "visit_word_counts")


def visit_keys(counts: DataFrame) -> DataFrame:
    """``(visit_number, label, weekday)``: label is the greatest trip type as text."""
    return counts.groupBy(KEY).agg(
        F.max("trip_type").cast("string").alias("label"),
        F.max("weekday").alias("weekday"),
    )


def department_tf(counts: DataFrame) -> DataFrame:
    return slot_counts(bag_token_counts(counts.select(KEY, "word", "n"), [KEY]), [KEY], DEPARTMENT_WIDTH)


@dataclass
class BasketTextModel:
    """IDF weights of the department block and the number of fitting visits."""

    weights: DataFrame
    n_docs: int

    def save(self, path: str) -> None:
        self.weights.withColumn("n_docs", F.lit(self.n_docs).cast("long")).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BasketTextModel":
        df = spark.read.parquet(path)
        n_docs = df.select(F.max("n_docs")).first()[0]
        return BasketTextModel(df.drop("n_docs"), int(n_docs))


def fit_basket_text(spark: SparkSession, counts: DataFrame, tf: DataFrame | None = None) -> BasketTextModel:
    """Fit the department IDF weights on the visits in ``counts`` (``tf``:
    their department term counts, when already computed)."""
    n_docs = counts.select(KEY).distinct().count()
    tf = department_tf(counts) if tf is None else tf
    weights = idf_weights(spark, tf, n_docs, DEPARTMENT_WIDTH).persist()
    return BasketTextModel(weights, n_docs)


def basket_vectors(counts: DataFrame, model: BasketTextModel, tf: DataFrame | None = None) -> DataFrame:
    """``(visit_number, label, features)`` with 1007 slots."""
    keys = visit_keys(counts)
    tf = department_tf(counts) if tf is None else tf
    tfidf = apply_idf(tf, model.weights).withColumnRenamed("tf", "value")
    weekday_tokens = keys.select(
        KEY, F.explode(tokens_expr(F.col("weekday"))).alias("token"), F.lit(1).cast("long").alias("n")
    )
    weekday_tf = slot_counts(weekday_tokens, [KEY], WEEKDAY_WIDTH).withColumnRenamed("tf", "value")
    return vectors_from_blocks(
        keys, [KEY], [(tfidf, DEPARTMENT_WIDTH), (weekday_tf, WEEKDAY_WIDTH)], "features", carry=["label"]
    )


def basket_features(spark: SparkSession, lines: DataFrame, model_path: str | None = None):
    """Fit on ``lines`` and return ``(vectors, model)``; the model is saved when a path is given."""
    counts = saved_word_counts(lines)
    tf = department_tf(counts).persist()
    model = fit_basket_text(spark, counts, tf)
    if model_path:
        model.save(model_path)
    return basket_vectors(counts, model, tf), model


# ---------------------------------------------------------------- product-code blocks


def fineline_bucket_map(trip_lines: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """``(fineline_number, buck_count)``: each code bucketed by its line count
    over both tables (NULL and 0 codes excluded)."""
    lines = filter_present_nonzero(union_common_columns(trip_lines, unlabelled), "fineline_number")
    counts = lines.groupBy("fineline_number").agg(F.count(F.lit(1)).cast("double").alias("__count"))
    return bucketize(counts, "__count", "buck_count", FREQUENCY_EDGES).select("fineline_number", "buck_count")


def frequency_buckets(trip_lines: DataFrame, unlabelled: DataFrame, col: str = "upc") -> DataFrame:
    """``(col, count, bucket)``: each code's line count and its frequency bucket."""
    lines = filter_present_nonzero(union_common_columns(trip_lines, unlabelled), col)
    counts = lines.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    staged = counts.withColumn("__count", F.col("count").cast("double"))
    return bucketize(staged, "__count", "bucket", FREQUENCY_EDGES).drop("__count")


def basket_code_features(spark: SparkSession, lines: DataFrame, bucket_map: DataFrame) -> DataFrame:
    """``(visit_number, bucket_tf, code_tfidf)`` over kept lines.

    bucket_tf: counts of the lines' bucket texts ('3.0', '-1.0' for codes
    without a bucket) hashed to 11 slots; code_tfidf: TF-IDF of the fineline
    codes as text at 1000 slots, IDF fitted over the output visits.
    """
    kept = lookup_with_default(kept_lines(lines), bucket_map, "fineline_number", "buck_count", "__bucket", -1.0)
    per_line = kept.select(
        KEY,
        F.col("__bucket").cast("string").alias("bucket_word"),
        F.col("fineline_number").cast("string").alias("code_word"),
    )
    bucket_counts = per_line.groupBy(KEY, F.col("bucket_word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    code_counts = per_line.groupBy(KEY, F.col("code_word").alias("word")).agg(
        F.count(F.col("code_word")).alias("n")
    )
    bucket_tf = slot_counts(bag_token_counts(bucket_counts, [KEY]), [KEY], BUCKET_WIDTH)
    code_tf = slot_counts(bag_token_counts(code_counts, [KEY]), [KEY], CODE_WIDTH).persist()
    keys = per_line.select(KEY).distinct().persist()
    n_docs = keys.count()
    weights = idf_weights(spark, code_tf, n_docs, CODE_WIDTH)
    code_tfidf = apply_idf(code_tf, weights)
    bucket_vec = vectors_from_blocks(keys, [KEY], [(bucket_tf.withColumnRenamed("tf", "value"), BUCKET_WIDTH)], "bucket_tf")
    code_vec = vectors_from_blocks(keys, [KEY], [(code_tfidf.withColumnRenamed("tf", "value"), CODE_WIDTH)], "code_tfidf")
    return bucket_vec.join(code_vec, KEY)


# ---------------------------------------------------------------- models


def class_columns(prob_of) -> list:
    """``TripType_n`` columns for the 38 classes, given n -> probability column."""
    return [F.coalesce(prob_of(n), F.lit(0.0)).cast("double").alias(f"TripType_{n}") for n in TRIP_CLASSES]


def holdout_report(spark: SparkSession, lines: DataFrame, weights=(0.7, 0.3), seed: int = 42, show: int = 5) -> DataFrame:
    """Fit text weighting, label index and forest on the training visits;
    report log loss and accuracy on the holdout visits."""
    counts = visit_word_counts(lines).withColumn("__part", part_index(F.col(KEY), list(weights), seed)).persist()
    model = fit_basket_text(spark, counts.where(F.col("__part") == 0))
    vectors = materialize(
        basket_vectors(counts.drop("__part"), model).withColumn("__part", part_index(F.col(KEY), list(weights), seed)),
        "holdout_vectors",
        FIT_ROWS_PER_PARTITION,
    ).persist()
    fitted = random_forest(vectors.where(F.col("__part") == 0))
    # Score every visit once; the aggregates below read only holdout rows,
    # so one pass gives the metrics and both part sizes.
    scored = fitted.index_labels(fitted.score(vectors), "label")
    p_true = F.coalesce(F.get(vector_to_array(F.col("probability")), F.col("label_index").cast("int")), F.lit(0.0))
    scored = scored.withColumn("p_true", p_true).select(KEY, "label", "predicted_label", "p_true", "__part").persist()
    holdout = F.col("__part") == 1
    if show:
        scored.where(holdout).select(KEY, "label", "predicted_label", "p_true").orderBy(KEY).show(show, truncate=False)
    return scored.agg(
        F.avg(F.when(holdout, neg_log(F.col("p_true")))).alias("log_loss"),
        F.avg(F.when(holdout, (F.col("predicted_label") == F.col("label")).cast("double"))).alias("accuracy"),
        F.count_if(F.col("__part") == 0).cast("long").alias("n_train"),
        F.count_if(holdout).cast("long").alias("n_holdout"),
    )


# ---------------------------------------------------------------- jobs


def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a model fitted on these very labelled lines: lines written anew since have their own."""
    return os.path.join(job_dir(spark, name, data_dir), input_version(read_table(spark, data_dir, "trip_lines")))


def saved_text_model(spark: SparkSession, data_dir: str) -> BasketTextModel:
    """The text model of the labelled lines: loaded where it is saved, else fitted and saved."""
    path = _model_dir(spark, data_dir, "basket_text_model")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fit_basket_text(spark, saved_word_counts(read_table(spark, data_dir, "trip_lines"))).save(path)
    return BasketTextModel.load(spark, path)


def saved_forest(spark: SparkSession, data_dir: str) -> FittedClassifier:
    """The forest fitted on all labelled visits: loaded where it is saved, else fitted and saved."""
    path = _model_dir(spark, data_dir, "basket_forest")
    # The labels are written last, so a complete model has them.
    if not path_exists(spark, f"{path}/labels/_SUCCESS"):
        model = saved_text_model(spark, data_dir)
        vectors = basket_vectors(saved_word_counts(read_table(spark, data_dir, "trip_lines")), model)
        table = materialize(vectors, "visit_vectors", FIT_ROWS_PER_PARTITION).persist()
        save_forest(random_forest(table), path)
        table.unpersist()
    return load_forest(spark, path)


def basket_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled visit vectors; the fitted text model is saved for scoring."""
    vectors, _ = basket_features(spark, read_table(spark, data_dir, "trip_lines"), _model_dir(spark, data_dir, "basket_text_model"))
    return vectors.select(KEY, "label", "features")


def basket_features_unlabelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit vectors of the lines to score, weighted by the saved labelled fit."""
    counts = saved_word_counts(read_table(spark, data_dir, "trip_lines_unlabelled"))
    return basket_vectors(counts, saved_text_model(spark, data_dir)).select(KEY, "features")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits to score with the saved forest's prediction and class probabilities."""
    scored = saved_forest(spark, data_dir).score(basket_features_unlabelled_job(spark, data_dir))
    return scored.select(KEY, "features", "predicted_label", "probability_with_label")


def fineline_bucket_map_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Code -> frequency bucket, saved once and reloaded on later runs."""
    path = path or job_dir(spark, "fineline_bucket_map", data_dir)
    return persisted_lookup(
        spark,
        path,
        lambda: fineline_bucket_map(
            read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "trip_lines_unlabelled")
        ),
    )


def basket_code_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visit frequency-bucket TF and product-code TF-IDF blocks."""
    bucket_map = fineline_bucket_map(
        read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "trip_lines_unlabelled")
    )
    return basket_code_features(spark, read_table(spark, data_dir, "trip_lines"), bucket_map)


def basket_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 holdout of a 5-tree forest: log loss, accuracy and part sizes."""
    return holdout_report(spark, read_table(spark, data_dir, "trip_lines"))


def basket_scoring_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score the unlabelled visits with the forest of all labelled ones and
    export the 38-class probability table as headed CSV."""
    table = score_batch(spark, data_dir).select(
        F.lit("scoring").alias("run_id"),
        KEY,
        *class_columns(lambda n: F.try_element_at(F.col("probability_with_label"), F.lit(str(n)))),
    )
    path = output_path or job_dir(spark, "basket_scoring", data_dir)
    return csv_sink(table, path)
