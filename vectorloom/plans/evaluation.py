"""Evaluation of stored model outputs: one row per model run.

``trip_scores`` holds, per run and visit, the true and predicted trip type
and the class probabilities as ``array<struct<trip_type, p>>`` in the
model's own label order. Every metric is a single grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.operators import metrics, relational
from vectorloom.plans.baskets import TRIP_CLASSES, class_columns
from vectorloom.session import job_dir, read_table
from vectorloom.sources.files import joined_line, parquet_sink

RUN = ["run_id"]


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "trip_scores")


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run: share of predictions equal to the true trip type."""
    return metrics.accuracy(_scores(spark, data_dir), "predicted_trip_type", "trip_type", RUN)


def run_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run: share of predictions that miss the true trip type."""
    return metrics.misclassification_error(_scores(spark, data_dir), "predicted_trip_type", "trip_type", RUN)


def run_f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run: micro-averaged F-measure from the confusion counts."""
    return metrics.confusion_f_measure(_scores(spark, data_dir), "predicted_trip_type", "trip_type", RUN)


def run_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run: mean squared difference of predicted and true trip type."""
    return metrics.mean_squared_error(_scores(spark, data_dir), "predicted_trip_type", "trip_type", RUN)


def true_class_probability(scores: DataFrame) -> DataFrame:
    return scores.withColumn("p_true", metrics.true_label_probability(F.col("probabilities"), F.col("trip_type")))


def run_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run: mean -ln p of the true class, unclipped and clipped."""
    scored = true_class_probability(_scores(spark, data_dir))
    return metrics.log_loss_from_p(scored, F.col("p_true"), RUN)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model run and trip type: true, predicted and matching visits, precision, recall and F-measure."""
    scores = read_table(spark, data_dir, "trip_scores").select("run_id", "trip_type", "predicted_trip_type")
    hit = F.col("trip_type") == F.col("predicted_trip_type")
    entry = lambda label, true, predicted: F.struct(
        F.col(label).alias("trip_type"), F.lit(true).alias("true"), F.lit(predicted).alias("predicted"), (hit & F.lit(bool(true))).alias("hit")
    )
    sides = F.explode(F.array(entry("trip_type", 1, 0), entry("predicted_trip_type", 0, 1))).alias("e")
    counts = (
        scores.select("run_id", sides)
        .groupBy("run_id", "e.trip_type")
        .agg(F.sum("e.true").alias("visits"), F.sum("e.predicted").alias("predicted"), F.count_if("e.hit").alias("hits"))
    )
    return counts.select(
        "*",
        F.try_divide("hits", "predicted").alias("precision"),
        F.try_divide("hits", "visits").alias("recall"),
        (2 * F.col("hits") / (F.col("visits") + F.col("predicted"))).alias("f_measure"),
    )


def evaluation_report(spark: SparkSession, data_dir: str, show: int = 5) -> DataFrame:
    """Log loss, accuracy and row count per run; prints a few scored rows per run."""
    scored = true_class_probability(_scores(spark, data_dir))
    if show:
        w = Window.partitionBy("run_id").orderBy("visit_number")
        sample = scored.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= show)
        sample.select("run_id", "visit_number", "trip_type", "predicted_trip_type", "p_true").orderBy(
            "run_id", "visit_number"
        ).show(show * 10, truncate=False)
    return scored.groupBy("run_id").agg(
        F.avg(metrics.neg_log(F.col("p_true"))).alias("log_loss"),
        F.try_divide(F.count_if(F.col("predicted_trip_type") == F.col("trip_type")).cast("double"), F.count(F.lit(1))).alias(
            "accuracy"
        ),
        F.count(F.lit(1)).alias("rows"),
    )


def mismatched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions that differ from the true trip type."""
    scores = _scores(spark, data_dir).select("run_id", "visit_number", "trip_type", "predicted_trip_type")
    return relational.filter_mismatch(scores, "predicted_trip_type", "trip_type")


def by_label_map(probabilities) -> F.Column:
    return F.map_from_entries(
        F.transform(probabilities, lambda e: F.struct(e["trip_type"].cast("string"), e["p"]))
    )


def pairs_text(probabilities, sep: str = ", ") -> F.Column:
    """'label::p' for each entry in list order, joined by ``sep``."""
    return F.array_join(
        F.transform(probabilities, lambda e: F.concat(e["trip_type"].cast("string"), F.lit("::"), e["p"].cast("string"))),
        sep,
    )


def labelled_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored class probabilities as a label map and as 'label::p' text in list order."""
    scores = _scores(spark, data_dir)
    return scores.select(
        "run_id",
        "visit_number",
        by_label_map(F.col("probabilities")).alias("by_label"),
        pairs_text(F.col("probabilities")).alias("pairs"),
    )


CLASS_TEXT = [str(c) for c in TRIP_CLASSES]


def _only_known(m: F.Column) -> F.Column:
    """The label map itself, or an error when a label lies outside the 38 classes."""
    known = F.array(*[F.lit(c) for c in CLASS_TEXT])
    unknown = F.filter(F.map_keys(m), lambda l: ~F.array_contains(known, l))
    message = F.concat(F.lit("unknown trip class: "), F.get(unknown, 0))
    return F.when(F.size(unknown) > 0, F.raise_error(message)).otherwise(m)


def probability_table_from_pairs(pairs: DataFrame, pairs_col: str = "pairs", keys=("run_id", "visit_number")) -> DataFrame:
    """Parse 'label::p' text into the fixed 38-class wide table; an absent
    class is 0.0 and an unknown label raises."""
    m = _only_known(F.str_to_map(F.col(pairs_col), F.lit(", "), F.lit("::")))
    staged = pairs.withColumn("__m", m)
    return staged.select(*keys, *class_columns(lambda n: F.try_element_at(F.col("__m"), F.lit(str(n))).cast("double")))


def probability_table_from_entries(scores: DataFrame, keys=("run_id", "visit_number")) -> DataFrame:
    """Wide 38-class table from ``(trip_type, p)`` entries, values copied."""
    staged = scores.withColumn("__m", _only_known(by_label_map(F.col("probabilities"))))
    return staged.select(*keys, *class_columns(lambda n: F.try_element_at(F.col("__m"), F.lit(str(n)))))


def probability_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Wide table per stored row, also written as headerless text lines
    (visit then the 38 values, joined by ', ')."""
    table = probability_table_from_entries(_scores(spark, data_dir)).persist()
    cols = ["visit_number"] + [f"TripType_{n}" for n in TRIP_CLASSES]
    table.select(joined_line(cols, ", ").alias("value")).write.mode("overwrite").text(
        path or job_dir(spark, "probability_export", data_dir)
    )
    return table


def blended_scores(scores: DataFrame, run_id: str = "blend") -> DataFrame:
    """The runs' mean probability of every class, one row per visit in the form of the stored scores.

    A run that doesn't list a class counts as 0. Among classes as likely as the
    likeliest, up to rounding, the smallest one is predicted. The true label is
    the greatest if runs disagree.
    """
    visits = scores.groupBy("visit_number").agg(F.max("trip_type").alias("trip_type"), F.count("*").alias("runs"))
    classes = scores.select("visit_number", F.explode("probabilities").alias("c")).groupBy("visit_number", "c.trip_type").agg(F.sum("c.p").alias("p"))
    listed = classes.groupBy("visit_number").agg(F.array_sort(F.collect_list(F.struct("trip_type", "p"))).alias("sums"))
    blend = visits.join(listed, "visit_number", "left")
    mean = lambda c: F.struct(c["trip_type"].alias("trip_type"), (c["p"] / F.col("runs")).alias("p"))
    blend = blend.withColumn("probabilities", F.transform("sums", mean))
    likeliest = F.array_max(F.col("probabilities.p"))
    predicted = F.array_min(F.filter("probabilities", lambda c: c["p"] >= likeliest - 1e-12)["trip_type"])
    return blend.select(F.lit(run_id).alias("run_id"), "visit_number", "trip_type", predicted.alias("predicted_trip_type"), "probabilities")


def run_blend(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One forecast per visit from all stored runs.

    Writes the blend's probabilities of all classes, and the log loss of the
    blend beside that of each run.
    """
    scores = _scores(spark, data_dir)
    root = path or job_dir(spark, "run_blend", data_dir)
    blend = parquet_sink(blended_scores(scores), f"{root}/scores")
    columns = ["run_id", "trip_type", "probabilities"]
    both = true_class_probability(scores.select(columns).unionByName(blend.select(columns)))
    parquet_sink(metrics.log_loss_from_p(both, F.col("p_true"), RUN), f"{root}/log_loss")
    p_true = F.coalesce("p_true", F.lit(0.0))
    return true_class_probability(blend).select("visit_number", "trip_type", "predicted_trip_type", p_true.alias("p_true"))
