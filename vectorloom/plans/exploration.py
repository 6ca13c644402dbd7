"""Exploration of the receipt lines and click log: profiles, frequency
tables, dictionaries, filters and the per-row building blocks of the
feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.aggregates import group_row_count, pick_value, sorted_concat, sorted_concat_multi
from vectorloom.functions.scalar import repeat_signed_token
from vectorloom.operators import approximate, relational
from vectorloom.operators.features import DURATION_EDGES, bucketize, equal_width_buckets
from vectorloom.plans import baskets, sessions
from vectorloom.session import job_dir, read_table
from vectorloom.sources.files import csv_sink, parquet_sink, persisted_lookup, text_sink

LINE_ORDER = (
    "visit_number",
    "upc",
    "scan_count",
    "department_description",
    "fineline_number",
    "weekday",
    "trip_type",
)


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "trip_lines")


def _both_lines(spark, data_dir):
    return relational.union_common_columns(
        read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "trip_lines_unlabelled")
    )


def visit_department_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit, the sorted words of all its department names."""
    lines = _lines(spark, data_dir)
    return sorted_concat(lines, ["visit_number"], F.col("department_description"), "departments")


def user_action_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted bag of '_action_type_detail' tokens."""
    clicks = read_table(spark, data_dir, "web_sessions")
    cols = [F.col(c) for c in sessions.ACTION_COLS]
    return sorted_concat_multi(clicks, ["user_id"], cols, "bag")


def visit_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weekday per visit: the greatest, as lines carry no order."""
    return _lines(spark, data_dir).groupBy("visit_number").agg(pick_value(F.col("weekday")).alias("weekday"))


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user (NULL user_id is one group), NULL fields included."""
    return read_table(spark, data_dir, "web_sessions").groupBy("user_id").agg(group_row_count().alias("n"))


def fineline_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product-group code of the labelled lines; NULL is its own value."""
    return relational.value_counts(_lines(spark, data_dir), "fineline_number")


def fineline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample and population deviation, min and max of the product-group codes."""
    return relational.describe_column(_lines(spark, data_dir), "fineline_number")


def department_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department names (NULL included) with their number on every row."""
    return relational.distinct_values(_lines(spark, data_dir), "department_description")


def department_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department names numbered from 1 in ascending order."""
    return relational.ordinal_dictionary(_lines(spark, data_dir), "department_description")


def top_fineline_codes(spark: SparkSession, data_dir: str, k: int = 20, ascending: bool = False) -> DataFrame:
    """The k commonest (or rarest) product-group codes over labelled and unlabelled lines."""
    return relational.top_frequencies(_both_lines(spark, data_dir), "fineline_number", k, ascending)


def signed_department_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit: net units by department and sign, and the trip type."""
    lines = _lines(spark, data_dir)
    dictionary = relational.ordinal_dictionary(lines, "department_description").persist()
    d = dictionary.count()
    return relational.signed_pivot_vector(
        lines, dictionary, "visit_number", "department_description", "scan_count", "trip_type", d
    )


def department_dictionary_lookup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The department dictionary saved at ``path``, built on first use."""
    path = path or job_dir(spark, "department_ordinals", data_dir)
    return persisted_lookup(
        spark, path, lambda: relational.ordinal_dictionary(_lines(spark, data_dir), "department_description")
    )


def encoded_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines with their department's dictionary ordinal; unknown departments drop."""
    lines = _lines(spark, data_dir)
    dictionary = relational.ordinal_dictionary(lines, "department_description")
    encoded = relational.dictionary_encode(lines, dictionary, "department_description")
    return encoded.select("visit_number", "department_description", "scan_count", "ordinal")


def lines_with_fineline_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines with their code's frequency bucket, -1 when it has none."""
    bucket_map = baskets.fineline_bucket_map(
        read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "trip_lines_unlabelled")
    )
    return relational.lookup_with_default(
        _lines(spark, data_dir), bucket_map, "fineline_number", "buck_count", "fineline_bucket", -1.0
    )


def all_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled lines stacked over their common columns."""
    return _both_lines(spark, data_dir)


def unlabelled_with_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines to score with a placeholder trip type of -1."""
    return relational.constant_column(read_table(spark, data_dir, "trip_lines_unlabelled"), "trip_type", -1)


def first_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n labelled lines in a fixed total order."""
    return relational.limit_rows(_lines(spark, data_dir), n, LINE_ORDER)


def known_department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines whose department is neither NULL nor the text 'NULL'."""
    return relational.filter_not_sentinel(_lines(spark, data_dir), "department_description", "NULL")


def coded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines with a real (non-NULL, non-zero) product-group code."""
    return relational.filter_present_nonzero(_lines(spark, data_dir), "fineline_number")


def heaviest_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks of the user with the most clicks (a parameterised filter)."""
    clicks = read_table(spark, data_dir, "web_sessions")
    top = (
        clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user_id").asc())
        .first()
    )
    user = top["user_id"] if top else ""
    return relational.filter_equals(clicks, "user_id", user)


def clicks_with_marker_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with the '-unknown-' marker replaced by '-1' in the action columns."""
    return sessions.clean_actions(read_table(spark, data_dir, "web_sessions"))


def click_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration bucket of each click's seconds on the session edges."""
    clicks = read_table(spark, data_dir, "web_sessions").select("user_id", "secs_elapsed")
    return bucketize(clicks, "secs_elapsed", "bucket", DURATION_EDGES)


def fineline_width_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width (300) bucket of each line's product-group code."""
    lines = _lines(spark, data_dir).select("fineline_number")
    return equal_width_buckets(lines, "fineline_number", "bucket", 0, 9999, 300)


def line_signed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receipt line's department repeated by quantity, '-' marking returns."""
    lines = _lines(spark, data_dir)
    return lines.select(
        "visit_number",
        "department_description",
        "scan_count",
        repeat_signed_token(F.col("department_description"), F.col("scan_count")).alias("text"),
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles reduced and renamed to the columns the feature job needs."""
    return relational.project_columns(
        read_table(spark, data_dir, "user_profiles"),
        [("id", "user_id"), ("signup_app", "signup_app"), ("first_device_type", "first_device_type"), ("country_destination", "label")],
    )


def profiles_with_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles left-joined with their click roll-up (device and count)."""
    rollup = sessions.session_keys_job(spark, data_dir)
    profiles = read_table(spark, data_dir, "user_profiles").select("id", "country_destination")
    joined = relational.left_join_features(profiles, rollup, "id", "user_id")
    return joined.select("id", "country_destination", "agg_device_first", "count")


def upc_frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and frequency bucket of every product code over both line tables."""
    return baskets.frequency_buckets(
        read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "trip_lines_unlabelled"), "upc"
    )


def users_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per device type (HyperLogLog++, about 1% error)."""
    clicks = read_table(spark, data_dir, "web_sessions")
    return approximate.approx_distinct(clicks, "device_type", "user_id", 0.01, "users")


def users_per_device_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users per device type."""
    clicks = read_table(spark, data_dir, "web_sessions")
    return clicks.groupBy("device_type").agg(F.count_distinct("user_id").alias("users"))


def heavy_fineline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-group codes holding at least 1% of all lines, with their line counts."""
    return approximate.heavy_hitters(_both_lines(spark, data_dir), "fineline_number", 0.01, "count")


# Probabilities of the duration quantiles used to choose bucket edges.
DURATION_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the seconds between clicks, for choosing bucket edges."""
    clicks = read_table(spark, data_dir, "web_sessions").where(F.col("secs_elapsed").isNotNull())
    return approximate.approx_quantiles(clicks, "secs_elapsed", DURATION_QUANTILES)


def saved_receipt_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round trip of the labelled lines through an overwritten Parquet folder."""
    return parquet_sink(_lines(spark, data_dir), path or job_dir(spark, "receipt_lines_copy", data_dir))


def stored_prediction_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stored predictions as headerless 'run, visit, true, predicted' lines."""
    scores = read_table(spark, data_dir, "trip_scores")
    cols = ["run_id", "visit_number", "trip_type", "predicted_trip_type"]
    return text_sink(scores, path or job_dir(spark, "prediction_lines", data_dir), cols, ", ")


def unlabelled_lines_csv_copy(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round trip of the lines to score through an overwritten headed CSV folder."""
    return csv_sink(read_table(spark, data_dir, "trip_lines_unlabelled"), path or job_dir(spark, "unlabelled_lines_csv", data_dir))
