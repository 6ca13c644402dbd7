"""Jobs over the event log: clean table, visits, and what users did around purchases and errors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators.timeline import MINUTE, close_pairs, last_before, with_session_start
from vectorloom.session import job_dir, read_table
from vectorloom.sources.files import parquet_sink

IDLE_MINUTES = 30
CLOSE_MINUTES = 10


def _placed(events: DataFrame) -> DataFrame:
    """Events that belong to a user and a time."""
    return events.where("user_id is not null and ts is not null")


def last_view_before(events: DataFrame) -> DataFrame:
    """Each purchase and error with the user's latest view before it, however long ago; repeated deliveries count once."""
    placed = _placed(events)
    targets = placed.where(F.col("event_type").isin("purchase", "error")).select("event_id", "user_id", "ts", "event_type").distinct()
    views = placed.where("event_type = 'view'").select("user_id", "ts", F.col("event_id").alias("id"))
    found = last_before(targets, views, "user_id", "ts", "view")
    return found.select(*targets.columns, F.col("view.id").alias("view_id"), F.col("view.time").alias("view_ts"))


def close_event_pairs(events: DataFrame, minutes: int = CLOSE_MINUTES) -> DataFrame:
    """All pairs of events of one user at most so many minutes apart, the earlier event first."""
    distinct = _placed(events).select("event_id", "user_id", "ts", "event_type").distinct()
    pairs = close_pairs(distinct, "user_id", "ts", "event_id", minutes * MINUTE)
    sides = [F.col(f"{side}.{name}").alias(f"{side}_{short}") for side in ("first", "second") for name, short in (("event_id", "id"), ("ts", "ts"), ("event_type", "type"))]
    return pairs.select("first.user_id", *sides)


def event_visits(events: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """One row per visit: its first and last moment, distinct events and distinct purchases."""
    rows = _placed(events).select("user_id", "ts", "event_id", "event_type").distinct()
    started = with_session_start(rows, "user_id", "ts", idle_minutes * MINUTE, "visit_start")
    # One row per event of a visit first: a visit with many events is then counted by several tasks.
    bought = F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought")
    single = started.groupBy("user_id", "visit_start", "event_id").agg(F.max("ts").alias("last"), bought)
    return single.groupBy("user_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.count("*").alias("events"), F.count_if("bought").alias("purchases")
    )


def checked_props(props: Column) -> tuple[Column, Column]:
    """Whether a JSON text is an object whose ``k`` is a 64-bit integer, null or absent; and that integer.

    NULL counts as an object without ``k``.
    """
    # In a list with a known last element, whatever follows the first value shows.
    listed = F.try_parse_json(F.concat(F.lit("["), props, F.lit(", true]")))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(listed, path, "variant"))
    alone = (F.try_variant_get(listed, "$[1]", "boolean")) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    number = F.coalesce(kind("$[0].k").isin("BIGINT", "VOID"), F.lit(True))
    good = kind("$[0]").startswith("OBJECT") & alone & number
    return props.isNull() | F.coalesce(good, F.lit(False)), F.try_variant_get(listed, "$[0].k", "long")


def ingest_events(events: DataFrame, rows_path: str, rejected_path: str) -> DataFrame:
    """Writes typed rows, each once, and the rows with bad ``props`` as they came; returns the typed rows."""
    good, k = checked_props(F.col("props"))
    parquet_sink(events.where(~good), rejected_path)
    typed = events.where(good).select("event_id", "ts", "user_id", "event_type", "value", k.alias("k"))
    return parquet_sink(typed.distinct(), rows_path)


# ---------------------------------------------------------------- jobs


def last_view_before_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_view_before(read_table(spark, data_dir, "events"))


def close_event_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_event_pairs(read_table(spark, data_dir, "events"))


def event_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_visits(read_table(spark, data_dir, "events"))


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "event_ingest", data_dir)
    return ingest_events(read_table(spark, data_dir, "events"), os.path.join(root, "rows"), os.path.join(root, "rejected"))
