"""Streams over the event log: hourly counts, and views joined with later clicks.

Events may come late, repeated or out of order. State is kept for
``LATE_DAYS`` days of event time; older rows can't change results any more and
are left out. Each micro-batch writes what it adds under its batch id, so a
batch that is repeated after a failure replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators.timeline import MINUTE, micros, moment
from vectorloom.streaming.common import FILES_PER_BATCH, batch_path, file_stream, run_available, stream_state_dir

LATE_DAYS = 31
CLICK_HOURS = 24

_HOUR = 60 * MINUTE


def event_time(at: Column) -> Column:
    """Microseconds since 1970 as the kind of timestamp that a watermark needs."""
    return F.timestamp_micros(at)


def _run(rows: DataFrame, add, output_dir: str, checkpoint_dir: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        add(batch).write.mode("overwrite").parquet(batch_path(output_dir, batch_id))

    run_available(rows.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint_dir))


def run_hourly_counts(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Consume every event file available now, then stop. An event counts once per hour and type."""
    events = file_stream(spark, source, files_per_batch).where("ts is not null")
    hour = F.floor(micros(F.col("ts")) / _HOUR) * _HOUR
    events = events.select(event_time(hour).alias("hour"), "event_type", "event_id")
    # An hour begins up to one hour before its events.
    first = events.withWatermark("hour", f"{LATE_DAYS * 24 + 1} hours").dropDuplicates(["hour", "event_type", "event_id"])
    _run(first, lambda batch: batch.groupBy("hour", "event_type").agg(F.count("*").alias("events")), output_dir, checkpoint_dir)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Events per hour and type over all batches written so far."""
    counts = spark.read.parquet(output_dir).groupBy("hour", "event_type").agg(F.sum("events").alias("events"))
    return counts.withColumn("hour", moment(F.unix_micros("hour")))


def run_view_clicks(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Consume every event file available now as two streams, and join views with the user's clicks of the next hours."""

    def side(kind: str) -> DataFrame:
        events = file_stream(spark, source, files_per_batch).where((F.col("event_type") == kind) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        named = events.select(F.col("user_id").alias(f"{kind}_user"), F.col("event_id").alias(f"{kind}_id"), event_time(micros(F.col("ts"))).alias(f"{kind}_ts"))
        return named.withWatermark(f"{kind}_ts", f"{LATE_DAYS} days")

    view, click = F.col("view_ts"), F.col("click_ts")
    soon = (click > view) & (click <= view + F.expr(f"interval {CLICK_HOURS} hours"))
    pairs = side("view").join(side("click"), (F.col("view_user") == F.col("click_user")) & soon)
    columns = [F.col("view_user").alias("user_id"), "view_id", "view_ts", "click_id", "click_ts"]
    _run(pairs, lambda batch: batch.select(*columns).distinct(), output_dir, checkpoint_dir)


def read_view_clicks(spark: SparkSession, output_dir: str) -> DataFrame:
    """All pairs found so far; repeated deliveries in different batches count once."""
    pairs = spark.read.parquet(output_dir).drop("batch_id").distinct()
    return pairs.withColumns({name: moment(F.unix_micros(name)) for name in ("view_ts", "click_ts")})


def _job(spark: SparkSession, data_dir: str, name: str, run, read) -> DataFrame:
    state = stream_state_dir(spark, name, data_dir, "events")
    run(spark, os.path.join(data_dir, "events.parquet"), os.path.join(state, "rows"), os.path.join(state, "checkpoint"))
    return read(spark, os.path.join(state, "rows"))


def hourly_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and type, kept up to date as ``events`` arrives."""
    return _job(spark, data_dir, "hourly_events", run_hourly_counts, read_hourly_counts)


def view_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with the same user's clicks of the next 24 hours, kept up to date as ``events`` arrives."""
    return _job(spark, data_dir, "view_clicks", run_view_clicks, read_view_clicks)
