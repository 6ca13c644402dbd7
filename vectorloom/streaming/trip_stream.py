"""The raw receipt export, parsed as lines arrive.

Each micro-batch is parsed with the batch parser; valid typed rows and
quarantined lines go to two tables under the batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vectorloom.sources.delimited import parse_trip_lines, quarantined_lines, valid_trip_rows
from vectorloom.streaming.common import FILES_PER_BATCH, batch_path, file_stream, run_available, stream_state_dir


def write_parsed_batch(rows_dir: str, quarantine_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trip_lines(batch).persist()
        valid_trip_rows(parsed).write.mode("overwrite").parquet(batch_path(rows_dir, batch_id))
        quarantined_lines(parsed).write.mode("overwrite").parquet(batch_path(quarantine_dir, batch_id))
        parsed.unpersist()

    return handle


def run_trip_ingest_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    lines = file_stream(spark, source, files_per_batch)
    handler = write_parsed_batch(os.path.join(output_dir, "rows"), os.path.join(output_dir, "quarantine"))
    run_available(lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir))


def read_ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "rows")).drop("batch_id")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "quarantine")).drop("batch_id")


def trip_csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw export into typed rows and a quarantine; returns the typed rows."""
    state = stream_state_dir(spark, "trip_csv_ingest", data_dir, "trip_csv_lines")
    out, checkpoint = os.path.join(state, "out"), os.path.join(state, "checkpoint")
    run_trip_ingest_stream(spark, os.path.join(data_dir, "trip_csv_lines.parquet"), out, checkpoint)
    return read_ingested_rows(spark, out)
