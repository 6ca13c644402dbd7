"""Streaming roll-up and ingest: batches and restarts do not change results."""

import os

import pytest
from pyspark.sql import functions as F

from vectorloom.plans.sessions import session_rollup
from vectorloom.streaming.event_stream import (
    hourly_event_counts_stream,
    read_hourly_counts,
    read_view_clicks,
    run_hourly_counts,
    run_view_clicks,
    view_click_stream,
)
from vectorloom.streaming.trip_stream import  trip_csv_ingest_stream

from .helpers import assert_same_rows, duck, sql_file


def _write_parts(df, folder, n, prefix):
    """Split ``df`` into n Parquet files named prefix-<i>.parquet in ``folder``."""
    parts = df.withColumn("__p", F.abs(F.hash(*df.columns)) % n)
    tmp = folder + "_staging"
    parts.write.mode("overwrite").partitionBy("__p").parquet(tmp)
    files = []
    for i in range(n):
        sub = os.path.join(tmp, f"__p={i}")
        if os.path.isdir(sub):
            for name in sorted(os.listdir(sub)):
                if name.endswith(".parquet"):
                    files.append(os.path.join(sub, name))
    return files


@pytest.mark.parametrize(
    "run,read,sql",
    [(run_hourly_counts, read_hourly_counts, "hourly_event_counts.sql"), (run_view_clicks, read_view_clicks, "view_clicks.sql")],
    ids=["hourly_counts", "view_clicks"],
)
def test_event_streams_with_restart(spark, data_root, tmp_path, run, read, sql):
    """Late and repeated events in several batches, with a stop between them."""
    odd = os.path.join(data_root, "odd")
    events = spark.read.parquet(os.path.join(odd, "events.parquet"))
    files = _write_parts(events.unionByName(events.limit(500)), str(tmp_path / "parts"), 4, "events")
    source = tmp_path / "source"
    source.mkdir()
    rows, checkpoint = str(tmp_path / "rows"), str(tmp_path / "checkpoint")
    for i, f in enumerate([*files, files[0]]):  # the first file is delivered again
        os.link(f, source / f"events-{i}.parquet")
        if i in (1, len(files)):
            run(spark, str(source), rows, checkpoint, files_per_batch=2)
    assert_same_rows(read(spark, rows), duck(odd).sql(sql_file(sql)).fetchall())


def test_event_streams_as_jobs(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for job, sql in ((hourly_event_counts_stream, "hourly_event_counts.sql"), (view_click_stream, "view_clicks.sql")):
        want = duck(odd).sql(sql_file(sql)).fetchall()
        assert_same_rows(job(spark, odd), want)
        assert_same_rows(job(spark, odd), want)  # a second run resumes and adds nothing
