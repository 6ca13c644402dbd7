"""Event jobs on small rows made up for the edges: ties, midnight, repeated deliveries and odd JSON."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vectorloom.operators.relational import row_changes
from vectorloom.operators.timeline import micros, moment
from vectorloom.plans import events

START = datetime(2024, 3, 9, 23, 50)


def log(spark, *rows):
    """Rows of (event_id, minutes after the start, user, type)."""
    placed = [(i, None if m is None else START + timedelta(minutes=m), user, kind, 1.0, None) for i, m, user, kind in rows]
    return spark.createDataFrame(placed, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")


def test_last_view(spark):
    rows = [(1, 0, 7, "view"), (9, 5, 7, "view"), (8, 5, 7, "view"), (2, 5, 7, "error"), (3, 30, 7, "purchase"), (3, 30, 7, "purchase")]
    rows += [(4, 9000, 7, "error"), (5, 1, 8, "error"), (6, 3, None, "error"), (7, None, 7, "error"), (10, 31, 7, "View")]
    found = {r.event_id: (r.view_id, r.view_ts) for r in events.last_view_before(log(spark, *rows)).collect()}
    five = START + timedelta(minutes=5)
    assert found == {2: (1, START), 3: (8, five), 4: (8, five), 5: (None, None)}


def test_close_pairs(spark):
    rows = [(1, 0, 7, None), (2, 10, 7, "a"), (2, 10, 7, "a"), (3, 10.001, 7, "b"), (4, 0, 7, "c"), (1, 1, 7, "again"), (5, 0, 8, "a")]
    found = [(r.first_id, r.second_id, r.first_type) for r in events.close_event_pairs(log(spark, *rows)).collect()]
    assert len(found) == 7
    assert set(found) == {(1, 2, None), (1, 2, "again"), (1, 3, "again"), (1, 4, None), (4, 1, "c"), (4, 2, "c"), (2, 3, "a")}


def test_visits(spark):
    rows = [(1, 0, 7, "view"), (2, 29, 7, "purchase"), (2, 29, 7, "purchase"), (3, 59, 7, "purchase"), (1, 70, 7, "view"), (4, 0, None, "view")]
    rows += [(10 + k, 1000 + 20 * k, 7, None) for k in range(200)]  # nearly three days without a pause
    found = sorted((r.visit_start, r.visit_end, r.events, r.purchases) for r in events.event_visits(log(spark, *rows)).collect())
    at = lambda minutes: START + timedelta(minutes=minutes)
    assert found == [(at(0), at(29), 2, 1), (at(59), at(70), 2, 1), (at(1000), at(1000 + 20 * 199), 200, 0)]


def test_times_ignore_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks there skip from 2 to 3 o'clock on this day.
        times = [datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
        table = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").withColumn("at", micros(F.col("ts")))
        rows = table.withColumn("back", moment(F.col("at"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.back for r in rows] == times
    assert [r.at for r in rows] == [(t - datetime(1970, 1, 1)) // timedelta(microseconds=1) for t in times]


GOOD = {None: None, '{"k": 5}': 5, "{}": None, '{"k":null,"x":[1]}': None, ' { "a" : {"k": "t"} } ': None, '{"k":-9223372036854775808}': -(2**63)}
BAD = ["", " ", "5", "[1]", "null", "{", '{"k":5', '{"k":5}}', '{"k":5} x', '{"k":5},{"k":5}', '{"k":"5"}', '{"k":5.5}', '{"k":true}', '{"k":[5]}']
BAD += ['{"k":{"k":5}}', '{"k":9223372036854775808}', '{"k":5}] [', '{"k":5}, true', "{'k':5}"]


def test_ingest(spark, tmp_path):
    day = datetime(2024, 1, 1)
    rows = [(i, day, 1, "A ", 0.5, text) for i, text in enumerate([*GOOD, *BAD])]
    rows += [rows[1], rows[1], (1, day, 2, "A ", 0.5, '{"k": 5}'), (1, day, 1, "A ", 0.5, '{"k":5 }')]
    table = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    found = events.ingest_events(table, str(tmp_path / "rows"), str(tmp_path / "rejected"))
    assert sorted((r.event_id, r.user_id, r.k) for r in found.collect() if r.event_id == 1) == [(1, 1, 5), (1, 2, 5)]
    assert {r.event_id: r.k for r in found.collect()} == dict(enumerate(GOOD.values()))
    assert sorted(r.props for r in spark.read.parquet(str(tmp_path / "rejected")).collect()) == sorted(BAD)


def test_row_changes(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "x int, y string")
    new = spark.createDataFrame([(1, "a"), (None, None), (3, None)], "x int, y string")
    assert sorted(row_changes(old, new).collect(), key=lambda r: r.x) == [(1, "a", 2, 1), (2, "b", 1, 0), (3, None, 0, 1)]
    assert row_changes(old, old).count() == 0
