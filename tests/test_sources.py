"""Sources and sinks: round trips, raw line parsing and saved lookups."""

import time

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from vectorloom.session import input_version, job_dir
from vectorloom.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink, persisted_lookup, text_sink

# Made-up raw export lines covering the dirty cases.
RAW = [
    (1, '"TripType","VisitNumber","Weekday","Upc","ScanCount","DepartmentDescription","FinelineNumber"'),
    (2, '19,30,"Tuesday",61200007919,1,"SPICES, OILS, VINEGAR",2300'),
    (3, '19,30,"Tuesday",64000007919,2,"SEASONAL",5708\r'),
    (4, "19,30,\"Tuesday\",NA,1,\"NULL\",NA"),
    (5, "30,30000"),
    (6, ""),
    (7, "36, 31, Saturday, 66400047514, -1, CRAFTS AND FABRIC, 1880"),
    (8, '15,32,"Saturday",61700007919,1,"LAUNDRY",917,"EXTRA"'),
    (9, '8,33,"'),
    (10, "3, 34, Wednesday, 60400007919, 1, SNACKS, CHIPS & NUTS, 473"),
    (11, '5,35,"Friday",1.5,1,"TOYS",12'),
    (12, '5,35,"Friday",,1,"TOYS",'),
]


def test_csv_round_trip(spark, tmp_path):
    # Made-up rows with commas, quotes, spaces, empty strings and NULLs.
    rows = [("a,b", 'say "hi"', 1.0), ("BEVERAGES ", "", None), (None, "x", 2.5)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    back = csv_sink(df, str(tmp_path / "out"))
    norm = lambda rs: sorted(tuple("" if v is None else v for v in r) for r in rs)
    assert norm(back.collect()) == norm(df.collect())
    csv_sink(df.limit(1), str(tmp_path / "out"))
    assert back.sparkSession.read.option("header", True).csv(str(tmp_path / "out")).count() == 1
    scanned = csv_scan(spark, str(tmp_path / "out"))
    assert all(v is not None for r in scanned.collect() for v in r[:2])


def test_parquet_and_text_sinks(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", None)], "k int, s string, t string")
    back = parquet_sink(df, str(tmp_path / "p"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    lines = text_sink(df, str(tmp_path / "t"), ["k", "s", "t"])
    assert sorted(r["value"] for r in lines.collect()) == ["1, null, x", "1, null, x", "2, , null"]


def test_persisted_lookup_is_never_rebuilt(spark, tmp_path):
    path = str(tmp_path / "dict")
    first = persisted_lookup(spark, path, lambda: spark.createDataFrame([("a", 1)], "k string, v int"))
    again = persisted_lookup(spark, path, lambda: spark.createDataFrame([("b", 2)], "k string, v int"))
    assert [tuple(r) for r in first.collect()] == [("a", 1)]
    assert [tuple(r) for r in again.collect()] == [("a", 1)]


def test_partly_saved_lookup_is_built_anew(spark, tmp_path):
    path = tmp_path / "dict"
    build = lambda: spark.range(100).repartition(4)
    assert persisted_lookup(spark, str(path), build).count() == 100
    # As a failed run leaves it: no success marker and a part missing.
    (path / "_SUCCESS").rename(tmp_path / "marker")
    next(path.glob("part-*.parquet")).rename(tmp_path / "part")
    assert persisted_lookup(spark, str(path), build).count() == 100


def test_saved_outputs_follow_the_input(spark, tmp_path, monkeypatch):
    remote = job_dir(spark, "x", "s3a://bucket/tables/")
    local = job_dir(spark, "x", "tables")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "x", "s3a://bucket/tables") == remote
    assert job_dir(spark, "x", "tables") != local
    table = str(tmp_path / "t")
    spark.range(3).write.parquet(table)
    first = input_version(spark.read.parquet(table))
    assert input_version(spark.read.parquet(table)) == first
    spark.range(4).write.mode("overwrite").parquet(table)
    assert input_version(spark.read.parquet(table)) != first


def test_parquet_scan_keeps_vectors(spark, tmp_path):
    df = spark.createDataFrame([(1, Vectors.sparse(5, [1], [2.0])), (2, None)], T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", VectorUDT())]))
    parquet_sink(df, str(tmp_path / "v"))
    assert {r["k"]: r["v"] for r in parquet_scan(spark, str(tmp_path / "v")).collect()} == {1: Vectors.sparse(5, [1], [2.0]), 2: None}
