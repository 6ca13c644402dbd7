"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "vectorloom", "plans", "sql")
TABLES = ("web_sessions", "user_profiles", "trip_lines", "trip_lines_unlabelled", "trip_csv_lines", "trip_scores") + (
    "events", "lineitem", "orders", "customer", "nation", "part"
)


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf_dir, t + '.parquet')}'")
    return con


def sql_file(name: str) -> str:
    with open(os.path.join(SQL_DIR, name)) as fh:
        return fh.read()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, "inf" if v > 0 else "-inf")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (4, str(v))


def normalised(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows):
    got = normalised([tuple(r) for r in spark_df.collect()])
    want = normalised(duck_rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w
