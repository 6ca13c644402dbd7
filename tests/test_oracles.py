"""Jobs compared with the DuckDB statements stored beside them, at sf0.01."""

import pytest

from vectorloom.plans import events, exploration, sales

from .helpers import assert_same_rows, duck, sql_file


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_fineline_bucket_map_matches(spark, sf01, con, tmp_path):
    from vectorloom.plans import baskets

    got = baskets.fineline_bucket_map_job(spark, sf01, str(tmp_path / "map"))
    assert_same_rows(got, con.sql(sql_file("fineline_bucket_map.sql")).fetchall())


def test_users_per_device_within_five_percent(spark, sf01, con):
    """The distinct-user sketch against the exact count."""
    exact = dict(con.sql(sql_file("users_per_device.sql")).fetchall())
    approx = {r["device_type"]: r["users"] for r in exploration.users_per_device(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for device, n in exact.items():
        assert abs(approx[device] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_subtotals(spark, data_root, folder):
    import os

    tables = os.path.join(data_root, folder)
    want = {row[:6]: row[6:] for row in duck(tables).sql(sql_file("sales_subtotals.sql")).fetchall()}
    found = {tuple(row)[:6]: tuple(row)[6:] for row in sales.sales_subtotals(spark, tables).collect()}
    assert found.keys() == want.keys()
    for key, (lines, revenue) in found.items():
        assert lines == want[key][0] and revenue == pytest.approx(want[key][1])
