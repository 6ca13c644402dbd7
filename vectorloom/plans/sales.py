"""Sales totals over order lines, with subtotals for every combination of their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import read_table

SALES_KEYS = ("nation", "year", "brand")


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue by customer nation, order year and part brand: all eight groupings.

    A line whose order, customer, nation or part is unknown still counts, under a
    NULL value. Lines are added up by all three keys first, so the groupings are
    made from few rows.
    """
    table = lambda name, *columns: read_table(spark, data_dir, name).select(*columns)
    nations = table("nation", "n_nationkey", "n_name").groupBy("n_nationkey").agg(F.min("n_name").alias("nation"))
    customers = table("customer", "c_custkey", "c_nationkey").join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    orders = table("orders", "o_orderkey", "o_custkey", "o_orderdate").join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
    orders = orders.select("o_orderkey", "nation", F.year("o_orderdate").alias("year"))
    parts = table("part", "p_partkey", F.col("p_brand").alias("brand"))
    lines = table("lineitem", "l_orderkey", "l_partkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("paid"))
    lines = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")

    totals = lines.groupBy(*SALES_KEYS).agg(F.count("*").alias("lines"), F.sum("paid").alias("revenue"))
    flags = {"nation": "all_nations", "year": "all_years", "brand": "all_brands"}
    groupings = totals.cube(*SALES_KEYS).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in flags.items()],
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
    )
    return groupings.select(*SALES_KEYS, *flags.values(), "lines", "revenue")
