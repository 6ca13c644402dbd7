"""Relational operators: filters, joins, profiles, dictionaries and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.functions.vectors import compress, dense_from_entries
from vectorloom.session import materialize


# ---------------------------------------------------------------- filters


def filter_not_sentinel(df: DataFrame, col: str, sentinel: str = "NULL") -> DataFrame:
    """Drop rows equal to the sentinel text; SQL NULLs drop too."""
    return df.where(F.col(col) != F.lit(sentinel))


def filter_present_nonzero(df: DataFrame, col: str) -> DataFrame:
    """Keep non-NULL, non-zero values."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != 0))


def filter_mismatch(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where both columns are present and differ."""
    return df.where(F.col(a) != F.col(b))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def project_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``(source, target)`` columns in order, renaming; the rest drop."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def constant_column(df: DataFrame, name: str, value=-1, type_name: str = "int") -> DataFrame:
    return df.withColumn(name, F.lit(value).cast(type_name))


# ---------------------------------------------------------------- profiles


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Frequency table; NULL is its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, both deviations, min and max over non-NULL values."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("stddev_samp"),
        F.stddev_pop(c.cast("double")).alias("stddev_pop"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values (NULL included) and how many there are, on every row.

    The distinct table is persisted and counted once; the count is then a
    literal, so no row moves to a single partition.
    """
    distinct = df.select(col).distinct().persist()
    n = distinct.count()
    return distinct.withColumn("n_distinct", F.lit(n).cast("long"))


def top_frequencies(df: DataFrame, col: str, k: int = 20, ascending: bool = False, out: str = "count") -> DataFrame:
    """The k commonest (or rarest) values; ties by value ascending, NULL first."""
    counts = value_counts(df, col, out)
    order = F.col(out).asc() if ascending else F.col(out).desc()
    return counts.orderBy(order, F.col(col).asc_nulls_first()).limit(k)


def limit_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """First n rows in a fixed order (ascending, NULLs first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def union_common_columns(a: DataFrame, b: DataFrame) -> DataFrame:
    """UNION ALL over the columns both tables have, in ``a``'s order."""
    common = [c for c in a.columns if c in set(b.columns)]
    return a.select(*common).unionByName(b.select(*common))


# ---------------------------------------------------------------- dictionaries


def ordinal_dictionary(df: DataFrame, col: str, out: str = "ordinal") -> DataFrame:
    """Distinct non-NULL values numbered 1, 2, ... in ascending order.

    The distinct values are range-partitioned, numbered within each
    partition, and shifted by the sizes of the partitions before them; only
    those per-partition sizes (one number per partition) reach the driver,
    so no single task ever holds the whole dictionary.
    """
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct()
    ranged = distinct.repartitionByRange(F.col(col)).withColumn("__pid", F.spark_partition_id())
    # Written before the sizes are counted: a partition that is computed again after
    # a loss could have other bounds.
    local = materialize(
        ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(F.col(col)))), "ordinals"
    )
    sizes = sorted(
        (r["__pid"], r["__n"]) for r in local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect()
    )
    pairs, before = [], 0
    for pid, n in sizes:
        pairs += [F.lit(pid), F.lit(before)]
        before += n
    offset = F.element_at(F.create_map(*pairs), F.col("__pid")) if pairs else F.lit(0)
    return local.select(col, (F.col("__local") + offset).cast("int").alias(out))


# Largest lookup (rows) that is broadcast to every task. Lookups here have
# one row per key, so their row count bounds their size.
MAX_BROADCAST_ROWS = 1_000_000


def join_lookup(df: DataFrame, lookup: DataFrame, condition, how: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a one-row-per-key lookup, broadcasting it only when it is
    measured to be small.

    Fact tables can hold a key that carries a large share of their rows
    (one product code, one department). A broadcast lookup never moves the
    fact rows, so such a key costs nothing extra; a lookup over the bound
    is joined by shuffle, where adaptive execution splits skewed partitions.
    """
    lookup = lookup.persist()
    if lookup.count() <= max_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, condition, how)


def left_join_features(entities: DataFrame, features: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer equi-join: entities without features keep NULLs."""
    renamed = features if left_key == right_key else features.withColumnRenamed(right_key, left_key)
    return entities.join(renamed, left_key, "left")


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: str, value: str, out: str, default=-1.0) -> DataFrame:
    """Attach ``lookup[value]`` by ``key``; a miss or NULL key gets ``default``.

    The lookup has one row per key, so the join never multiplies rows; it
    is broadcast when small (see :func:`join_lookup`).
    """
    right = lookup.select(F.col(key).alias("__lk"), F.col(value).alias("__lv"))
    joined = join_lookup(df, right, F.col(key) == F.col("__lk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__lv"), F.lit(default))).drop("__lk", "__lv")


def dictionary_encode(df: DataFrame, dictionary: DataFrame, col: str, out: str = "ordinal") -> DataFrame:
    """Attach each row's dictionary ordinal; rows with unknown values drop."""
    right = dictionary.select(F.col(col).alias("__dk"), F.col(out))
    return join_lookup(df, right, F.col(col) == F.col("__dk"), "inner").drop("__dk")


def signed_pivot_vector(
    lines: DataFrame,
    dictionary: DataFrame,
    key: str,
    category: str,
    quantity: str,
    label: str,
    n_categories: int,
    layout: str = "separate",
) -> DataFrame:
    """Per key: quantity sums by category and sign, plus the greatest label.

    With D categories, category k (ordinal from 1) adds purchases to slot
    k-1 and returns (negative quantities) to slot D+k-1, so returns stay
    negative. ``layout='overlap'`` uses slot 2k-1 for returns instead, where
    returns of k collide with purchases of 2k. Lines of unknown categories
    add nothing; a key with no known line gets all zeros.
    """
    d = n_categories
    coded = join_lookup(
        lines,
        dictionary.select(F.col(category).alias("__cat"), F.col("ordinal").alias("__ord")),
        F.col(category) == F.col("__cat"),
        "left",
    )
    q = F.col(quantity)
    if layout == "overlap":
        slot = F.when(q >= 0, F.col("__ord") - 1).otherwise(2 * F.col("__ord") - 1)
        width = 2 * d
    else:
        slot = F.when(q >= 0, F.col("__ord") - 1).otherwise(d + F.col("__ord") - 1)
        width = 2 * d
    # Map-side combine per (key, slot) first, then one bounded list per key.
    per_slot = coded.groupBy(key, slot.alias("slot")).agg(
        F.sum(q.cast("double")).alias("value"),
        F.max(F.col(label)).alias("__label"),
    )
    per_key = per_slot.groupBy(key).agg(
        F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "value"))).alias("entries"),
        F.max("__label").cast("double").alias("label"),
    )
    dense = per_key.select(key, "label", dense_from_entries(F.col("entries"), width).alias("__dense"))
    return compress(dense, "__dense", "features", width).drop("__dense")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that two versions of a table hold a different number of times, with ``old_count`` and ``new_count``.

    NULL equals NULL. Rows need no key; both versions are counted in one pass.
    """
    columns = new.columns
    sides = [(old.select(columns), "old_count"), (new, "new_count")]
    marked = [df.select("*", *[F.lit(int(name == side)).alias(name) for _, name in sides]) for df, side in sides]
    counts = marked[0].unionByName(marked[1]).groupBy(*columns).agg(*[F.sum(name).alias(name) for _, name in sides])
    return counts.where("old_count <> new_count")
