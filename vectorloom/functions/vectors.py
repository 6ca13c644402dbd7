"""Vector helpers: build ML vectors from slot entries and read them back."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def dense_from_entries(entries: Column, width: int) -> Column:
    """A ``width``-long array<double> from ``array<struct<slot, value>>``.

    Slots must be unique and lie in [0, width); missing slots are 0.0. The
    entries are sorted once and each one emits the zeros of the gap before
    it, paired with the previous slot by ``zip_with`` (no lookups, no array
    re-read inside the lambda), so the cost is linear in the width.
    """
    e = F.sort_array(F.filter(entries, lambda x: x["slot"].isNotNull()))
    previous = F.concat(F.array(F.lit(-1)), F.transform(e, lambda x: x["slot"]))
    pieces = F.zip_with(
        e,
        previous,
        lambda x, p: F.when(x.isNull(), F.array().cast("array<double>")).otherwise(
            F.concat(F.array_repeat(F.lit(0.0), x["slot"] - p - 1), F.array(x["value"].cast("double")))
        ),
    )
    last = F.element_at(previous, -1)
    return F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), F.lit(width - 1) - last))


def with_size(df: DataFrame, col: str, width: int) -> DataFrame:
    """Note the width of a vector column, so that later stages need not run the job for a first row to see it."""
    return VectorSizeHint(inputCol=col, size=width, handleInvalid="optimistic").transform(df)


def compress(df: DataFrame, dense_array_col: str, out: str, width: int) -> DataFrame:
    """Turn an array<double> column of ``width`` numbers into an ML vector, sparse when that is smaller."""
    tmp = f"__{out}_dense"
    staged = with_size(df.withColumn(tmp, array_to_vector(F.col(dense_array_col))), tmp, width)
    assembled = VectorAssembler(inputCols=[tmp], outputCol=out).transform(staged)
    return assembled.drop(tmp)


def sparse_parts(entries: Column, width: int) -> Column:
    """The stored form of a sparse vector from ``array<struct<slot, value>>`` with unique slots.

    A table written with such a column is read back with :func:`vector_schema`.
    The cost follows the entries, not the width.
    """
    e = F.sort_array(entries)
    return F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(width).alias("size"),
        F.transform(e, lambda x: x["slot"]).alias("indices"),
        F.transform(e, lambda x: x["value"]).alias("values"),
    )


def vector_schema(df: DataFrame, *cols: str) -> StructType:
    """The schema of ``df`` with ``cols``, made by :func:`sparse_parts`, as vectors."""
    return StructType([StructField(f.name, VectorUDT() if f.name in cols else f.dataType) for f in df.schema])


def vector_entries(vec: Column) -> Column:
    """Non-zero ``(slot, value)`` structs of an ML vector, dense or sparse."""
    u = F.unwrap_udt(vec)
    sparse = F.arrays_zip(u["indices"].alias("slot"), u["values"].alias("value"))
    dense = F.transform(u["values"], lambda v, i: F.struct(i.alias("slot"), v.alias("value")))
    both = F.when(u["type"] == 0, sparse).otherwise(dense)
    return F.filter(both, lambda e: e["value"] != 0.0)


def vectors_from_blocks(
    keys: DataFrame,
    key_cols: list[str],
    blocks: list[tuple[DataFrame, int]],
    out: str,
    carry: list[str] | None = None,
) -> DataFrame:
    """One vector per key, concatenating slot blocks in order.

    ``keys`` has one row per key (plus ``carry`` columns to keep); each block
    is ``(key_cols..., slot, value)`` with slots unique per key in [0, width).
    A key missing from a block gets zeros there. All blocks and the keys meet
    in a single aggregation keyed by ``key_cols``, whose list per key is
    bounded by the total width.
    """
    carry = list(carry or [])
    parts = []
    offset = 0
    for block, width in blocks:
        part = block.select(
            *key_cols,
            (F.col("slot") + F.lit(offset)).cast("int").alias("slot"),
            F.col("value").cast("double").alias("value"),
        )
        parts.append(part.select(*key_cols, "slot", "value", *[F.lit(None).alias(c) for c in carry]))
        offset += width
    key_rows = keys.select(
        *key_cols,
        F.lit(None).cast("int").alias("slot"),
        F.lit(None).cast("double").alias("value"),
        *[F.col(c) for c in carry],
    )
    union = key_rows
    for part in parts:
        aligned = [F.col(c).cast(key_rows.schema[c].dataType) if c in carry else F.col(c) for c in key_rows.columns]
        union = union.unionByName(part.select(*aligned))
    per_key = union.groupBy(*key_cols).agg(
        F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "value"))).alias("__entries"),
        *[F.max(c).alias(c) for c in carry],
    )
    dense = per_key.select(*key_cols, *carry, dense_from_entries(F.col("__entries"), offset).alias("__dense"))
    return compress(dense, "__dense", out, offset).drop("__dense")
