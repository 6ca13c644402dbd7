"""Whitening of embeddings with exact integer statistics (bit-sliced scatter).

Entries become integers. For each batch of vectors, the bits of equal weight of
one dimension are packed across the rows into words, one row of words per bit
plane. The cross-product of two dimensions is the sum of the set bits that their
planes share, each weighted by the planes' place values. These sums are exact,
whatever the order of rows and tasks, so centring needs no second look at the
data and loses no digits. The eigenvectors of the small covariance matrix then
whiten all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import read_table

#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Vectors with an entry of this size or more are left out like those with infinite ones: 64 bits don't hold their integers.
TOO_LARGE = 2.0**50
#: Directions with less than this share of the greatest variance count as having none.
_NO_VARIANCE = 1e-12


def integer_rows(column: pa.Array) -> np.ndarray:
    """Integers of an Arrow list column whose lists are equally long."""
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return np.floor(STEPS * values).astype(np.int64) + OFFSET


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Bits of non-negative integers (rows, dimensions) as words: (dimensions, places, words)."""
    places = np.arange(max(1, int(shifted.max()).bit_length()))
    bits = (shifted.T[:, None, :] >> places[:, None] & 1).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, 0), (0, -len(shifted) % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=2)).view(np.uint64)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of dimensions, as Python integers."""
    low = rows.min(axis=0)
    planes = bit_planes(rows - low)
    dimensions, places, words = planes.shape
    flat = planes.reshape(-1, words)
    shared = np.zeros((len(flat), len(flat)), np.int64)
    for k in range(len(flat)):
        shared[k, k:] = np.bitwise_count(flat[k] & flat[k:]).sum(axis=1, dtype=np.int64)
    shared = np.triu(shared) + np.triu(shared, 1).T
    shared = shared.reshape(dimensions, places, dimensions, places)
    exact = np.int64 if 2 * places + len(rows).bit_length() < 63 else object
    weights = np.array([1 << k for k in range(places)], exact)
    products = ((shared.astype(exact) * weights).sum(axis=3) * weights[:, None]).sum(axis=1).astype(object)
    # Back from the shifted integers to the rows' own.
    sums = np.array([sum(map(int, column)) for column in (rows - low).T], object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of each task's vectors by length; the last dimension is 1 in every row, so it yields sums and number."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column(0)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            rows = integer_rows(vectors.take(pa.array(np.flatnonzero(sizes == size))))
            rows = np.column_stack([rows, np.ones(len(rows), np.int64)])
            found[size] = found.get(size, 0) + cross_products(rows)
    for size, products in found.items():
        i, j = np.triu_indices(size + 1)
        values = pa.array([str(v) for v in products[i, j]]).cast(pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array([size] * len(i)), pa.array(i), pa.array(j), values], ["size", "i", "j", "product"])


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors of one length, and the directions that whiten them."""

    number: int
    sums: np.ndarray  # Python integers
    directions: np.ndarray  # one column per component, each divided by its deviation; 0 without variance
    explained: np.ndarray
    identity_error: float

    @classmethod
    def of(cls, products: np.ndarray, components: int) -> Whitening:
        number, sums = int(products[-1, -1]), products[:-1, -1]
        centred = number * products[:-1, :-1] - np.outer(sums, sums)  # still integers
        covariance = (centred / number**2).astype(np.float64)
        variances, vectors = np.linalg.eigh(covariance)
        variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
        varied = variances > _NO_VARIANCE * max(float(variances[0]), 1e-300)
        scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1)), 0)
        directions = vectors * scale
        error = np.abs(directions.T @ covariance @ directions - np.diag(varied.astype(float))).max()
        trace = np.trace(covariance)
        return cls(number, sums, directions, np.where(varied, variances, 0) / (trace or 1), float(error))

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sums of (number * x - sum)^2 over the dimensions; None beyond 64 bits."""
        rough = rows * float(self.number) - self.sums.astype(float)
        if (rough * rough).sum(axis=1).max() < 2.0**62 and np.abs(rows).max() * float(self.number) < 2.0**62:
            gaps = rows * self.number - self.sums.astype(np.int64)
            return (gaps * gaps).sum(axis=1).tolist()
        exact = [int((gap * gap).sum()) for gap in (self.number * row.astype(object) - self.sums for row in rows)]
        return [value if value < 2**63 else None for value in exact]

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        whole = np.array([int(s) // self.number for s in self.sums], np.int64)
        rest = np.array([int(s) % self.number / self.number for s in self.sums])
        return ((rows - whole) - rest) @ self.directions


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of the usable vectors in column ``embedding``; only sums of products reach the driver."""
    sums = vectors.select("embedding").mapInArrow(_scatter, "size long, i long, j long, product decimal(38,0)")
    by_size: dict[int, np.ndarray] = {}
    for row in sums.groupBy("size", "i", "j").agg(F.sum("product").alias("product")).toLocalIterator():
        products = by_size.setdefault(row["size"], np.zeros((row["size"] + 1, row["size"] + 1), object))
        products[row["i"], row["j"]] = products[row["j"], row["i"]] = int(row["product"])
    return {size: Whitening.of(products, components) for size, products in by_size.items()}


_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _apply(models: dict[int, Whitening]):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows, model = batch.filter(pa.array(sizes == size)), models[size]
                numbers = integer_rows(rows.column(1))
                values = model.whitened(numbers)
                count = values.shape[1]
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": rows.column(0).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                        "component": pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                        "n": np.full(values.size, model.number),
                        "deviation": pa.array([d for d in model.deviations(numbers) for _ in range(count)], pa.int64()),
                        "whitened": values.ravel(),
                        "explained": np.tile(model.explained, len(rows)),
                        "identity_error": np.full(values.size, model.identity_error),
                    }
                )

    return apply


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of every usable row with a ``vec_id`` and an ``embedding``, one row each.

    Rows whose vector is NULL, empty, or holds a NULL, non-finite or too large
    entry are left out. Vectors of different lengths are whitened apart, each
    length by its own covariance. Repeated rows count as often as they occur. A
    component without variance is 0 for every row and isn't part of
    ``identity_error``, the greatest gap between the whitened covariance and the
    identity. ``deviation`` is NULL if 64 bits don't hold it.
    """
    usable = f"size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {TOO_LARGE}D)"
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(_apply(fit_whitening(rows, components)), _WHITENED)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
