"""Near-duplicate embeddings by Euclidean (p-stable) hashing.

Vectors are scaled to unit length. In each of several tables, a few random
projections are cut into intervals, and vectors with the same intervals share a
bucket. Inside the buckets exact cosines decide. A pair that meets in several
tables is counted in the first one, so no pair has to be written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm.components import connected_components
from vectorloom.session import materialize, read_table

LEAST_COSINE = 0.9
#: Chance that two vectors at exactly the least cosine meet in a table; nearer ones meet more often.
RECALL = 0.97
#: Length of the intervals on a projection.
WIDTH = 2.0
#: Unrelated vectors that share a bucket, on average. Larger buckets take more
#: comparisons but fewer tables, and every vector is sent once per table.
BUCKET_VECTORS = 2048
#: Vectors of one bucket that a task compares at most; larger buckets are compared part by part.
PART_VECTORS = 2048
#: Small buckets are handled together, about so many vectors at a time.
TASK_VECTORS = 20_000


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that a Gaussian projection puts two vectors of this distance into one interval."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class HashPlan:
    """Numbers of tables and of projections in each."""

    tables: int
    projections: int

    @classmethod
    def of(cls, vectors: int, least_cosine: float = LEAST_COSINE) -> HashPlan:
        """More vectors take more projections, to keep buckets small, and so more tables, to keep the recall."""
        far, near = meeting_chance(math.sqrt(2)), meeting_chance(math.sqrt(2 - 2 * least_cosine))
        projections = max(1, math.ceil(math.log(max(1, vectors / BUCKET_VECTORS)) / -math.log(far)))
        return cls(math.ceil(math.log(1 - RECALL) / math.log(1 - near**projections)), projections)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each unit vector (rows) in each table (columns)."""
        draw = np.random.default_rng(vectors.shape[1])
        directions = draw.standard_normal((vectors.shape[1], self.tables * self.projections))
        cells = np.floor((vectors @ directions) / WIDTH + draw.random(directions.shape[1])).astype(np.int64)
        cells = cells.reshape(len(vectors), self.tables, self.projections)
        factors = draw.integers(1, 2**62, self.projections) * 2 + 1
        return ((cells * factors).sum(axis=2) >> 24).astype(np.int32)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of an Arrow list column whose lists are equally long."""
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares in range
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _codes(plan: HashPlan, vector: Column) -> Column:
    @F.arrow_udf("array<int>")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().to_numpy()
            found = np.zeros((len(batch), plan.tables), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                found[rows] = plan.codes(_matrix(batch.take(pa.array(rows))))
            yield pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), plan.tables).cast(pa.list_(pa.int32()))

    return codes(vector)


def bucket_links(
    vectors: np.ndarray, copies: np.ndarray, codes: np.ndarray, table: int, sides: np.ndarray | None, least_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector in a bucket, copies counted, and the first vector of the group that they join.

    Only pairs that share no bucket of an earlier table count. With two
    ``sides``, only pairs across them do.
    """
    links, group = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    first, second = [], []
    for at in range(0, len(vectors), 512):
        i, j = np.nonzero(vectors[at : at + 512] @ vectors.T >= least_cosine)
        i += at
        new = i < j
        if sides is not None:
            new &= sides[i] != sides[j]
        i, j = i[new], j[new]
        for earlier in range(table):
            new = codes[i, earlier] != codes[j, earlier]
            i, j = i[new], j[new]
        links += np.bincount(i, copies[j], len(vectors)).astype(np.int64) + np.bincount(j, copies[i], len(vectors)).astype(np.int64)
        first.append(i)
        second.append(j)
    i, j = np.concatenate(first), np.concatenate(second)
    while len(i):
        np.minimum.at(group, i, group[j])
        np.minimum.at(group, j, group[i])
        group = group[group]
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]
    return links, group


def _compare(plan: HashPlan, least_cosine: float):
    def compare(found: pa.Table) -> pa.Table:
        found = found.combine_chunks().sort_by([("table", "ascending"), ("bucket", "ascending"), ("size", "ascending")])
        keys = np.column_stack([found.column(name).to_numpy() for name in ("table", "bucket", "size")])
        node, copies, part = (found.column(name).to_numpy() for name in ("node", "copies", "part"))
        across = part != found.column("other").to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(keys, axis=0) != 0).any(axis=1))))
        nodes, counts, groups = [], [], []
        for lo, hi in zip(starts, [*starts[1:], len(keys)]):
            rows = found.slice(lo, hi - lo)
            vectors = _matrix(rows.column("vector").combine_chunks())
            codes = plan.codes(vectors)  # cheaper than sending them along
            sides = part[lo:hi] if across[lo] else None
            links, group = bucket_links(vectors, copies[lo:hi], codes, int(keys[lo, 0]), sides, least_cosine)
            linked = links > 0
            nodes.append(node[lo:hi][linked])
            counts.append(links[linked])
            groups.append(node[lo:hi][group[linked]])
        return pa.table({"node": np.concatenate(nodes), "links": np.concatenate(counts), "hub": np.concatenate(groups)})

    return compare


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row with a ``vec_id`` and an ``embedding``.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component
    have no links; neither have vectors of different lengths with each other.
    Equal vectors are compared once and counted as often as they occur.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    usable = F.expr(f"coalesce({finite} and exists(embedding, x -> x <> 0), false)")
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct_vectors")
    plan = HashPlan.of(distinct.count(), least_cosine)
    coded = materialize(distinct.withColumn("codes", _codes(plan, F.col("vector"))), "vector_codes")

    key = ["table", "bucket", "size"]
    placed = coded.select("node", "vector", "copies", F.size("vector").alias("size"), F.posexplode("codes").alias("table", "bucket"))
    crowds = placed.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    total = distinct.count() * plan.tables
    parts = F.ceil(F.col("members") / PART_VECTORS)
    met = placed.join(crowds, key).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    met = met.select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    lump = F.pmod(F.xxhash64(*key), F.lit(max(1, total // TASK_VECTORS)))
    block = F.when(F.col("parts") == 1, F.array(lump)).otherwise(
        F.array(*[F.col(k).cast("long") for k in key], F.least("part", "other"), F.greatest("part", "other"))
    )
    compared = met.withColumn("block", block).groupBy("block").applyInArrow(_compare(plan, least_cosine), "node long, links long, hub long")
    compared = materialize(compared, "vector_links")

    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    known = distinct.join(counts, "node", "left").join(groups, "node", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("found"))
    result = rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("found", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
