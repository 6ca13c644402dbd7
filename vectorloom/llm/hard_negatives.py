"""Hard negatives: vectors of another label that score a little lower than an anchor's positives.

The candidates are written as Parquet blocks in the order of a Hilbert curve, so
a block holds vectors that lie near each other. Its zone map is the range of
every dimension. Interval arithmetic on the ranges bounds the scores that an
anchor can reach in a block, and an anchor reads only the blocks that may hold
something for its windows of scores. It reads its most promising block first;
what it finds there raises the lower end of the windows, and so rules out more
blocks. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.session import materialize

#: A component x becomes floor(STEPS * x), at most LARGEST either way, so that scores fit 64 bits.
STEPS, LARGEST = 256, 1 << 25
POSITIVES, NEGATIVES = 5, 3
#: A negative's score as a percentage of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Candidates in a block, about; blocks grow where their zone maps would exceed ``ZONE_VALUES`` numbers.
BLOCK_ROWS = 4096
ZONE_VALUES = 8_000_000
#: Anchors that a task compares with one block at most.
PART_ANCHORS = 4096
#: The curve runs through the dimensions of greatest variance, each cut into 2**CURVE_BITS cells.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Scores that are held at a time.
_TILE = 2_000_000
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

_REQUEST = "anchor_id long, label long, entries array<int>, lows array<long>, highs array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below 2**bits (Skilling's transform)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k in range(len(axes)):
            high = (axes[k] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axes[k]) & below)
            axes[0] = axes[0] ^ np.where(high, below, swapped)
            axes[k] = axes[k] ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> bit & 1)
    return keys


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten()).reshape(len(values), -1)


@dataclass(frozen=True)
class Zones:
    """Least and greatest value of every dimension (columns) in each block (rows)."""

    blocks: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with a vector of each block."""
        plus, minus = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
        low, high = self.low.T.astype(float), self.high.T.astype(float)
        rounding = 1e-12 * (np.abs(anchors).astype(float) @ np.maximum(np.abs(low), np.abs(high)))
        return plus @ low + minus @ high - rounding, plus @ high + minus @ low + rounding


def _needed_blocks(zones: Zones, first: bool):
    """One row per request and block to read: the most promising one only, or all others."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _TILE // len(zones.blocks))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                least, most = zones.bounds(_matrix(rows.column("entries")))
                lows, highs = _matrix(rows.column("lows")), _matrix(rows.column("highs"))
                needed = np.zeros(least.shape, bool)
                for low, high in zip(lows.T, highs.T):
                    needed |= (most >= low[:, None]) & (least <= high[:, None]) & (low <= high)[:, None]
                if first:
                    best = np.where(needed, most, -np.inf).argmax(axis=1)
                    needed &= np.arange(len(zones.blocks)) == best[:, None]
                else:
                    needed &= zones.blocks != rows.column("block").to_numpy()[:, None]
                row, block = np.nonzero(needed)
                found = rows.select(["anchor_id", "label", "entries", "lows", "highs"]).take(pa.array(row))
                yield found.append_column("block", pa.array(zones.blocks[block]))

    return route


def best_in_windows(scores: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the greatest, second greatest, ... scores from low to high of each row; the first of equal ones leads."""
    inside = np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, _LOWEST)
    rows = np.arange(len(scores))
    for _ in range(wanted):
        column = inside[rows].argmax(axis=1)
        found = inside[rows, column] > _LOWEST
        rows, column = rows[found], column[found]
        if not len(rows):
            return
        yield rows, column
        inside[rows, column] = _LOWEST


def _compare(wanted: int, same_label: bool):
    """The best candidates of a block for each request and window."""

    def compare(requests: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if len(requests) and len(block):
            block = block.sort_by("vec_id")
            ids, labels, vectors = block.column("vec_id").to_numpy(), block.column("label").to_numpy(), _matrix(block.column("entries"))
            anchors = _matrix(requests.column("entries"))
            greatest = float(np.abs(anchors).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
            kind = np.float64 if greatest < 2**53 else np.int64  # both exact
            vectors = vectors.astype(kind).T
            lows, highs = _matrix(requests.column("lows")), _matrix(requests.column("highs"))
            names, own = requests.column("anchor_id").to_numpy(), requests.column("label").to_numpy()
            step = max(1, _TILE // len(ids))
            for at in range(0, len(names), step):
                part = slice(at, at + step)
                scores = (anchors[part].astype(kind) @ vectors).astype(np.int64)
                fits = (own[part, None] == labels) == same_label
                scores[~fits | (names[part, None] == ids)] = _LOWEST
                for window in range(lows.shape[1]):
                    for row, column in best_in_windows(scores, np.maximum(lows[part, window], _LOWEST + 1), highs[part, window], wanted):
                        parts.append((names[part][row], np.full(len(row), window), ids[column], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns)))

    return compare


@dataclass(frozen=True)
class CandidateBlocks:
    """Candidates (``vec_id``, ``label``, ``entries``, ``block``) as written, and their zone maps."""

    rows: DataFrame
    zones: Zones

    @classmethod
    def write(cls, rows: DataFrame) -> CandidateBlocks:
        """Orders ``vec_id``, ``label`` and equally long ``entries`` by the Hilbert curve and writes them in blocks."""
        values = rows.select(F.posexplode("entries").alias("at", "value")).groupBy("at")
        spread = values.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"), F.count("*").alias("n"))
        spread = sorted(spread.collect(), key=lambda r: (-r["deviation"], r["at"]))  # one row per dimension
        curve = [(r["at"], r["mean"], r["deviation"] or 1.0) for r in spread[:CURVE_DIMENSIONS]]

        @F.arrow_udf("long")
        def key(entries: pa.Array) -> pa.Array:
            at, mean, deviation = map(np.array, zip(*curve))
            cells = ((_matrix(entries)[:, at.astype(int)] - mean) / deviation / 6 + 0.5) * (1 << CURVE_BITS)
            return pa.array(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS))

        most = max(1, ZONE_VALUES // (2 * max(1, len(spread))))
        blocks = min(most, -(-(spread[0]["n"] if spread else 1) // BLOCK_ROWS))
        keyed = rows.withColumn("place", key("entries") if curve else F.lit(0))
        ordered = keyed.repartitionByRange(blocks, "place", "vec_id").withColumn("block", F.spark_partition_id().cast("long"))
        ordered = materialize(ordered.drop("place"), "candidate_blocks")
        ranges = ordered.select("block", F.posexplode("entries").alias("at", "value")).groupBy("block", "at")
        ranges = ranges.agg(F.min("value").alias("low"), F.max("value").alias("high"))
        # At most ZONE_VALUES numbers.
        found = ranges.toPandas().sort_values(["block", "at"])
        shape = (-1, max(1, len(spread)))
        return cls(ordered, Zones(found["block"].unique(), found["low"].to_numpy().reshape(shape), found["high"].to_numpy().reshape(shape)))

    def _compared(self, requests: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        parts = requests.groupBy(F.col("block").alias("read")).agg(F.ceil(F.count("*") / PART_ANCHORS).alias("parts"))
        parts = F.broadcast(parts)  # one row per block
        asking = requests.join(parts, F.col("block") == F.col("read")).withColumn("part", F.pmod(F.xxhash64("anchor_id"), "parts"))
        asking = asking.select("block", "part", "anchor_id", "label", "entries", "lows", "highs")
        read = self.rows.join(parts, F.col("block") == F.col("read"))
        read = read.select("read", F.explode(F.expr("sequence(0, parts - 1)")).alias("read_part"), "vec_id", "label", "entries")
        both = asking.groupBy("block", "part").cogroup(read.groupBy("read", "read_part"))
        return both.applyInArrow(_compare(wanted, same_label), "anchor_id long, window long, vec_id long, score long")

    def best(self, requests: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        """``anchor_id``, ``window``, ``rank``, ``vec_id`` and ``score`` of the ``wanted`` best candidates in each request's windows.

        ``requests``: ``anchor_id``, ``label``, ``entries``, and the ends ``lows`` and ``highs`` of its windows.
        """
        if not len(self.zones.blocks):
            return requests.sparkSession.createDataFrame([], "anchor_id long, window long, vec_id long, score long, rank int")
        routed = f"{_REQUEST}, block long"
        first = materialize(requests.mapInArrow(_needed_blocks(self.zones, first=True), routed), "first_blocks")
        found = materialize(self._compared(first, wanted, same_label), "first_candidates")
        full = found.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == wanted)
        full = full.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
        raised = F.transform("lows", lambda low, at: F.greatest(low, F.try_element_at("least", at.cast("long"))))
        rest = first.join(full, "anchor_id", "left").withColumn("lows", F.when(F.col("least").isNull(), F.col("lows")).otherwise(raised))
        rest = materialize(rest.drop("least").mapInArrow(_needed_blocks(self.zones, first=False), routed), "other_blocks")
        found = found.unionByName(self._compared(rest, wanted, same_label))
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and integer ``entries`` of the rows that take part, equally long."""
    usable = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    entry = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(STEPS * x.cast("double")))).cast("int")
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.transform("embedding", entry).alias("entries")
    )
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "entries")).alias("row")).select("vec_id", "row.*")
    rows = materialize(rows, "integer_vectors")
    width = rows.agg(F.max(F.size("entries"))).first()[0] or 0
    return rows.withColumn("entries", F.concat("entries", F.array_repeat(F.lit(0), F.lit(width) - F.size("entries"))))


def hard_negatives(vectors: DataFrame, anchor_step: int = 50) -> DataFrame:
    """For each anchor and positive, the best rows of another label within the percentages of the positive's score.

    ``vectors``: ``vec_id``, an integer ``label`` and ``embedding``. Anchors are
    the rows whose id ``anchor_step`` divides; an anchor's positives are its best
    other rows of the same label. Equal scores go by the smaller id. Rows
    without id or label, or whose vector is NULL or holds a NULL or non-finite
    component, take no part. Rows that repeat an id count as one, that of the
    least label and vector. Shorter vectors are filled up with zeros. An anchor
    without positives, or a positive without negatives, gives no row.
    """
    rows = integer_vectors(vectors)
    candidates = CandidateBlocks.write(rows)
    anchors = rows.where(F.col("vec_id") % anchor_step == 0).withColumnRenamed("vec_id", "anchor_id")
    everything = anchors.withColumns({"lows": F.array(F.lit(_LOWEST + 1)), "highs": F.array(F.lit(_HIGHEST))})
    positives = materialize(candidates.best(everything, POSITIVES, same_label=True), "positives")

    listed = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    # Short lists end with empty windows.
    score = lambda k: F.get(F.col("p.score"), F.lit(k))
    lows = F.array(*[F.coalesce(F.ceil(score(k) * LEAST_PERCENT / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(1)) for k in range(POSITIVES)])
    highs = F.array(*[F.coalesce(F.floor(score(k) * MOST_PERCENT / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(0)) for k in range(POSITIVES)])
    windows = anchors.join(listed, "anchor_id").select("anchor_id", "label", "entries", lows.alias("lows"), highs.alias("highs"))
    negatives = candidates.best(windows, NEGATIVES, same_label=False)

    named = positives.select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return named.join(negatives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
