"""Near-duplicate documents: all pairs whose word shingles have a Jaccard similarity of 0.8 or more.

No link between different texts is lost, and no group is expanded into all of
its pairs:

1. Documents with equal shingle sets count as one, named by their least id.
2. A set with a partner shares most of its shingles with it. Sets with too many
   shingles that occur nowhere else, among a fixed part of all hashes, leave.
3. The rest are brought together where they share one of their rarest shingles;
   two linked sets always do.
4. Signature trees compare the sets that came together, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm.components import connected_components
from vectorloom.llm.shingles import text_shingles
from vectorloom.llm.signature_tree import link_sets
from vectorloom.session import materialize, read_table

SIMILARITY_PERCENT = 80
#: Share of the hash range whose shingles are counted first. Any value above 0.2 can rule sets out.
COUNTED_SHARE = 0.3
#: Sets that one signature tree holds at most.
BLOCK_SETS = 512
#: Tables with a few numbers per set are sent to all tasks up to this many rows (24 bytes each).
BROADCAST_ROWS = 1_000_000

_COUNTED_BELOW = int(-(2**63) + COUNTED_SHARE * 2**64)


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*parts, np.empty(0, np.int64)])))


def _set_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and counted shingles of each document's set; a task lists the shingles of equal sets once."""
    seen: set[tuple[int, int]] = set()
    nothing = np.empty(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            sizes, digests, counted = [], [], []
            for tokens in text_shingles(part.column(1)):
                # Shingle hashes are uniform: the sum of their odd multiples tells sets apart.
                mixed = tokens.view(np.uint64)
                digest = int(((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)).sum(dtype=np.uint64).view(np.int64))
                new = (digest, len(tokens)) not in seen
                seen.add((digest, len(tokens)))
                sizes.append(len(tokens))
                digests.append(digest)
                counted.append(tokens[: np.searchsorted(tokens, _COUNTED_BELOW)] if new else nothing)
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), _list_array(counted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "counted"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            yield pa.RecordBatch.from_arrays([part.column(0), _list_array(list(text_shingles(part.column(1))))], ["node", "tokens"])


def _small(table: DataFrame) -> DataFrame:
    """The written table, to be sent to all tasks if it is small enough; else it is joined by shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _spare(size: str, percent: int) -> str:
    """Most shingles that a set of this size may lack in a linked set."""
    return f"({100 - percent} * {size} div 100)"


def _possible_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` of the distinct sets that may have a partner."""
    single = (
        sets.select("set_id", F.explode("counted").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
        .where("set_id = other")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_single"))
    )
    distinct = sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node"))
    kept = distinct.join(single, "set_id", "left").where(f"coalesce(n_single, 0) <= {_spare('n_shingles', percent)}")
    return kept.where("node is not null").select("node")


def _shared_rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """``token`` and ``node``: the shared ones among each set's rarest shingles.

    In the order of (documents with it, hash), the first shingle that two linked
    sets share is among the first ``spare + 1`` of both.
    """
    tokens = sets.select("node", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    ranked = tokens.join(shared, "token").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("times", "token"))).alias("shared"))
    # Shingles of this set alone come first.
    places = F.expr(f"cast(greatest(0, {_spare('size', percent)} + 1 - (size - size(shared))) as int)")
    return ranked.select("node", F.explode(F.slice("shared", F.lit(1), places)).alias("s")).select("node", F.col("s.token").alias("token"))


def _block_links(percent: int):
    """Compares the sets of one block; returns links between groups that belong together."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending")])
        cluster, known = (table.column(name).to_numpy() for name in ("cluster", "known"))
        tokens = [row.values.to_numpy() for row in table.column("tokens")]
        bounds = np.append(np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1)), len(cluster))
        a, b = [], []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            names, groups = np.unique(known[lo:hi], return_inverse=True)
            joined = names[link_sets(tokens[lo:hi], groups, percent)]
            changed = joined != known[lo:hi]
            a.append(joined[changed])
            b.append(known[lo:hi][changed])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return compare


def _compare(blocks: DataFrame, percent: int) -> DataFrame:
    return blocks.groupBy("block").applyInArrow(_block_links(percent), "a long, b long").distinct()


def _regrouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with ``known`` moved up to the component that the links give."""
    moved = connected_components(links).select(F.col("node").alias("known"), "component")
    return sets.join(moved, "known", "left").withColumn("known", F.coalesce("component", "known")).drop("component")


def _compare_across(one: DataFrame, two: DataFrame, percent: int) -> DataFrame:
    """Compares the sets of ``one`` with those of ``two`` in the same cluster, part by part."""
    parts = lambda sets: sets.groupBy("cluster").agg(F.collect_set("part").alias("others"))
    block = lambda x, y: F.struct("cluster", F.col(x).alias("x"), F.col(y).alias("y")).alias("block")
    first = one.join(parts(two), "cluster").select("*", F.explode("others").alias("other")).select("cluster", "known", "tokens", block("part", "other"))
    second = two.join(parts(one), "cluster").select("*", F.explode("others").alias("other")).select("cluster", "known", "tokens", block("other", "part"))
    return _compare(first.unionByName(second), percent)


def _with_lonely(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with ``lonely``: whether so many shingles occur in no other set of the cluster that two such sets can't link.

    With a share of more than t in each, the similarity is under (1 - t) / (1 + t).
    """
    tokens = sets.select("cluster", "known", F.explode("tokens").alias("token"))
    single = tokens.groupBy("cluster", "token").agg(F.min("known").alias("known"), F.max("known").alias("other")).where("known = other")
    single = single.groupBy("known").agg(F.count("*").alias("n_single"))
    lonely = F.coalesce(F.col("n_single"), F.lit(0)) * (100 + percent) > F.size("tokens") * (100 - percent)
    return sets.join(single, "known", "left").withColumn("lonely", lonely).drop("n_single")


def linked_sets(sets: DataFrame, clusters: DataFrame, percent: int = SIMILARITY_PERCENT, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets of each cluster.

    ``sets``: ``node`` and ``tokens``; ``clusters``: ``node`` and ``component``.
    Small clusters share a block. A large one is cut into parts: each part is
    compared in itself and with the first part, which joins most near copies.
    Then only sets outside the cluster's largest group meet other parts, and
    those with many shingles of their own, like pages of one template, meet
    only sets without.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    total = clusters.count()
    parts = F.ceil(F.col("members") / block_sets)
    members = materialize(clusters.join(sizes, "component"), "cluster_members")
    placed = (
        sets.join(_small(members), "node")
        .select("node", F.col("component").alias("cluster"), parts.alias("parts"), "tokens", F.col("node").alias("known"))
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    )
    lumps = max(1, total // block_sets)
    block = F.struct(F.expr("if(parts = 1, -1, cluster)").alias("x"), F.expr(f"if(parts = 1, pmod(xxhash64(cluster), {lumps}), part)").alias("y"))
    placed = placed.withColumn("block", block)
    links = materialize(_compare(placed, percent), "block_links")
    if sizes.where(F.col("members") > block_sets).isEmpty():
        return links
    large = materialize(_with_lonely(placed.where("parts > 1").drop("block", "node"), percent), "marked_sets")
    grouped = materialize(_regrouped(large, links), "large_clusters")

    others = F.expr("if(part = 0, sequence(1, parts - 1), array(part))")
    with_first = grouped.select("*", F.explode(others).alias("other")).withColumn("block", F.struct("cluster", "other"))
    more = materialize(_compare(with_first, percent), "first_part_links")
    grouped = materialize(_regrouped(grouped, more), "regrouped_clusters")

    by_size = grouped.groupBy("cluster", "known").count()
    main = by_size.groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    marked = materialize(grouped.join(main, "cluster"), "main_groups")
    left = marked.where("known <> main")
    across = _compare_across(left.where("not lonely"), marked, percent).unionByName(_compare_across(left.where("lonely"), marked.where("not lonely"), percent))
    return links.unionByName(more).unionByName(across)


def similar_documents(docs: DataFrame, percent: int = SIMILARITY_PERCENT, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least id reachable over links) of every document.

    Two documents are linked when ``100 * shared >= percent * all`` for their
    shingle sets. A document without words has no links. Rows that repeat a
    ``doc_id`` count as one document each; a NULL id keeps a NULL component
    unless a linked document has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_id long, counted array<long>"
    sets = materialize(texts.mapInArrow(_set_digests, schema), "shingle_digests")

    possible = materialize(_possible_sets(sets, percent), "possible_sets")
    picked = _small(possible)
    chosen = texts.join(picked, texts["doc_id"] == picked["node"]).select("node", "text")
    full = materialize(chosen.mapInArrow(_full_sets, "node long, tokens array<long>"), "shingle_sets")

    rare = materialize(_shared_rare_tokens(full, percent), "rare_shingles")
    hubs = rare.groupBy("token").agg(F.min("node").alias("a"))
    meetings = rare.join(hubs, "token").where("a <> node").select("a", F.col("node").alias("b"))
    clusters = connected_components(meetings)
    linked = connected_components(linked_sets(full, clusters, percent, block_sets))

    groups = sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    moved = groups.join(linked, "node", "left").where("copies > 1 or component is not null")
    moved = moved.select("set_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    return sets.join(moved, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the least id, of each component of similar documents.

    Rows are told apart by a key of their own, as ids may repeat or be NULL.
    """
    keyed = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed_documents")
    found = similar_documents(keyed.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    found = materialize(found.join(keyed.select("__row", "doc_id"), "__row"), "row_components")
    first = F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("__row")
    kept = found.groupBy("component_id").agg(first).select("__row")
    copies = materialize(found.select("__row").join(kept, "__row", "left_anti"), "near_copies")
    return keyed.join(copies, "__row", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
