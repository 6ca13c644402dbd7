"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target in words. Copies that every document of a source gets
are allotted first; the rest of the target is drawn: documents are ranked by
random odds divided by their inclusion odds, and the lowest ranks are taken
until the target is full. Within a source, the odds of a document grow with the
square root of its size. Which documents are taken follows from their id and a
few numbers per source, so reruns agree and no source has to be sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.session import materialize, read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a multiple of all words.
MIX_SHARE = 1.5
#: Copies of a document that the mix takes at most.
MOST_COPIES = 2
#: Words of a document whose inclusion odds are those of its source.
USUAL_SIZE = 300
#: Ranks are counted in so many steps.
RANK_STEPS = 4096
#: Draws per source; each fills what the one before left open with documents that fit in.
DRAWS = 4
#: Plans of up to this many sources are sent to all tasks (about 100 bytes each); larger ones are joined.
BROADCAST_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words; NULL is a source of its own, the last in order.

    Targets are in proportion to the weights, except where they would exceed
    ``MOST_COPIES`` times the source: sources are filled in the order in which
    they reach that bound, and the level of the others follows in closed form.
    The windows below see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    bounded = sources.withColumn("weight", weight).withColumn("bound", MOST_COPIES * F.col("source_size"))
    filling = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_words = share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("bound").over(before), F.lit(0))
    level = bounded.withColumn("level", open_words / F.sum("weight").over(after))
    level = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))).over(all_rows))
    target = F.coalesce(F.least(F.col("bound").cast("double"), F.col("level") * F.col("weight")), F.col("bound").cast("double"))
    return level.select("source", "source_size", target.alias("target"))


def _rank_step(draw: Column) -> Column:
    """Rank of a document in a draw, from 0 to ``RANK_STEPS`` - 1; documents of one id and size share it."""
    chance = F.least(F.greatest(F.col("part"), F.lit(1e-6)), F.lit(1 - 1e-6))
    random = (F.pmod(F.xxhash64("doc_id", draw), F.lit(1 << 40)) + 0.5) / (1 << 40)
    inclusion = chance / (1 - chance) * F.sqrt(F.greatest(F.col("size"), F.lit(1)) / USUAL_SIZE)
    rank = (random / (1 - random)) / inclusion
    return F.floor(rank / (1 + rank) * RANK_STEPS)


def _drawn() -> Column:
    """Whether one of the source's draws so far takes the document."""
    takes = lambda step, draw: (F.col("size") <= step["gap"]) & (_rank_step(draw) < step["below"])
    return F.exists(F.transform("draws", takes), lambda taken: taken) | F.coalesce(F.col("doc_id") == F.col("last_id"), F.lit(False))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source's plan."""
    plan = plan.withColumnRenamed("source", "plan_source")
    small = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    return docs.join(small, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def _attached(plan: DataFrame, more: DataFrame) -> DataFrame:
    more = more.withColumnRenamed("source", "more_source")
    return plan.join(more, F.col("source").eqNullSafe(F.col("more_source")), "left").drop("more_source")


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """One row per source: its target, certain ``copies``, and the ``draws`` and the ``last_id`` for the rest.

    ``sizes``: ``doc_id``, ``source`` and ``size`` in words. A draw takes the
    documents of at most ``gap`` words whose rank is under ``below``.
    """
    plan = source_targets(sizes, weights, share)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("copies", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    plan = plan.withColumn("draws", F.expr("cast(array() as array<struct<gap: double, below: long>>)")).withColumn("last_id", F.lit(None).cast("long"))
    plan = materialize(plan, "mix_plan")

    def with_gap(plan: DataFrame) -> DataFrame:
        """Words that each source's draws so far leave open."""
        got = with_plan(sizes, plan).groupBy("source").agg(F.sum(F.when(_drawn(), F.col("size")).otherwise(0)).alias("got"))
        gap = F.col("part") * F.col("source_size") - F.coalesce("got", F.lit(0))
        return materialize(_attached(plan, got).withColumn("gap", gap).drop("got"), "mix_gaps")

    for draw in range(DRAWS):
        plan = with_gap(plan)
        fitting = with_plan(sizes, plan).where(~_drawn() & (F.col("size") <= F.col("gap")))
        steps = fitting.groupBy("source", "gap", _rank_step(F.lit(draw)).alias("step")).agg(F.sum("size").alias("words"))
        filled = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
        below = steps.withColumn("filled", filled).where("filled > gap").groupBy("source").agg(F.min("step").alias("below"))
        step = F.struct("gap", F.coalesce("below", F.lit(RANK_STEPS)).cast("long").alias("below"))
        plan = materialize(_attached(plan, below).withColumn("draws", F.concat("draws", F.array(step))).drop("gap", "below"), "mix_plan")

    # One more document may come nearer to the target than none.
    plan = with_gap(plan)
    nearer = with_plan(sizes, plan).where(~_drawn() & (F.col("size") < 2 * F.col("gap")))
    last = nearer.groupBy("source").agg(F.min_by("doc_id", F.struct(F.abs(F.col("size") - F.col("gap")), "doc_id")).alias("nearest"))
    return materialize(_attached(plan, last).withColumn("last_id", F.col("nearest")).drop("gap", "nearest"), "mix_plan")


def copies_taken() -> Column:
    """Times the mix takes a document, from its ``doc_id``, ``size`` and its source's plan."""
    return F.col("copies") + F.when((F.col("copies") < MOST_COPIES) & _drawn(), 1).otherwise(0)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; a text without words is taken as often as its source's certain copies."""
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = with_plan(rows, plan_mix(sizes)).select("doc", copies_taken().cast("int").alias("times")).where("times > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    planned = with_plan(sizes, plan_mix(sizes))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken"), "source")
