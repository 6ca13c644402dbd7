"""Joins and sessions over time for entities with events, split by time so that one busy entity is no single task's work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's time zone."""
    gap = ts - _epoch()
    part = lambda name: F.extract(F.lit(name), gap)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * MINUTE + (part("SECOND") * 1_000_000).cast("long")


def moment(at: Column) -> Column:
    """The timestamp without time zone at so many microseconds since 1970."""
    return _epoch() + F.make_dt_interval(secs=(at.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))


def last_before(targets: DataFrame, references: DataFrame, key: str, time: str, found: str) -> DataFrame:
    """``targets`` with struct ``found``: ``time`` and ``id`` of the latest reference of the same ``key`` strictly before each.

    ``references``: ``key``, ``time`` and ``id``; of equal times the least id
    counts. ``found`` is NULL without an earlier reference. Each day of an entity
    is sorted on its own; from the days before, only the last reference matters.
    """
    at = F.col("__at")
    last = F.max("__known")
    timed = lambda df: df.withColumn("__at", micros(F.col(time))).withColumn("__day", F.floor(at / DAY))
    known = timed(references).select(key, "__at", "__day", F.struct(at.alias("at"), (-F.col("id")).alias("order")).alias("__known"))
    asking = timed(targets).withColumn("__target", F.struct(*targets.columns)).select(key, "__at", "__day", "__target")

    same_day = Window.partitionBy(key, "__day").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    both = asking.unionByName(known, allowMissingColumns=True).withColumn("__same_day", last.over(same_day))
    days = known.groupBy(key, "__day").agg(last.alias("__last"))
    # A row for each day with references: what the days up to it leave to later ones.
    asked_days = both.where("__target is not null").select(key, "__day").distinct()
    ahead = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = asked_days.join(days, [key, "__day"], "full").withColumn("__earlier", F.max("__last").over(ahead))
    joined = both.where("__target is not null").join(carried.drop("__last"), [key, "__day"], "left")
    best = F.coalesce("__same_day", "__earlier")
    result = F.when(best.isNotNull(), F.struct(moment(best["at"]).alias("time"), (-best["order"]).alias("id")))
    return joined.select("__target.*", result.alias(found))


def close_pairs(events: DataFrame, key: str, time: str, id_col: str, reach: int) -> DataFrame:
    """Structs ``first`` and ``second``: all pairs of a key's events at most ``reach`` microseconds apart, with different ids.

    Events meet in time slots as long as the reach: each one looks into its own
    slot and the next, so no event meets all others of its key.
    """
    slotted = events.select(key, F.struct(*events.columns).alias("event"), micros(F.col(time)).alias("at"), F.col(id_col).alias("id"))
    slot = F.floor(F.col("at") / reach)
    first = slotted.select(key, F.col("event").alias("first"), F.col("at").alias("a"), F.col("id").alias("a_id"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    second = slotted.select(key, F.col("event").alias("second"), F.col("at").alias("b"), F.col("id").alias("b_id"), slot.alias("slot"))
    near = (F.col("b") - F.col("a")).between(0, reach) & (F.col("a_id") != F.col("b_id"))
    ordered = (F.col("a") < F.col("b")) | (F.col("a_id") < F.col("b_id"))
    return first.join(second, [key, "slot"]).where(near & ordered).select("first", "second")


def with_session_start(events: DataFrame, key: str, time: str, idle: int, start: str) -> DataFrame:
    """``events`` with the time of the first event of their session; ``idle`` microseconds without one end a session.

    Days are cut into sessions first, so that a busy key is spread over tasks;
    then the few sessions of each key are put together across midnight.
    """
    opens = lambda at, before: before.isNull() | (at - before >= idle)
    at = F.col("__at")
    in_day = Window.partitionBy(key, "__day").orderBy("__at")
    timed = events.withColumn("__at", micros(F.col(time))).withColumn("__day", F.floor(at / DAY))
    timed = timed.withColumn("__opens", F.when(opens(at, F.lag("__at").over(in_day)), at))
    timed = timed.withColumn("__part", F.max("__opens").over(in_day)).drop("__opens", "__day")

    parts = timed.groupBy(key, "__part").agg(F.max("__at").alias("__end"))
    in_key = Window.partitionBy(key).orderBy("__part")
    parts = parts.withColumn("__opens", F.when(opens(F.col("__part"), F.lag("__end").over(in_key)), F.col("__part")))
    parts = parts.withColumn("__start", F.max("__opens").over(in_key)).select(key, "__part", "__start")
    return timed.join(parts, [key, "__part"]).withColumn(start, moment(F.col("__start"))).drop("__at", "__part", "__start")
