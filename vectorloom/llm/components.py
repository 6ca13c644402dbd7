"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node that the links ``a``, ``b`` join to another.

    In each round every node points to its least smaller neighbour, pointers
    are followed twice, and the links move up to where they lead; links inside
    one component vanish. A hub with many links needs one round, a chain a
    number of rounds that grows with the logarithm of its length. Rounds are
    written tables, so a lost executor costs no more than a stage. Links with a
    NULL end and links of a node to itself join nothing.
    """

    def proper(links: DataFrame) -> DataFrame:
        ends = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return materialize(ends.where("a < b").distinct(), "links")

    links = proper(links.where("a is not null and b is not null"))
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        up = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("up"))
        for _ in range(2):
            following = up.select(F.col("node").alias("up"), F.col("up").alias("further"))
            up = up.join(following, "up", "left").select("node", F.coalesce("further", "up").alias("up"))
        up = materialize(up, "pointers")
        moved = labels.join(up.withColumnRenamed("node", "component"), "component", "left")
        labels = moved.select("node", F.coalesce("up", "component").alias("component"))
        for end in ("a", "b"):
            links = links.join(up.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("up", end)).drop("up")
        links = proper(links)
    return materialize(labels, "components")
