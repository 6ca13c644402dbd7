"""Aggregates over event rows.

Word bags are built in two phases so that a key holding a large share of all
rows never ships its raw rows to one task: first ``(key, word)`` counts with a
map-side partial aggregate, then one bounded list of distinct words per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.scalar import words


def group_row_count() -> Column:
    """Rows of the group, whatever they hold (NULLs included)."""
    return F.count(F.lit(1))


def pick_value(col: Column, order: Column | None = None) -> Column:
    """One value per group.

    With an order column: the value of the last row in that order, NULL
    included. Without one the rows have no order, so the greatest non-NULL
    value is taken, which makes the result independent of partitioning.
    """
    if order is None:
        return F.max(col)
    return F.max_by(col, order)


def word_entries(text: Column, weight: Column | None = None) -> Column:
    """Array of ``(word, n)`` structs for one row's text (commas deleted,
    split on single spaces, empty words dropped)."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    return F.transform(words(text), lambda x: F.struct(x.alias("word"), w.alias("n")))


def word_counts(
    df: DataFrame,
    keys: Sequence[str],
    text: Column,
    weight: Column | None = None,
) -> DataFrame:
    """``(keys..., word, n)``: how often each word occurs per key.

    Every key of ``df`` appears; a key without words has one row with a NULL
    word and n = 0, so later steps need no join to find empty bags.
    """
    entries = word_entries(text, weight)
    exploded = df.select(*keys, F.explode_outer(entries).alias("e"))
    return exploded.groupBy(*keys, F.col("e.word").alias("word")).agg(
        F.coalesce(F.sum("e.n"), F.lit(0)).cast("long").alias("n")
    )


def bag_from_entries(entries: Column) -> Column:
    """Sorted, space-joined bag text from a list of ``(word, n)`` structs.

    Words sort ascending by code point; duplicates are repeated n times. An
    empty list gives ''.
    """
    ordered = F.sort_array(F.filter(entries, lambda e: e["word"].isNotNull() & (e["n"] > 0)))
    repeated = lambda e: F.concat(e["word"], F.repeat(F.concat(F.lit(" "), e["word"]), (e["n"] - 1).cast("int")))
    return F.array_join(F.transform(ordered, repeated), " ")


def sorted_bags(counts: DataFrame, keys: Sequence[str], out: str = "bag") -> DataFrame:
    """Turn ``(keys, word, n)`` counts into one sorted bag text per key."""
    collected = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "n")))
    return counts.groupBy(*keys).agg(bag_from_entries(collected).alias(out))


def sorted_concat(df: DataFrame, keys: Sequence[str], text: Column, out: str = "bag") -> DataFrame:
    """Per key, all words of ``text`` sorted with duplicates kept.

    NULL texts add nothing; a key whose texts are all NULL gives ''.
    """
    return sorted_bags(word_counts(df, keys, text), keys, out)


def multi_column_token(first: Column, *rest: Column) -> Column:
    """``_c1_c2..._cn`` with commas deleted from each part; NULL when the
    first column is NULL, later NULL parts taken as ''."""
    parts = [F.replace(first, F.lit(","), F.lit(""))]
    parts += [F.coalesce(F.replace(c, F.lit(","), F.lit("")), F.lit("")) for c in rest]
    pieces: list[Column] = []
    for p in parts:
        pieces += [F.lit("_"), p]
    return F.when(first.isNotNull(), F.concat(*pieces))


def sorted_concat_multi(df: DataFrame, keys: Sequence[str], cols: Sequence[Column], out: str = "bag") -> DataFrame:
    """Bag of ``_c1_..._cn`` tokens per key, skipping rows whose first column is NULL."""
    return sorted_concat(df, keys, multi_column_token(*cols), out)
