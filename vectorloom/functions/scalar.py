"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MARKER = "-unknown-"


def replace_value(col: Column, key: str, value: str) -> Column:
    """Replace a whole value equal to ``key`` by ``value``; NULL passes."""
    return F.when(col == F.lit(key), F.lit(value)).otherwise(col)


def delete_commas(col: Column) -> Column:
    return F.replace(col, F.lit(","), F.lit(""))


def words(text: Column) -> Column:
    """Commas deleted, split on single spaces, empty words dropped."""
    return F.filter(F.split(delete_commas(text), " ", -1), lambda w: w != F.lit(""))


def signed_text(text: Column, n: Column) -> Column:
    """The text of one repetition: ``-text`` for a negative quantity."""
    return F.when(n < 0, F.concat(F.lit("-"), text)).otherwise(text)


def repeat_count(n: Column) -> Column:
    """How often a line's text repeats: n when n >= 1, else once."""
    return F.greatest(n, F.lit(1))


def repeat_signed_token(text: Column, n: Column) -> Column:
    """Quantity as a repeated word text.

    n >= 1 repeats ``text`` n times joined by single spaces, n = 0 keeps it
    once, and n < 0 gives ``-text`` once, so the minus marks only the first
    word of a multi-word name. NULL text gives NULL.
    """
    repeated = F.array_join(F.array_repeat(signed_text(text, n), repeat_count(n)), " ")
    return F.when(text.isNotNull(), repeated)


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns...)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Integer text (sign, digits, surrounding white space allowed) or NULL.

    Decimals, blanks, junk and out-of-range numbers give NULL, never an error.
    """
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(type_name))


def strict_double(text: Column) -> Column:
    """Decimal or integer text as a double, NULL for anything else."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
