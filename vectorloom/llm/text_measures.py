"""Counts over whole texts that the quality operators share.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A NULL or empty text has zero everywhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE = b" \t\n\v\f\r"
_INNER = bytes(range(0x80, 0xC0))  # every byte of a character but its first
_UPPER = bytes(range(ord("A"), ord("Z") + 1))

MEASURES = (
    "n_words",
    "word_chars",  # characters in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows found twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_top_word",  # times the commonest word occurs
    "n_upper",  # characters A-Z
    "n_digits",
    "n_marks",  # characters of .,;:!?
)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that the list holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered[at : at + 3] = b"\1\1\1"
    return sum(covered)


def measure(text: bytes) -> tuple[int, ...]:
    """``MEASURES`` of one text in UTF-8."""
    words = text.split()  # bytes split at exactly the white space above
    times = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda characters: len(text) - len(text.translate(None, characters))
    return (
        len(words),
        len(text.translate(None, _WHITE + _INNER)),
        count(b"#*$%&|<>"),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(times),
        max(times.values(), default=0),
        count(_UPPER),
        count(b"0123456789"),
        count(b".,;:!?"),
    )


def share(part: str, whole: str) -> str:
    """SQL for one measure over another, 0 where the other is 0."""
    return f"coalesce({part} / nullif({whole}, 0), 0.0)"


def text_measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for each text."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">")
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Text by text, so that a batch isn't held a second time.
            rows = [measure((text.as_py() or "").encode()) for text in batch]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(MEASURES)
            yield pa.StructArray.from_arrays(columns, list(MEASURES))
        pa.default_memory_pool().release_unused()

    return measures(text)
