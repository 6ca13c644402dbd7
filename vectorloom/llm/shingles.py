"""Word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased. A document's set holds its
distinct runs of ``SHINGLE_WORDS`` words, or its whole word sequence when it
has fewer words; without words it is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd 64-bit constant; all products wrap around
_BYTE_HASH = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_HASH[ord("A") : ord("Z") + 1] = _BYTE_HASH[ord("a") : ord("z") + 1]
_POWERS = np.cumprod(np.full(256, _MULTIPLIER, dtype=np.uint64))
#: Texts are hashed in slices of about this many bytes, so the working arrays stay small.
SLICE_BYTES = 1 << 20


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a byte array."""
    inside = ~_SPACE[data]
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    # Position of each byte in its word, then a polynomial over the word's bytes.
    place = np.arange(len(data), dtype=np.int64)
    first = np.zeros(len(data), dtype=np.int64)
    first[starts] = np.diff(starts, prepend=0)
    place -= np.cumsum(first)
    terms = _BYTE_HASH[data] * _POWERS[place & 255] + (place >> 8).astype(np.uint64)
    terms[~inside] = 0
    return starts, _mix(np.add.reduceat(terms, starts))


def text_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes (int64) of each text of an Arrow string column; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield from _slice_shingles(data, offsets[at : end + 1])
        at = end


def _slice_shingles(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    # A space after each text keeps the last word of one and the first of the next apart.
    sizes = np.diff(offsets)
    padded = np.full(int(sizes.sum()) + len(sizes), 0x20, dtype=np.uint8)
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    keep = np.ones(len(padded), dtype=bool)
    keep[begins[1:] - 1] = False
    padded[keep] = data[offsets[0] : offsets[-1]]
    starts, words = word_hashes(padded)
    bounds = np.searchsorted(starts, begins)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = (runs + words[k : k + len(runs)]) * np.uint64(_MULTIPLIER)
    runs = _mix(runs)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(runs[lo : hi - SHINGLE_WORDS + 1].view(np.int64))
        elif hi > lo:
            whole = int(hi - lo)
            for word in words[lo:hi].tolist():
                whole = (whole + word) * _MULTIPLIER & (2**64 - 1)
            yield _mix(np.array([whole], np.uint64)).view(np.int64)
        else:
            yield np.empty(0, dtype=np.int64)
