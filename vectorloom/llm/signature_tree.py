"""Links between token sets of one block, found with a signature tree.

The sets lie in order of size. A tree over them holds for each node the
combined bitmap of its sets' tokens and the range of their sizes. Two nodes are
followed together from the top; a pair is dropped once its bitmaps and sizes
allow no sufficiently large overlap. What is left at the bottom is compared
token by token.
"""

from __future__ import annotations

import numpy as np

BITS = 1024
FANOUT = 8


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One packed bitmap of hashed tokens per set."""
    flags = np.zeros((len(sets), BITS), bool)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flags[rows, np.concatenate(sets).view(np.uint64) >> np.uint64(8) & np.uint64(BITS - 1)] = True
    return np.packbits(flags, axis=1)


class SignatureTree:
    """Levels of nodes from single sets up to few nodes; ``percent``: least Jaccard similarity of a link."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        sizes = np.array([len(s) for s in sets])
        bitmaps = _bitmaps(sets)
        self.percent = percent
        # Per level: bitmap, least and greatest size, fewest bits of a set below.
        self.levels = [(bitmaps, sizes, sizes, np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][1]) > FANOUT:
            bitmaps, low, high, few = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmaps, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.minimum.reduceat(few, at),
                )
            )

    def _possible(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether sets below nodes i and j may reach the similarity."""
        bitmaps, low, high, few = self.levels[level]
        fits = (100 * high[i] >= self.percent * low[j]) & (100 * high[j] >= self.percent * low[i])
        i, j = i[fits], j[fits]
        common = np.bitwise_count(bitmaps[i] & bitmaps[j]).sum(axis=1, dtype=np.int64)
        # A linked set misses at most this share of its tokens in the other, hence no more of its bits.
        spare = 100 - self.percent
        fits[fits] = (100 * (few[i] - common) <= spare * high[i]) & (100 * (few[j] - common) <= spare * high[j])
        return fits

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs i < j of sets that the bounds can't part."""
        i, j = np.triu_indices(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            fits = self._possible(level, i, j)
            i, j = i[fits], j[fits]
            if level:
                below = len(self.levels[level - 1][1])
                step = np.arange(FANOUT)
                i = np.repeat(i * FANOUT, FANOUT**2) + np.tile(np.repeat(step, FANOUT), len(i))
                j = np.repeat(j * FANOUT, FANOUT**2) + np.tile(np.tile(step, FANOUT), len(j))
                inside = (i <= j) & (j < below)
                i, j = i[inside], j[inside]
        return i[i < j], j[i < j]


def link_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Group of each set after joining all groups that a link connects.

    ``sets``: sorted distinct tokens (int64), none empty; ``groups``: numbers of
    the groups known so far. Sets of one group aren't compared again, so many
    near copies cost about one comparison each.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ordered = [sets[k] for k in order]
    group = groups[order].copy()
    first, second = SignatureTree(ordered, percent).pairs()
    by_first = np.argsort(first, kind="stable")
    first, second = first[by_first], second[by_first]
    bounds = np.searchsorted(first, np.arange(len(sets) + 1))
    for k in range(len(sets)):
        others = second[bounds[k] : bounds[k + 1]]
        others = others[group[others] != group[k]]
        if not len(others):
            continue
        lengths = np.array([len(ordered[o]) for o in others])
        tokens = np.concatenate([ordered[o] for o in others])
        at = np.minimum(np.searchsorted(ordered[k], tokens), len(ordered[k]) - 1)
        overlap = np.add.reduceat((ordered[k][at] == tokens).astype(np.int64), np.cumsum(lengths) - lengths)
        linked = others[100 * overlap >= percent * (len(ordered[k]) + lengths - overlap)]
        if len(linked):
            joined = np.isin(group, np.append(group[linked], group[k]))
            group[joined] = group[joined].min()
    result = np.empty_like(group)
    result[order] = group
    return result
