"""Repeated strings of a text through blockwise suffix sorting with a difference cover.

The suffixes at a sample of places are ranked first: those whose place modulo
``COVER`` is in a difference cover, about one in eight. The wanted suffixes are
then sorted one bucket of leading bytes at a time. Those that agree in their
first ``COVER`` bytes are told apart by the sample: any two places have a common
distance of less than ``COVER`` bytes at which both meet sampled places, whose
ranks decide. Memory beside the text is that of the sample and one bucket.
"""

from __future__ import annotations

import numpy as np

COVER = 73
#: Every difference modulo 73 but 0 lies between exactly one pair of the nine powers of two.
POWERS = np.array([pow(2, k, COVER) for k in range(9)])
#: Suffixes sorted at once; leading bytes shared by more than this make a longer bucket.
BUCKET = 1 << 14


def _windows(padded: bytes, length: int) -> np.ndarray:
    """The ``length`` bytes from every place, as a view."""
    return np.ndarray(len(padded) - length + 1, f"S{length}", padded, strides=(1,))


def sample_ranks(text: bytes) -> np.ndarray:
    """The rank of the suffix at each sampled place among all of them, by place."""
    size = len(text)
    sampled = np.zeros(COVER, bool)
    sampled[POWERS] = True
    places = np.flatnonzero(np.resize(sampled, size))
    ranks, depth = np.zeros(size, np.int64), COVER
    distinct, found = np.unique(_windows(text + bytes(COVER), COVER)[places], return_inverse=True)
    ranks[places] = found + 1
    while len(distinct) < len(places):
        # A place further on by a multiple of COVER is sampled too; beyond the end, shorter is less.
        after = places + depth
        after = np.where(after < size, ranks[np.minimum(after, size - 1)], size - after)
        distinct, found = np.unique((ranks[places] << 32) + after, return_inverse=True)
        ranks[places] = found + 1
        depth *= 2
    return ranks


def _earlier(groups: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How many members of its group rank before each entry."""
    order = np.lexsort((ranks, groups))
    ordered = groups[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    within = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    out = np.empty(len(order), np.int64)
    out[order] = within
    return out


def sorted_suffixes(places: np.ndarray, heads: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``places`` in the order of their suffixes; none may lie in the last ``COVER`` bytes."""
    keys = heads[places]
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    change = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    tied = np.flatnonzero(~(change[1:] & change[:-1]))
    if len(tied):
        at, groups = places[tied], np.cumsum(change[:-1])[tied]
        # Two tied places with different remainders share one distance, with equal ones all nine.
        away = (POWERS[:, None] - at) % COVER
        before = _earlier((groups * COVER + away).ravel(), ranks[at + away].ravel())
        before = before.reshape(len(POWERS), -1).sum(axis=0)
        before -= (len(POWERS) - 1) * _earlier(groups * COVER + at % COVER, ranks[at + away[0]])
        places[tied] = at[np.lexsort((before, groups))]
    return places


def repeated_strings(text: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes (over ``COVER``) from each place also start at another one."""
    repeated = np.zeros(len(text), bool)
    if len(places):
        ranks, heads, strings = sample_ranks(text), _windows(text, COVER), _windows(text, length)
        leading = np.ndarray(len(text) - 1, ">u2", text, strides=(1,))[places].astype(np.uint16)
        order = np.argsort(leading, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(leading[order])) + 1, len(order))
        start = 0
        while start < len(order):
            full = np.searchsorted(ends, start + BUCKET, "right") - 1
            end = ends[full] if full >= 0 and ends[full] > start else ends[full + 1]
            bucket = sorted_suffixes(places[order[start:end]], heads, ranks)
            for at in range(0, len(bucket) - 1, BUCKET):
                some = strings[bucket[at:at + BUCKET + 1]]
                same = np.flatnonzero(some[1:] == some[:-1]) + at
                repeated[bucket[same]] = repeated[bucket[same + 1]] = True
            start = end
    return repeated[places]
