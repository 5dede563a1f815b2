"""Fast similarity sketches: every coordinate agrees between two sets with probability equal to their Jaccard similarity.

In each round every element is thrown into one bin by that round's hash, and a
bin keeps the smallest value of the first round that reached it. As many rounds
as there are bins fill nearly all of them; a bin still empty then takes the
smallest value over all elements by a hash of its own. So all coordinates fill,
whatever the set's size, in about n + t log t steps for n elements and t bins,
and as bins are filled without replacement the share of equal coordinates is at
least as concentrated as with t independent hashes.
"""

from __future__ import annotations

import numpy as np

_VALUE = np.uint64(48)


def _hashes(elements: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    """One row of hashes per round."""
    x = elements[None, :] ^ ((rounds.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))[:, None]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a non-empty set of 64-bit hashes."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(size, empty)
    done = 0
    while done < size:
        more = min(size - done, max(1, 4 * size // len(elements)))
        rounds = np.arange(done, done + more)
        h = _hashes(elements, rounds)
        values = (rounds.astype(np.uint64) << _VALUE)[:, None] | (h >> np.uint64(16))
        np.minimum.at(bins, ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64).ravel(), values.ravel())
        done += more
        if bins.max() != empty:
            return bins
    for b in np.flatnonzero(bins == empty):
        own = np.array([size + b])
        bins[b] = np.uint64(size + b) << _VALUE | (_hashes(elements, own).min() >> np.uint64(16))
    return bins


def bands(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash per band of ``rows`` coordinates; the band's number is part of it."""
    table = coordinates.reshape(-1, rows)
    x = np.arange(1, len(table) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(rows):
        x = (x ^ table[:, k]) * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x
