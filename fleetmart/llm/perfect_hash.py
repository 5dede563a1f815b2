"""A minimal perfect hash over 128-bit keys, with arrays of values behind it.

Level by level, every key left draws a bit; keys alone on their bit settle
there, the rest go on to the next level. A key's slot is the number of set bits
before its own, so ``n`` keys fill the slots 0 to n-1. Built and probed on whole
arrays with numpy.
"""

from __future__ import annotations

import numpy as np

#: Bits per key on a level.
SPREAD = 2


def _mix(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    x = high ^ (low * np.uint64(0x9E3779B97F4A7C15) + np.uint64((level * 0xD1B54A32D192ED03) % (1 << 64)))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(high: np.ndarray, low: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The levels for distinct keys (high, low), and each key's slot."""
    levels, slots = [], np.zeros(len(high), np.int64)
    left, before = np.arange(len(high)), 0
    while len(left):
        bit = (_mix(high[left], low[left], len(levels)) % np.uint64(SPREAD * len(left))).astype(np.int64)
        alone = np.bincount(bit, minlength=SPREAD * len(left)) == 1
        rank = np.cumsum(alone)
        settled = alone[bit]
        slots[left[settled]] = before + rank[bit[settled]] - 1
        levels.append(alone)
        before += int(rank[-1])
        left = left[~settled]
    return levels, slots


class Index:
    """Probes the levels and arrays of one shard."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, values: np.ndarray):
        self.levels, self.fingerprints, self.values = levels, fingerprints, values
        self.ranks = [np.cumsum(level) for level in levels]

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys the index holds, and the values of those."""
        found, slot = np.zeros(len(high), bool), np.zeros(len(high), np.int64)
        left, before = np.arange(len(high)), 0
        for k, (level, rank) in enumerate(zip(self.levels, self.ranks)):
            bit = (_mix(high[left], low[left], k) % np.uint64(len(level))).astype(np.int64)
            settled = level[bit]
            slot[left[settled]] = before + rank[bit[settled]] - 1
            found[left[settled]] = True
            before += int(rank[-1])
            left = left[~settled]
        found[found] = self.fingerprints[slot[found]] == low[found]
        return found, self.values[slot[found]]
