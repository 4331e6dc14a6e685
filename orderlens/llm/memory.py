"""What a worker remembers from batch to batch: values by hash, looked up for a whole batch at once."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa

from orderlens.llm.shared import ranges


_HELD: dict[Hashable, object] = {}


def hold(key: Hashable, build: Callable[[], object]) -> object:
    """A large object that the worker keeps for later tasks.  There is one at most: another key frees it."""
    pa.default_memory_pool().release_unused()
    if key not in _HELD:
        release()
        _HELD[key] = build()
    return _HELD[key]


def release() -> None:
    """Free what an earlier operator left, as Spark reuses workers for whatever comes next."""
    _HELD.clear()
    pa.default_memory_pool().release_unused()


class Lists:
    """Many short lists in one flat array."""

    def __init__(self, kind: type = np.int32):
        self.values, self.ends = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def sizes(self, at: np.ndarray) -> np.ndarray:
        return self.ends[at + 1] - self.ends[at]

    def get(self, at: np.ndarray) -> np.ndarray:
        """The lists numbered ``at``, one after the other."""
        return self.values[ranges(self.ends[at], self.sizes(at))]


class Numbers:
    """Numbers 0, 1, ... by 64-bit hash: a hash table in two arrays, with the next free slot for a clash."""

    def __init__(self, slots: int = 1 << 16):
        self.forget(slots)

    def forget(self, slots: int = 1 << 16) -> None:
        self.count, self.hash, self.number = 0, np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 where it is new."""
        out = np.full(len(hashes), -1)
        left, slot = np.arange(len(hashes)), self._slots(hashes)
        while len(left):
            number = self.number[slot]
            same = self.hash[slot] == hashes[left]
            out[left[same]] = number[same]
            further = ~same & (number >= 0)
            left, slot = left[further], (slot[further] + 1) & (len(self.hash) - 1)
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct new hashes in their order."""
        numbers = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        if 2 * self.count > len(self.hash):
            known = self.number >= 0
            hashes, numbers = np.concatenate([self.hash[known], hashes]), np.concatenate([self.number[known], numbers])
            size = 1 << int(2 * self.count).bit_length()
            self.hash, self.number = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        left, slot = np.arange(len(hashes)), self._slots(hashes)
        while len(left):
            free = self.number[slot] < 0
            self.number[slot[free]], self.hash[slot[free]] = numbers[left[free]], hashes[left[free]]
            lost = self.number[slot] != numbers[left]
            left, slot = left[lost], (slot[lost] + 1) & (len(self.hash) - 1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.hash) - 1)).astype(np.int64)
