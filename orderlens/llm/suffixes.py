"""Maximal repeats of a set of byte strings from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Stands behind each string.  UTF-8 text never holds this byte.
_END = 0xFF


def _refine(rank: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Ranks by (rank, following).  A rank counts the smaller entries, so only tied entries are sorted."""
    ties = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    if not len(ties):
        return rank
    order = ties[np.argsort(rank[ties] * np.int64(len(rank) + 1) + following[ties])]
    low, high = rank[order], following[order]
    new_group = np.ones(len(order), bool)
    new_group[1:] = low[1:] != low[:-1]
    new = new_group.copy()
    new[1:] |= high[1:] != high[:-1]
    at = np.arange(len(order))
    out = rank.copy()
    out[order] = low + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
    return out


def suffix_array(strings: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """Suffixes of at least ``least`` bytes in order, with common prefixes.

    Returns the joined text's bytes, each suffix's place in it, its string's
    number, its offset there, and the length of the prefix that it shares with
    the suffix before it.
    """
    lengths = np.array([len(s) for s in strings])
    text = np.frombuffer(b"".join(s + b"\xff" * 8 for s in strings), np.uint8)
    starts = np.cumsum(lengths + 8) - lengths - 8
    owner = np.repeat(np.arange(len(strings)), lengths + 8)
    end = (starts + lengths)[owner]
    n, at = len(text), np.arange(len(text))
    words = np.zeros(n, np.uint64)
    padded = np.concatenate([text, np.full(8, _END, np.uint8)])
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + n]
    order = np.argsort(words)
    new = np.ones(n, bool)
    new[1:] = words[order][1:] != words[order][:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, at, 0))
    levels, step = [(8, rank)], 8
    while step < lengths.max(initial=0):
        ahead = at + step
        rank = _refine(rank, np.where(ahead < end, rank[np.minimum(ahead, n - 1)], n))
        step *= 2
        levels.append((step, rank))
    suffixes = np.flatnonzero(end - at >= max(least, 1))
    suffixes = suffixes[np.argsort(rank[suffixes])]
    common = np.zeros(len(suffixes), np.int64)
    if len(suffixes) > 1:
        a, b = suffixes[:-1].copy(), suffixes[1:].copy()
        room = np.minimum(end[a] - a, end[b] - b)
        shared = np.zeros(len(a), np.int64)
        for step, rank in reversed(levels):
            same = (rank[a] == rank[b]) & (shared < room)
            shared[same] += step
            a, b = np.minimum(a + step * same, n - 1), np.minimum(b + step * same, n - 1)
        differ = words[a] ^ words[b]
        for i in range(8):
            shared += differ < np.uint64(1) << np.uint64(8 * (7 - i)) if i < 7 else differ == 0
        common[1:] = np.minimum(shared, room)
    return text, suffixes, owner[suffixes], suffixes - starts[owner[suffixes]], common


def maximal_repeats(strings: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every maximal repeat of at least ``least`` bytes: its length, and string and offset of all its occurrences.

    The suffix array is scanned with a stack, whose entries are the open nodes
    of the tree of common-prefix intervals.  An interval is a repeat that
    cannot be made longer to the right; it is given out if its occurrences do
    not all follow the same byte, as then it cannot be made longer to the left.
    """
    text, place, string, offset, common = suffix_array(strings, least)
    if len(place) < 2:
        return
    # The start of a string counts as a byte of its own.
    before = np.where(offset > 0, text[np.maximum(place - 1, 0)].astype(np.int64), -1 - string)
    # Runs of neighbours with long common prefixes; without two different bytes before them they hold no maximal repeat.
    heads = np.flatnonzero(common < least)
    ends = np.append(heads[1:], len(place))
    varied = np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads)
    for head, stop in zip(heads[varied].tolist(), ends[varied].tolist()):
        shared, left = common[head:stop].tolist(), before[head:stop].tolist()
        # Open intervals: length, first suffix, the byte before all of them or None if they differ.
        stack: list[list] = []
        last = left[0]
        for i in range(1, stop - head + 1):
            length = shared[i] if i < stop - head else 0
            first, byte = i - 1, last
            while stack and stack[-1][0] > length:
                size, first, inner = stack.pop()
                byte = inner if inner == byte else None
                if byte is None:
                    yield size, string[head + first : head + i], offset[head + first : head + i]
            if length < least:
                break
            if stack and stack[-1][0] == length:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
            else:
                stack.append([length, first, byte])
            last = left[i]
