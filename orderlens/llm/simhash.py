"""Near duplicates by SimHash: fingerprints, a bit-sliced search and groups.

Equal fingerprints are merged first, so copies cost one row.  The 64 bits are
cut into six blocks: two fingerprints that differ in at most four bits agree on
at least two whole blocks, so each fingerprint is filed under all fifteen pairs
of blocks and compared only within a file.  There the fingerprints' bits are
stored as vertical planes, 64 fingerprints to a machine word, and all
distances of a word are counted together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.shared import Words, pieces, store, text_bytes

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

#: Fingerprints of one file that a task compares with one another; larger files are cut into parts of this size.
PART_ROWS = 20_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprint_column(column: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is 1 if set in over half of its shingles' hashes (XXH64, seed 42)."""
    data, offsets = text_bytes(column)
    words = Words(_LOWER[data], offsets)
    prints = np.zeros(len(column), np.uint64)
    # Words joined by single spaces, so that every shingle is one slice.
    length = words.end - words.start
    start = np.cumsum(length + 1) - length - 1
    keep = words.solid.copy()
    spaced = np.full(int((length + 1).sum()), 32, np.uint8)
    spaced[np.arange(keep.sum()) + np.repeat(np.arange(len(length)), length)] = words.data[keep]
    joined, bounds = spaced.tobytes(), words.bounds.tolist()
    begins, ends, digest = start.tolist(), (start + length).tolist(), xxhash.xxh64_intdigest
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low < high:
            last = ends[low + size - 1 : high] or ends[high - 1 : high]
            found = np.array([digest(joined[a:b], 42) for a, b in zip(begins[low:high], last)], np.uint64)
            # Bits are counted in parts, as a text can hold millions of shingles.
            ones = sum(np.unpackbits(found[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for k in range(0, len(found), 65536))
            prints[i] = np.packbits(2 * ones > len(found), bitorder="little").view(np.uint64)[0]
    return prints


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a long) of every document; no words: 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "print": fingerprint_column(piece["text"], size).view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit b of 64 neighbouring fingerprints as one word: 64 rows of words."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2, bitorder="little").copy().view(np.uint64)[:, :, 0]


def close_pairs(prints: np.ndarray, file: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of one ``file`` (sorted) whose fingerprints differ in at most ``radius`` bits.

    Blocks of 64 by 64 fingerprints are compared: 64 planes of differences go
    through carry-save counters of bit width 3 to 7, and a block is given up as
    soon as every distance in it exceeds the radius.
    """
    n = len(prints)
    planes = _planes(prints)
    # Blocks to compare: each with itself and with those after it that share its last file.
    blocks = np.arange(planes.shape[1])
    last = np.searchsorted(file, file[np.minimum(blocks * 64 + 63, n - 1)], side="right") - 1
    reach = last // 64 - blocks + 1
    width = int(radius + 1).bit_length()
    for at in range(0, len(blocks), 256):
        some = blocks[at : at + 256]
        for step in range(0, int(reach[some].max()), 16):
            left = np.repeat(some, np.clip(reach[some] - step, 0, 16))
            if not len(left):
                continue
            right = left + step + np.arange(len(left)) - np.searchsorted(left, left)
            count = [np.zeros((len(left), 64), np.uint64) for _ in range(width)]
            over, alive = np.zeros((len(left), 64), np.uint64), np.arange(len(left))
            queries = np.zeros((planes.shape[1] * 64), np.uint64)
            queries[:n] = prints
            queries = queries.reshape(-1, 64)[left]
            for bit in range(64):
                carry = planes[bit][right[alive]][:, None] ^ (np.uint64(0) - ((queries[alive] >> np.uint64(bit)) & np.uint64(1)))
                for c in count:
                    c[:], carry = c ^ carry, c & carry
                over |= carry
                # A distance above the radius is marked once its counter reaches radius + 1.
                hit = ~np.uint64(0)
                for k, c in enumerate(count):
                    hit = hit & (c if (radius + 1) >> k & 1 else ~c)
                over |= hit
                if bit % 8 == 7 and bit > 15:
                    live = (over != ~np.uint64(0)).any(axis=1)
                    if not live.all():
                        alive, over, count = alive[live], over[live], [c[live] for c in count]
                        if not len(alive):
                            break
            if not len(alive):
                continue
            row, query = np.nonzero(~over)
            lanes = np.unpackbits((~over)[row, query].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, lane = np.nonzero(lanes)
            i = left[alive[row[hit]]] * 64 + query[hit]
            j = right[alive[row[hit]]] * 64 + lane
            good = (i < j) & (j < n)
            i, j = i[good], j[good]
            good = file[i] == file[j]
            yield i[good], j[good]


def _forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as ``pairs``, at most one per member."""
    group = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = group[i], group[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    member = np.flatnonzero(group != np.arange(n))
    return group[member], member


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE, part_rows: int = PART_ROWS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest ``doc_id`` linked to it directly or through others.

    Every document appears, alone in its group if nothing is near it.  Null
    and empty texts share fingerprint 0 and so one group.  Rows with a null
    ``doc_id`` link like any other, but give no group its id: one of such rows
    alone has a null ``component_id``.  Repeated rows appear as often as in ``docs``.
    """
    prints = store(fingerprints(docs, size), "fingerprints")
    members = store(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = lambda i: F.shiftrightunsigned("print", edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    pairs = list(combinations(range(blocks), 2))
    files = F.array(*[F.shiftleft(F.shiftleft(block(i), 11).bitwiseOR(block(j)), 8).bitwiseOR(F.lit(k)) for k, (i, j) in enumerate(pairs)])
    filed = members.select("print", F.explode(files).alias("file"))
    shared = filed.groupBy("file").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(shared, "file")
    # A file too large for one task is cut into parts by a hash; every two parts meet in one task.
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    filed = filed.withColumn("parts", parts).withColumn("part", part)
    meets = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.least(p, F.col("part")) * F.col("parts") + F.greatest(p, F.col("part")))
    )
    filed = filed.withColumn("meeting", F.explode(meets))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for low, high, found in _whole_files(batches):
            a, b = _forest(close_pairs(found, _number(low, high), radius), len(found))
            yield pa.RecordBatch.from_pydict({"a": found[a].view(np.int64), "b": found[b].view(np.int64)})

    together = filed.select("file", "meeting", "print").repartition("file", "meeting").sortWithinPartitions("file", "meeting")
    links = together.mapInArrow(compare, "a long, b long")
    linked = members.join(connected_components(links).withColumnRenamed("node", "print"), "print")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    linked = linked.join(least, "component").select("print", "least")
    found = members.join(linked, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return prints.join(found, "print").select("doc_id", "print", "component_id")


def _number(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rising numbers for the runs of equal pairs."""
    new = np.ones(len(low), np.int64)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    return np.cumsum(new)


def _whole_files(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of file, meeting and print, cut only between files."""
    kept: list[list[np.ndarray]] = []
    held = 0
    for batch in batches:
        part = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        new = np.flatnonzero((part[0][1:] != part[0][:-1]) | (part[1][1:] != part[1][:-1])) + 1
        if held >= rows and len(new):
            yield _joined([*kept, [c[: new[-1]] for c in part]])
            kept, held = [[c[new[-1] :] for c in part]], len(part[0]) - new[-1]
        else:
            kept.append(part)
            held += len(part[0])
    if held:
        yield _joined(kept)


def _joined(parts: list[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
    low, high, prints = (np.concatenate(c) for c in zip(*parts))
    return low, high, prints.view(np.uint64)


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate of smaller ``doc_id``, directly or through others.

    Rows without an id stay, as do repeated rows of a document that stays.
    """
    later = near_duplicate_groups(docs, size, radius).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
