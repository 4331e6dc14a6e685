"""Benchmark decontamination: test items that occur inside training documents.

An item counts as leaked when at least four fifths of its distinct five-word
shingles occur in a document.  A MinHash sketch finds the candidates: of an
item's ``n`` shingles the ``n - ceil(0.8 n) + 1`` with the smallest hashes are
kept, and a document that holds four fifths of them all must hold one of those.
Items are kept in partitions by size, and a document is searched only for
partitions whose items it is long enough to hold.  Candidates are then checked
on the shingles' own text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.shared import SPACES, Words, pieces, text_bytes

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80

#: Items searched for in one pass over the documents.  More items take more passes.
BLOCK_ITEMS = 5_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE_TO_BLANK = bytes.maketrans(bytes(range(65, 91)) + SPACES, bytes(range(97, 123)) + b" " * len(SPACES))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> set[bytes]:
    """Distinct runs of ``size`` words, A-Z lower-cased; a shorter text is one run."""
    words = (text or "").encode().translate(_SPACE_TO_BLANK).split()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _needed(n: int) -> int:
    return -(-n * CONTAINMENT_PERCENT // 100)


class _Partition:
    """Sketches of items of similar size: sorted hashes, their items, and a table that turns most hashes away."""

    def __init__(self, sketches: list[tuple[int, np.ndarray]], least: int):
        self.least = least
        hashes = np.concatenate([h for _, h in sketches])
        order = np.argsort(hashes)
        self.hashes, self.items = hashes[order], np.repeat([i for i, _ in sketches], [len(h) for _, h in sketches])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True


def _index(texts: list[str]) -> list[_Partition]:
    words = Words(*_lowered(pa.array(texts, pa.string())))
    first, hashes = words.windows(SHINGLE_WORDS, words.hashes())
    bounds = np.searchsorted(words.text[first], np.arange(len(texts) + 1))
    partitions = defaultdict(list)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        own = np.unique(hashes[low:high])
        if len(own):
            partitions[len(own).bit_length()].append((i, own[: len(own) - _needed(len(own)) + 1]))
    return [_Partition(sketches, _needed(1 << bits - 1)) for bits, sketches in partitions.items()]


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return _LOWER[data], offsets


def _search(column: pa.Array, partitions: list[_Partition]) -> np.ndarray:
    """Distinct (text, item) pairs that share a sketched shingle."""
    words = Words(*_lowered(column))
    first, hashes = words.windows(SHINGLE_WORDS, words.hashes())
    text = words.text[first]
    length = np.bincount(text, minlength=len(column))
    found = [np.zeros((0, 2), np.int64)]
    for part in partitions:
        some = np.flatnonzero(part.seen[hashes >> np.uint64(44)])
        some = some[length[text[some]] >= part.least]
        low, high = (np.searchsorted(part.hashes, hashes[some], side=s) for s in ("left", "right"))
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        found.append(np.stack([np.repeat(text[some], n), part.items[at]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def leaked_items(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

    Texts without words match nothing.  Items of fewer than five words are
    found only where they are a whole document.  Repeated rows of either table
    give repeated results.
    """
    spark = docs.sparkSession
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double"

    def search(items: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(([i for i, _ in items], [t for _, t in items]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, texts = shared.value
            partitions, known = _index(texts), cache(lambda k: shingles(texts[k]))
            for piece in pieces(batches, "text"):
                rows, last, own = [], -1, set()
                for i, k in _search(piece["text"], partitions).tolist():
                    if i != last:
                        last, own = i, shingles(piece["text"][i].as_py())
                    wanted = known(k)
                    common = len(wanted & own)
                    if common >= _needed(len(wanted)):
                        rows.append((piece["doc_id"][i].as_py(), ids[k], common / len(wanted)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (piece.schema.field("doc_id").type, item_type, pa.float64()))],
                    ["doc_id", "item_id", "containment"],
                )

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    found, block = spark.createDataFrame([], schema), []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == block_items:
            found, block = found.union(search(block)), []
    return found.union(search(block)) if block else found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; rows without an id stay."""
    leaked = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
