"""Repeated passages: exact removal of long byte strings that occur more than once.

A corpus is too large for one suffix array, so it is cut by content.  Every
window of ``least`` bytes is filed under one of its own short substrings, its
anchor: the one with the smallest hash.  Equal windows have the same anchor, so
each file can be searched on its own.  Neighbouring windows with one anchor form
a context.  Equal contexts are only counted; the different contexts of an anchor
meet in one enhanced suffix array (:mod:`orderlens.llm.suffixes`).  Where they
are too many for one array, their windows are counted by hash instead.

Substrings that make up a large share of the corpus are chosen as anchors only
for windows that hold nothing else.  Those windows lie inside a common passage,
so their contexts are few, however many documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shared import pieces, range_hashes, ranges, store, text_bytes, with_text_key
from orderlens.llm.suffixes import maximal_repeats

LEAST_BYTES = 400

#: A substring is common if it makes up this share of all, which bounds their number.
COMMON_SHARE = 1 / 20_000

#: Bytes of contexts that go into one suffix array; an anchor's contexts stay together.
ARRAY_BYTES = 1 << 20

#: Anchors with more bytes of different contexts are searched window by window, over many tasks.
ANCHOR_BYTES = 4 << 20

_BUCKET_BITS = 20


def _substrings(data: np.ndarray, size: int) -> np.ndarray:
    at = np.arange(max(0, len(data) - size + 1))
    return range_hashes(data, at, at + size)


def _common_buckets(docs: DataFrame, size: int) -> np.ndarray:
    """Hash buckets that hold more than ``COMMON_SHARE`` of all substrings; a bitmap of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for piece in pieces(batches, "text"):
            found = _substrings(text_bytes(piece["text"])[0], size) >> np.uint64(64 - _BUCKET_BITS)
            counts += np.bincount(found.astype(np.int64), minlength=len(counts))
        # A bucket above the share in the corpus is above it in some partition too.
        large = np.flatnonzero(counts > COMMON_SHARE * counts.sum() / 2)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(large, -1), "n": np.append(counts[large], counts.sum())})

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = store(counts, "substring-counts")
    total = counts.where("bucket = -1").first()
    marks = np.zeros(1 << _BUCKET_BITS, bool)
    if total and total["n"]:
        # At most 2 / COMMON_SHARE rows.
        rows = counts.where((F.col("bucket") >= 0) & (F.col("n") > COMMON_SHARE * total["n"] / 2)).select("bucket").collect()
        marks[[r[0] for r in rows]] = True
    return marks


def _contexts(data: np.ndarray, offsets: np.ndarray, least: int, size: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, first byte and end of every context; windows never cross texts."""
    span = least - size + 1
    hashes = _substrings(data, size)
    # Order: common substrings last, then by hash, then by place.
    rank = (hashes >> np.uint64(1)) | (common[hashes >> np.uint64(64 - _BUCKET_BITS)].astype(np.uint64) << np.uint64(63))
    rank = rank & ~np.uint64(0xFFFFFFFF) | np.arange(len(rank), dtype=np.uint64)
    windows = len(data) - least + 1
    # Smallest of every ``span`` neighbours: the end of one block and the start of the next.
    padded = np.full(-(-len(rank) // span) * span, ~np.uint64(0))
    padded[: len(rank)] = rank
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = np.minimum(back[:windows], ahead[span - 1 : span - 1 + windows]) & np.uint64(0xFFFFFFFF)
    first = np.arange(windows)
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = np.flatnonzero(first + least <= offsets[1:][text])
    new = np.ones(len(inside), bool)
    new[1:] = (chosen[inside][1:] != chosen[inside][:-1]) | (text[inside][1:] != text[inside][:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(inside))[: len(heads)] - 1
    return hashes[chosen[inside[heads]].astype(np.int64)], inside[heads], inside[tails] + least, text[inside[heads]]


def repeated_contexts(docs: DataFrame, least: int = LEAST_BYTES, nested: bool = True, anchor_bytes: int = ANCHOR_BYTES) -> tuple[DataFrame, DataFrame]:
    """All contexts (``key``, ``anchor``, ``context``, ``start``, ``size``) and the repeats found in the different ones.

    Repeats have ``anchor``, ``context``, ``group``, ``start`` and ``size``:
    rows with equal ``group`` are the occurrences of one maximal repeat, as
    places in contexts.  Without ``nested``, each place is given only with its
    longest repeat, which covers the same bytes.  A context that occurs more than once is a repeat of its
    own.  Without ``nested``, contexts of anchors with more than ``anchor_bytes``
    of them have one range each, which covers the same bytes and has no ``group``.
    """
    size = max(1, least // 4)
    common = docs.sparkSession.sparkContext.broadcast(_common_buckets(docs, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece["text"])
            if len(data) >= least:
                anchor, start, end, text = _contexts(data, offsets, least, size, common.value)
                view, digest = memoryview(data.tobytes()), xxhash.xxh3_64_intdigest
                context = np.array([digest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [piece["key"].take(pa.array(text)), *map(pa.array, (anchor.view(np.int64), context.view(np.int64), start - offsets[text], end - start))],
                    ["key", "anchor", "context", "start", "size"],
                )

    # The same columns as in :func:`with_repeats`, so that Spark shuffles the texts once for both joins.
    keyed = with_text_key(docs.select("doc_id", "text"))
    places = store(keyed.select("key", "text").mapInArrow(cut, "key struct<a: long, b: long>, anchor long, context long, start long, size long"), "contexts")
    different = places.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("first"))
    different = store(different, "distinct-contexts")
    several = different.groupBy("anchor").agg(F.count("*").alias("contexts"), F.sum("first.size").alias("bytes")).where("contexts > 1")
    several = store(several.select("anchor", (F.col("bytes") > (2**63 - 1 if nested else anchor_bytes)).alias("large")), "shared-anchors")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = []
            for text, wanted in zip(piece["text"].to_pylist(), piece["wanted"].to_pylist()):
                text = text.encode()
                rows += [(w["anchor"], w["context"], text[w["start"] : w["start"] + w["size"]]) for w in wanted]
            yield pa.RecordBatch.from_pydict(dict(zip(("anchor", "context", "bytes"), map(list, zip(*rows)))))

    def strings(anchors: DataFrame) -> DataFrame:
        wanted = different.join(anchors.select("anchor"), "anchor").select("anchor", "context", "first.*")
        wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "context", "start", "size")).alias("wanted"))
        # Equal texts share a key, so a context may come more than once.
        return keyed.join(wanted, "key").select("doc_id", "text", "wanted").mapInArrow(read, "anchor long, context long, bytes binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, contexts, strings in _whole_anchors(batches):
            rows = [np.zeros((5, 0), np.int64)]
            for size, string, offset in maximal_repeats(strings, least):
                # The repeat's own hash names it, whichever anchor it was found under.
                group = np.uint64(xxhash.xxh3_64_intdigest(strings[string[0]][offset[0] : offset[0] + size])).view(np.int64)
                rows.append(np.stack([anchors[string], contexts[string], np.full(len(string), group), offset, np.full(len(string), size)]))
            found = np.concatenate(rows, axis=1)
            if not nested:
                found = found[:, np.lexsort((-found[4], found[3], found[1], found[0]))]
                found = found[:, np.append(True, (found[[0, 1, 3], 1:] != found[[0, 1, 3], :-1]).any(axis=0))[: found.shape[1]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["anchor", "context", "group", "start", "size"])

    schema = "anchor long, context long, group long, start long, size long"
    repeats = strings(several.where("not large")).repartition("anchor").sortWithinPartitions("anchor", "context").mapInArrow(search, schema)
    whole = different.where("n > 1").select("anchor", "context", F.col("context").alias("group"), F.lit(0).cast("long").alias("start"), "first.size")
    if not several.where("large").isEmpty():
        repeats = repeats.union(_repeated_windows(strings(several.where("large")), least))
    return places, repeats.union(whole)


def _repeated_windows(contexts: DataFrame, least: int) -> DataFrame:
    """For each context, the range covered by windows of ``least`` bytes that occur in it or others more than once.

    All windows of a context hold its anchor, so those found twice cover one range.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for piece in pieces(batches, "bytes"):
            strings = piece["bytes"].to_pylist()
            count = np.array([len(s) - least + 1 for s in strings], np.int64)
            hashes = np.frombuffer(b"".join(digest(s[i : i + least]) for s, n in zip(strings, count.tolist()) for i in range(n)), np.int64).reshape(-1, 2)
            row = pa.array(np.repeat(np.arange(len(strings)), count))
            columns = [piece["anchor"].take(row), piece["context"].take(row), *map(pa.array, (ranges(np.zeros(len(count), np.int64), count), hashes[:, 0].copy(), hashes[:, 1].copy()))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "context", "start", "high", "low"])

    contexts = store(contexts.dropDuplicates(["anchor", "context"]), "large-anchors")
    windows = contexts.mapInArrow(cut, "anchor long, context long, start long, high long, low long")
    twice = windows.groupBy("high", "low").agg(F.count("*").alias("n")).where("n > 1").select("high", "low")
    covered = windows.join(twice, ["high", "low"]).groupBy("anchor", "context").agg(F.min("start").alias("start"), F.max("start").alias("last"))
    return covered.select("anchor", "context", F.lit(None).cast("long").alias("group"), "start", (F.col("last") - F.col("start") + least).alias("size"))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Distinct contexts in groups of about ``ARRAY_BYTES``, cut only between anchors."""
    rows: list[tuple[int, int, bytes]] = []
    held = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[:2] == rows[-1][:2]:
                continue
            if held >= ARRAY_BYTES and row[0] != rows[-1][0]:
                yield np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows]
                rows, held = [], 0
            rows.append(row)
            held += len(row[2])
    if rows:
        yield np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows]


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Union of ranges; ranges that touch are one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def with_repeats(docs: DataFrame, use: Callable[[object, bytes, list[tuple[int, int]]], tuple], schema: str, least: int = LEAST_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """``use(doc_id, text, spans)`` for every document, as rows of ``schema``.

    ``spans`` are the byte ranges covered by strings of ``least`` bytes that
    start anywhere else in the corpus too, the same text included, in order and
    merged.  A null text is empty.  Repeated rows are copies of each other, so
    all of their text is repeated if it has ``least`` bytes.
    """
    places, repeats = repeated_contexts(docs, least, nested=False, anchor_bytes=anchor_bytes)
    spans = repeats.groupBy("anchor", "context").agg(F.collect_set(F.struct("start", F.expr("start + size").alias("end"))).alias("found"))
    spans = places.select("key", "anchor", "context", F.col("start").alias("at")).join(spans, ["anchor", "context"])
    spans = spans.select("key", F.explode("found").alias("f"), "at").select("key", F.struct((F.col("at") + F.col("f.start")).alias("start"), (F.col("at") + F.col("f.end")).alias("end")).alias("span"))
    spans = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = [use(i, (t or "").encode(), _merged(s)) for i, t, s in zip(*(piece[c].to_pylist() for c in ("doc_id", "text", "spans")))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    arrow = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    return with_text_key(docs.select("doc_id", "text")).join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(run, schema)


def removal_summary(docs: DataFrame, least: int = LEAST_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of the bytes outside repeats."""

    def summary(doc_id: object, text: bytes, spans: list[tuple[int, int]]) -> tuple:
        edges = [0, *(x for span in spans for x in span), len(text)]
        kept = hashlib.sha256(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return doc_id, len(text), sum(b - a for a, b in spans), len(spans), kept.hexdigest()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_repeats(docs, summary, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string", least, anchor_bytes)
