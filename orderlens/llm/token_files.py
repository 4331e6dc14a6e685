"""Token files: ids of a whole corpus, compressed by a static range asymmetric numeral system (rANS).

A file is a Parquet table of blocks in ``doc_id`` order.  All blocks share one
frequency table, counted over the corpus and stored beside them.  A block holds
whole documents and can be read alone:

- ``part``, ``block``, ``before``: its place, and the ids before it in its part;
- ``docs``, ``sizes``: its documents and their numbers of ids;
- ``payload``: ``LANES`` interleaved coders' states at every checkpoint, and their common stream;
- ``checksum``: CRC-32 of the ids as little-endian unsigned 32-bit integers.

A checkpoint holds all states and the place in the stream, so the stretches
between checkpoints are decoded side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.shared import pieces, ranges, store, text_bytes
from orderlens.llm.word_tokens import encode_words

#: Frequencies add up to 2 ** SCALE.
SCALE = 20
LANES = 512
#: Ids that each coder handles between two checkpoints.
STRETCH = 128
#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 18

_LOW, _WORD, _SHIFT = np.uint64(1 << 31), np.uint64(32), np.uint64(SCALE)
_HEADER = np.dtype([("ids", "<u8"), ("lanes", "<u4"), ("points", "<u4"), ("words", "<u8")])


class Frequencies:
    """Whole-number frequencies of ids that add up to 2 ** SCALE; an id that occurs has at least 1."""

    def __init__(self, counts: np.ndarray):
        share = np.where(counts > 0, np.maximum(1, counts * float(1 << SCALE) // max(1, counts.sum())), 0).astype(np.int64)
        spare = (1 << SCALE) - int(share.sum())
        while spare and share.any():
            # The most frequent ids give or take what rounding left over.
            most = np.argsort(-share, kind="stable")[: max(1, min(abs(spare), len(share) // 8))]
            step = np.clip(spare // len(most) or np.sign(spare), -(share[most] // 2), None)
            step[np.cumsum(np.abs(step)) > abs(spare)] = 0
            share[most] += step
            spare -= int(step.sum())
        self.size = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(share), dtype=np.uint32), share)


def encode_block(ids: np.ndarray, table: Frequencies) -> bytes:
    """Compress ids.  The coders run backwards, so that the decoder runs forwards."""
    lanes = max(1, min(LANES, -(-len(ids) // 16)))
    state, stream, points, written = np.full(lanes, _LOW), [], [], 0
    steps = -(-len(ids) // lanes)
    for t in range(steps - 1, -1, -1):
        some = ids[t * lanes : (t + 1) * lanes]
        size, x = table.size[some], state[: len(some)]
        full = x >= size << np.uint64(63 - SCALE)
        if full.any():
            stream.append(x[full].astype(np.uint32))
            written += len(stream[-1])
            x = np.where(full, x >> _WORD, x)
        whole = x // size
        state[: len(some)] = (whole << _SHIFT) + x - whole * size + table.start[some]
        if t % STRETCH == 0:
            points.append((written, state.copy()))
    points.reverse()
    return b"".join([
        np.array([(len(ids), lanes, len(points), written)], _HEADER).tobytes(),
        np.array([written - w for w, _ in points], "<u8").tobytes(),
        *(s.astype("<u8").tobytes() for _, s in points),
        *(w.astype("<u4").tobytes() for w in reversed(stream)),
    ])


def decode_block(payload: bytes, table: Frequencies) -> np.ndarray:
    """The ids of a block, all stretches at once."""
    n, lanes, points, words = (int(x) for x in np.frombuffer(payload, _HEADER, 1)[0])
    at = _HEADER.itemsize
    place = np.frombuffer(payload, "<u8", points, at).astype(np.int64)
    state = np.frombuffer(payload, "<u8", points * lanes, at + 8 * points).reshape(points, lanes).astype(np.uint64)
    # One more word than there is, for lanes that have ended.
    stream = np.append(np.frombuffer(payload, "<u4", words, at + 8 * points * (1 + lanes)), np.uint32(0)).astype(np.uint64)
    out = np.empty((points, STRETCH, lanes), np.uint32)
    left = n - (np.arange(points) * STRETCH * lanes)[:, None] - np.arange(lanes)
    for t in range(min(STRETCH, -(-n // lanes))):
        slot = state & np.uint64((1 << SCALE) - 1)
        out[:, t] = found = table.symbol[slot]
        new = table.size[found] * (state >> _SHIFT) + slot - table.start[found]
        low = (new < _LOW) & (left > t * lanes)
        rank = np.cumsum(low, axis=1)
        new[low] = (new[low] << _WORD) | stream[(place[:, None] + rank - 1)[low]]
        place, state = place + rank[:, -1], new
    return out.reshape(-1)[:n]


def id_type(tokenizer: str, end_id: int) -> np.dtype:
    """The narrowest integer type that holds all ids of a vocabulary file."""
    ids = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values()
    return np.dtype("<u2" if max(end_id, *ids) < 1 << 16 else "<u4")


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, kind: np.dtype) -> DataFrame:
    """``doc_id`` and ``ids`` (integers of type ``kind``) with ``end_id`` after each text; null: empty.  See :mod:`orderlens.llm.word_tokens`."""
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 4 << 20):
            ids, sizes = encode_words(*text_bytes(piece["text"]), content.value)
            ends = np.cumsum(sizes + 1)
            data = np.full(ends[-1], end_id, kind)
            data[ranges(ends - sizes - 1, sizes)] = ids
            offsets = np.append(0, kind.itemsize * ends).astype(np.int64)
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([piece["doc_id"], column.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _count(tokens: DataFrame, kind: np.dtype) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for piece in pieces(batches, "ids"):
            own = np.bincount(np.frombuffer(b"".join(piece["ids"].to_pylist()), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _frequencies(counts: DataFrame) -> Frequencies:
    """The shared table; it has one row for each id of the vocabulary at most."""
    rows = counts.collect()
    found = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        found[r["id"]] = r["n"]
    return Frequencies(found)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all texts under ``path``, in ascending ``doc_id`` order (null first; equal ids in any order)."""
    ids_as = id_type(tokenizer, end_id)
    tokens = store(tokenize(docs, tokenizer, end_id, ids_as).select("doc_id", "ids"), "token-ids")
    counts = store(_count(tokens, ids_as), "token-counts")
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    table = docs.sparkSession.sparkContext.broadcast(_frequencies(counts))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, before, number = [], 0, 0, 0
        part = doc_type = None

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), ids_as).astype("<u4")
            row = [part, number, before, [d for d, _ in held], [len(i) // ids_as.itemsize for _, i in held], encode_block(ids, table.value), zlib.crc32(ids)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(doc_type), pa.list_(pa.int64()), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["part", "block", "before", "docs", "sizes", "payload", "checksum"])

        for batch in batches:
            doc_type = batch["doc_id"].type
            for part, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((doc_id, ids))
                count += len(ids) // ids_as.itemsize
                if count >= BLOCK_IDS:
                    yield block()
                    held, count, before, number = [], 0, before + count, number + 1
        if held:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    schema = f"part int, block long, before long, docs array<{kind}>, sizes array<long>, payload binary, checksum long"
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document in the files."""
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each part, so the running total may run in one task.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    blocks = blocks.join(parts, "part").select((F.col("first") + F.col("before")).alias("first"), "docs", "sizes", "payload", "checksum")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = decode_block(batch["payload"][i].as_py(), table.value)
                if zlib.crc32(ids) != batch["checksum"][i].as_py():
                    raise ValueError("a block of token ids is damaged")
                sizes = batch["sizes"][i].values.to_numpy()
                ends = np.cumsum(sizes)
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["docs"][i].values, pa.array(batch["first"][i].as_py() + ends - sizes), pa.array(sizes), column.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
