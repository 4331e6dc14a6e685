"""Tables, intermediate storage and array views of text shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

import orderlens
from orderlens.config import shared_dir

#: Bytes of text turned into arrays at once; the arrays take about 60 times as much memory.
PIECE_BYTES = 1 << 20

#: White space between words: space and the control characters tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"


#: Bytes that Spark hands to a Python worker at once.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Bound the memory of Python workers, and let those on this machine import this package wherever the session was started."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(orderlens.__file__).parents[1]))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    prepare(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def schema_with(df: DataFrame, column: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(column, kind)])


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the folder that all executors share (``spark.checkpoint.dir``)."""
    root = shared_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither recompute it nor depend on any executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Equal texts share their ``key``, so copies are described once.  It is 128 bits wide."""
    return docs.withColumn("key", F.struct(F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b")))


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds at most ``limit`` bytes; a longer value comes alone."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values in a row, and where each value starts (one more entry than values). Null: empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not data or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sections(data: np.ndarray, offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start and end of stretches of about ``limit`` bytes that end before a space, and where each text starts in them."""
    start = 0
    while start < len(data):
        end = min(start + limit, len(data))
        while end < len(data) and data[end] != 0x20:
            end += 1
        yield start, end, np.clip(offsets, start, end) - start
        start = end


_SOLID = np.ones(256, bool)
_SOLID[list(SPACES)] = False


class Words:
    """The words of many texts as arrays: byte range, text number and 64-bit hash of each.

    ``kind`` tells which bytes belong to words; by default all but white space.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = _SOLID):
        self.data, self.offsets = data, offsets
        self.solid = solid = kind[data]
        first, last = solid.copy(), solid.copy()
        if len(data):
            first[1:] &= ~solid[:-1]
            last[:-1] &= ~solid[1:]
            filled = offsets[:-1] < offsets[1:]
            heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
            first[heads], last[tails] = solid[heads], solid[tails]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Number of the text that each word is in, and where each text's words start.
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        self.bounds = np.searchsorted(self.start, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)

    def windows(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words; a shorter text with words is one run of its own."""
        n = len(hashes)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        left = self.bounds[1:][self.text] - np.arange(n)
        first = np.flatnonzero((left >= size) | ((self.counts()[self.text] < size) & (np.arange(n) == self.bounds[:-1][self.text])))
        total = np.zeros(len(first), np.uint64)
        for i in range(size):
            inside = i < left[first]
            total = total * _STEP + np.where(inside, hashes[np.minimum(first + i, n - 1)], _STEP)
        return first, mix(total)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each range, one after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def sums(values: np.ndarray, counts: Iterable[int]) -> np.ndarray:
    """Sums of consecutive groups of values, given the groups' sizes; an empty group's is 0."""
    totals = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(totals[np.append(0, np.cumsum(list(counts), dtype=np.int64))])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, and the number of each key's among them."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) <= n:
        for k, base in enumerate((_BASE, _BACK)):
            table = np.full(max(n, PIECE_BYTES) + 1, base, np.uint64)
            table[0] = 1
            _POWERS[k] = np.multiply.accumulate(table)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of byte ranges; equal bytes hash alike wherever they stand."""
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
