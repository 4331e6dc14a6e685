"""Pack documents into sequences of a fixed length, so that training wastes few places.

Only lengths decide where documents go, so the plan is made on the number of
pieces of each length, which is a table of at most ``capacity`` rows however
large the corpus:

1. Martello-Toth reduction: from the longest down, a piece is fixed together
   with one or two others if no other choice could save a sequence.
2. Best fit for what remains: the next longest piece goes where it leaves the
   least room.

Spark then numbers the pieces of each length and gives each its place in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.llm.shared import pieces as cut_batches
from orderlens.llm.shared import ranges, store, text_bytes
from orderlens.llm.word_tokens import encode_words


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each text's token ids and ``end_id``, cut into pieces of ``capacity`` ids; the last piece may be shorter.

    ``tokenizer`` is the path of the vocabulary file (see :mod:`orderlens.llm.word_tokens`).  Gives ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).  A null or empty text is one piece with only the end id; repeated rows each have their pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, "text", 4 << 20):
            ids, sizes = encode_words(*text_bytes(batch["text"]), content.value)
            sizes += 1
            ends = np.cumsum(sizes)
            data = np.full(ends[-1], end_id, "<u4")
            data[ranges(ends - sizes, sizes - 1)] = ids
            parts = -(-sizes // capacity)
            doc, piece = np.repeat(np.arange(len(sizes)), parts), ranges(np.zeros(len(parts), np.int64), parts)
            length = np.minimum(capacity, sizes[doc] - piece * capacity)
            offsets = pa.py_buffer(np.append(0, 4 * np.cumsum(length)))
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, offsets, pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), column.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Plan:
    """Where the pieces of each length go, for ``counts[length]`` pieces.

    A row of ``rows`` takes the next pieces of one length: ``each`` of them into every one of some neighbouring
    sequences from ``sequence`` on, starting ``offset`` ids into each.  ``first`` is the number of its first piece.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.sequences, self.rows = capacity, 0, []
        self.left = [int(n) for n in counts]
        self.first = [0] * len(self.left)
        # Bit i stands for length i, which finds the nearest length in one step.
        self.lengths = sum(1 << i for i, n in enumerate(self.left) if n)
        while self._fix_dominating_sets():
            pass
        self.fixed = self.sequences
        self._best_fit()

    def _put(self, length: int, each: int, sequences: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.first[length], each, sequence, offset))
        self.first[length] += each * sequences
        self.left[length] -= each * sequences
        if not self.left[length]:
            self.lengths &= ~(1 << length)

    def _fix(self, *lengths: int) -> None:
        """Give as many sets of these lengths as there are a sequence each."""
        n = min(self.left[x] // lengths.count(x) for x in lengths)
        offset = 0
        for length in lengths:
            self._put(length, 1, n, self.sequences, offset)
            offset += length
        self.sequences += n

    def _fix_dominating_sets(self) -> bool:
        """One pass of the reduction, longest first; whether it fixed anything."""
        before = self.sequences
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                found = self._dominating_set(length)
                if not found:
                    break
                self._fix(*found)
        return self.sequences > before

    def _dominating_set(self, length: int) -> tuple[int, ...]:
        """A set with ``length`` that can replace any other set with it, as each of the other's pieces, or two
        together, fit in the place of one of its own; empty if there may be none."""
        room = self.capacity - length
        others = self.lengths if self.left[length] > 1 else self.lengths & ~(1 << length)
        partner = (others & ((2 << room) - 1)).bit_length() - 1
        if partner < 1:
            return (length,)
        small = self._smallest(others, length, 3)
        if partner == room or sum(small[:2]) > room or len(small) < 2:
            return length, partner
        if len(small) == 3 and sum(small) <= room:
            return ()
        # At most two more pieces fit.
        if partner >= self._best_pair(others, length, room):
            return length, partner
        rest = others
        if self.left[partner] - (partner == length) < 2:
            rest &= ~(1 << partner)
        third = (rest & ((2 << (room - partner)) - 1)).bit_length() - 1
        if third > 0:
            larger = self._smallest(others >> (third + 1) << (third + 1), length, 2)
            if len(larger) < 2 or sum(larger) > room:
                return length, partner, third
        return ()

    def _smallest(self, lengths: int, taken: int, n: int) -> list[int]:
        """The ``n`` shortest pieces of some lengths, without one piece of length ``taken``."""
        out: list[int] = []
        while lengths and len(out) < n:
            length = (lengths & -lengths).bit_length() - 1
            out += [length] * min(n - len(out), self.left[length] - (length == taken))
            lengths &= lengths - 1
        return out

    def _best_pair(self, lengths: int, taken: int, room: int) -> int:
        """The largest sum of two further pieces that fit in ``room`` together."""
        best = 0
        for a in range(1, room):
            if lengths >> a & 1:
                rest = lengths if self.left[a] - (a == taken) > 1 else lengths & ~(1 << a)
                b = (rest & ((2 << min(a, room - a)) - 1)).bit_length() - 1
                best = max(best, a + b if b > 0 else 0)
        return best

    def _best_fit(self) -> None:
        """Longest first, each piece into the sequence with the least room that holds it."""
        spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms = 0
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                fitting = rooms >> length << length
                if fitting:
                    room = (fitting & -fitting).bit_length() - 1
                    sequence, n = spaces[room].pop()
                else:
                    room = self.capacity
                    sequence, n = self.sequences, -(-self.left[length] // (room // length))
                    self.sequences += n
                each = min(room // length, self.left[length])
                used = min(n, self.left[length] // each)
                self._put(length, each, used, sequence, self.capacity - room)
                if used < n:
                    spaces[room].append((sequence + used, n - used))
                spaces[room - each * length].append((sequence, used))
                rooms |= 1 << (room - each * length) | 1 << room
                if not spaces[room]:
                    rooms &= ~(1 << room)

    def arrays(self) -> np.ndarray:
        """``rows`` by length and first piece, one column after the other."""
        return np.array(sorted(self.rows), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``: the pieces of a sequence follow each other from 0 on.

    ``pieces`` has ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and any other columns, but for these two names.
    Repeated rows each get a place; an empty table stays empty.
    """
    names = pieces.columns
    # The partition that stores a piece splits a common length into parts that one task can number.
    rows = store(pieces.select(F.struct("*").alias("row"), F.col("length"), F.spark_partition_id().alias("part")), "pieces")
    parts = store(rows.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = parts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(Plan(counts, capacity).arrays())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, each, sequence, offset = plan.value
        bounds = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "number"))
            at = np.empty(len(length), np.int64)
            for one in np.unique(length):
                own = length == one
                at[own] = bounds[one] + np.searchsorted(first[bounds[one] : bounds[one + 1]], number[own], side="right") - 1
            turn, k = np.divmod(number - first[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*batch["row"].flatten(), pa.array(sequence[at] + turn), pa.array(offset[at] + k * length)], [*names, "sequence_id", "offset"]
            )

    order = Window.partitionBy("length", "part").orderBy("row.doc_id", "row.piece")
    numbered = rows.withColumn("number", F.row_number().over(order)).join(before, ["length", "part"])
    numbered = numbered.select("row", "length", (F.col("before") + F.col("number") - 1).alias("number"))
    places = [StructField(name, LongType()) for name in ("sequence_id", "offset")]
    return numbered.mapInArrow(place, StructType([*pieces.schema.fields, *places]))
