"""Line deduplication: an exact set-similarity join over all lines of a corpus.

A line is the set of its words.  A later line is removed if an earlier one has a
Jaccard similarity of at least 0.8 with it; documents are ordered by ``doc_id``.
Words are ordered by rarity.  Two similar lines must then share a word among
their first few, so lines meet only under those words.  There, lengths, places
of the shared word and a sketch of 16 small word counts turn most pairs away.  Only lines
with a candidate left are read again and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.memory import Numbers, release
from orderlens.llm.shared import Words, mix, pieces, ranges, store, text_bytes

#: Least similarity: NUMERATOR / DENOMINATOR.
NUMERATOR, DENOMINATOR = 4, 5

#: Words are counted in this many hash buckets; the table has a fixed size.
BUCKET_BITS = 18

#: Lines that meet in one group.  Words that may have more are split into parts, and every two parts meet.
GROUP_LINES = 20_000

#: Sets of words that a task remembers before it starts anew; a forgotten one only costs further records.
SEEN_SETS = 2_000_000

_RECORD = "word long, doc_id {0}, text_hash long, line int, size int, place int, sketch long, set_hash long"
_NAMES = ["word", "doc_id", "text_hash", "line", "size", "place", "sketch", "set_hash"]


def _overlap(total: np.ndarray | int) -> np.ndarray | int:
    """Least number of common words for two similar sets with ``total`` words together."""
    return -(-total * NUMERATOR // (NUMERATOR + DENOMINATOR))


_NIBBLES = np.uint64(0x1111111111111111)
_HIGH = _NIBBLES << np.uint64(3)
_PAIRS = np.uint64(0x0F0F0F0F0F0F0F0F)


def _sketches(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """For each line, its number of words in each of 16 hash buckets, modulo 16, in four bits each."""
    counts = np.bincount(line * 16 + (hashes & np.uint64(15)).astype(np.int64), minlength=16 * lines).reshape(-1, 16) & 15
    return np.bitwise_or.reduce(counts.astype(np.uint64) << np.arange(0, 64, 4, dtype=np.uint64), axis=1)


def _least_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At least so many words are in only one of two lines: the sum of the distances between their counts, round the circle of 16."""
    gap = ((a | _HIGH) - (b & ~_HIGH)) ^ ((a ^ ~b) & _HIGH)
    back = (gap >> np.uint64(3)) & _NIBBLES
    gap = (gap ^ (back * np.uint64(15))) + back
    return ((((gap & _PAIRS) + ((gap >> np.uint64(4)) & _PAIRS)) * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int64)


def _line_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the number of its line among all texts' lines; for each text, the number of its first line."""
    breaks = np.flatnonzero(words.data == 10)
    numbers = np.searchsorted(breaks, words.start) + words.text
    return numbers, np.searchsorted(breaks, words.offsets[:-1]) + np.arange(len(words.offsets) - 1)


def word_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of words in the corpus by the top bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for piece in pieces(batches, "text"):
            total += np.bincount((Words(*text_bytes(piece["text"])).hashes() >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"part": np.arange(64), "counts": [c.tobytes() for c in np.split(total, 64)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int64()), "counts": pa.array([c.tobytes() for c in totals.values()], pa.binary())})

    schema = "part long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).orderBy("part").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]) if rows else np.zeros(1 << BUCKET_BITS, np.int64)


def _records(piece: pa.RecordBatch, counts: np.ndarray, seen: Numbers) -> pa.RecordBatch:
    """One record for each rare word that a line may meet others under.

    A set of words met before in the same task gives a single record of size 0:
    the line is a copy, and need not meet others.
    """
    words = Words(*text_bytes(piece["text"]))
    line, first = _line_words(words)
    hashes = words.hashes()
    number = counts[hashes >> np.uint64(64 - BUCKET_BITS)]
    rarity = np.frexp(number.astype(float))[1].astype(np.uint64)
    # Rarest first, then by hash: the same order in every line.
    order = np.lexsort((rarity << np.uint64(58) | hashes >> np.uint64(6), line)) if len(line) else np.zeros(0, np.int64)
    line, hashes, number, text = line[order], hashes[order], number[order], words.text[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    line, hashes, number, text = line[new], hashes[new], number[new], text[new]
    head = np.flatnonzero(np.append(True, line[1:] != line[:-1])[: len(line)])
    size = np.diff(np.append(head, len(line)))
    if not len(head):
        head = size = np.zeros(0, np.int64)
        sets = sketch = np.zeros(0, np.uint64)
    else:
        sets = np.add.reduceat(mix(hashes + np.uint64(1)), head)
        sketch = _sketches(hashes, np.repeat(np.arange(len(head)), size), len(head))
    if seen.count > SEEN_SETS:
        seen.forget()
    known = seen.find(sets) >= 0
    fresh, at = np.unique(sets, return_index=True)
    copy = np.ones(len(head), bool)
    copy[at] = known[at]
    seen.add(fresh[~known[at]])
    # A line of n words shares one of its first n - ceil(0.8 n) + 1 with every similar line.
    prefix = np.where(copy, 1, size - -(-size * NUMERATOR // DENOMINATOR) + 1)
    owner, at = np.repeat(np.arange(len(head)), prefix), ranges(head, prefix)
    parts = np.where(copy[owner], 1, -(-number[at] // GROUP_LINES)).astype(np.int64)
    part = (sets[owner] % np.maximum(parts, 1).astype(np.uint64)).astype(np.int64)
    other = ranges(np.zeros(len(parts), np.int64), parts)
    part, owner, at, many = (np.repeat(x, parts) for x in (part, owner, at, parts))
    meeting = np.where(many > 1, np.minimum(part, other) * many + np.maximum(part, other), 0)
    key = np.where(copy[owner], sets[owner] + owner.astype(np.uint64), mix(hashes[at] + meeting.astype(np.uint64)))
    rows = pa.array(text[head][owner])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key.view(np.int64)), piece["doc_id"].take(rows), piece["text_hash"].take(rows),
            pa.array((line[head] - first[text[head]])[owner].astype(np.int32)), pa.array(np.where(copy, 0, size)[owner].astype(np.int32)),
            pa.array((at - head[owner]).astype(np.int32)), pa.array(sketch[owner].view(np.int64)), pa.array(sets[owner].view(np.int64)),
        ],
        _NAMES,
    )


def _candidates(word: np.ndarray, size: np.ndarray, place: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Marks lines that may be similar to another under the same word."""
    marks = np.zeros(len(word), bool)
    last = np.searchsorted(word, word, side="right")
    step, left = 1, np.arange(len(word))
    while len(left := left[left + step < last[left]]):
        right = left + step
        need = _overlap(size[left] + size[right])
        good = np.flatnonzero(np.minimum(size[left] - place[left], size[right] - place[right]) >= need)
        a, b = left[good], right[good]
        close = _least_difference(sketch[a], sketch[b]) <= size[a] + size[b] - 2 * need[good]
        marks[a[close]] = marks[b[close]] = True
        step += 1
    return marks


def _groups(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables cut only where the first column changes."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        word = batch.column(0).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(word[1:] != word[:-1]) + 1
        if sum(map(len, kept)) >= rows and len(cut):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut[-1])])
            kept = [batch.slice(cut[-1])]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _same_as_before(columns: list[pa.ChunkedArray]) -> np.ndarray:
    """Marks rows that equal the row before them in all columns."""
    same = np.zeros(len(columns[0]), bool)
    if len(same) > 1:
        same[1:] = np.logical_and.reduce([pa.compute.equal(c[1:], c[:-1]).to_numpy() for c in columns])
    return same


def _without_repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, ordered by ``doc_id`` and ``text_hash``, each pair of them once."""
    last = None
    for batch in batches:
        same = _same_as_before([pa.chunked_array([batch[c]]) for c in ("doc_id", "text_hash")])
        if len(same):
            same[0] = (batch["doc_id"][0].as_py(), batch["text_hash"][0].as_py()) == last
            last = batch["doc_id"][-1].as_py(), batch["text_hash"][-1].as_py()
        yield batch.filter(pa.array(~same)) if same.any() else batch


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``line`` (from 0) of every line that an earlier one is similar to.

    Lines without words never match, and neither do those of rows without an id.
    Rows with equal ``doc_id`` and text are one document, which is never its own
    earlier match: what is listed for it holds for each of its rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    counts = docs.sparkSession.sparkContext.broadcast(word_counts(docs))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        seen = Numbers()
        for piece in pieces(_without_repeated_rows(batches), "text"):
            # Copies are told by order, so a task's rows are taken in the order that all lines have.
            yield _records(piece, counts.value, seen)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            word, size, place, sketch, sets = (table[c].to_numpy() for c in ("word", "size", "place", "sketch", "set_hash"))
            # Rows of one word and set stand together, the earliest first.
            again = np.append(False, (word[1:] == word[:-1]) & (sets[1:] == sets[:-1]))[: len(word)]
            rest = np.flatnonzero(~again & (size > 0))
            # The same line comes once from every task that read a row of its document.
            same = again & _same_as_before([table[c] for c in ("doc_id", "text_hash", "line")])
            # Equal sets meet under each of their rare words; the first is enough to tell.
            copy = (size == 0) | again & ~same & (place == 0)
            close = rest[_candidates(word[rest], size[rest].astype(np.int64), place[rest], sketch[rest].view(np.uint64))]
            rows = pa.array(np.concatenate([np.flatnonzero(copy), close]))
            out = table.select(["word", "doc_id", "text_hash", "line"]).take(rows)
            yield from out.append_column("copy", pa.array(np.arange(len(rows)) < copy.sum())).to_batches()

    records = docs.sortWithinPartitions("doc_id", "text_hash").mapInArrow(emit, _RECORD.format(kind))
    records = records.repartition("word").sortWithinPartitions("word", "set_hash", "doc_id", "text_hash", "line")
    found = store(records.mapInArrow(meet, f"word long, doc_id {kind}, text_hash long, line int, copy boolean"), "line-candidates")
    copies = found.where("copy").select("doc_id", "text_hash", "line")
    # Copies are settled; of the others, the lines' words are fetched.
    wanted = found.where("not copy").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("line", "word")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = []
            for doc_id, text_hash, text, wanted in zip(*(c.to_pylist() for c in piece.columns)):
                lines = text.split("\n")
                rows += [(w["word"], doc_id, text_hash, w["line"], lines[w["line"]]) for w in wanted]
            types = (pa.int64(), piece.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["word", "doc_id", "text_hash", "line", "content"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 20_000):
            last, earlier, rows = None, [], []
            same = _same_as_before([table[c] for c in ("word", "doc_id", "text_hash", "line")]).tolist()
            for i, (word, content) in enumerate(zip(table["word"].to_pylist(), table["content"].to_pylist())):
                if same[i]:
                    continue
                if word != last:
                    last, earlier = word, []
                own = frozenset(content.encode().split())
                if any(len(own & e) >= _overlap(len(own) + len(e)) for e in earlier):
                    rows.append(i)
                earlier.append(own)
            yield from table.select(["doc_id", "text_hash", "line"]).take(pa.array(rows, pa.int64())).to_batches()

    place = f"doc_id {kind}, text_hash long, line int"
    texts = docs.join(wanted, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "wanted")
    similar = texts.mapInArrow(fetch, f"word long, {place}, content string").repartition("word")
    similar = similar.sortWithinPartitions("word", "doc_id", "text_hash", "line").mapInArrow(verify, place)
    return copies.union(similar).distinct()


def _with_removed(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """``keyed``, which has the ``doc_id`` and ``text_hash`` of ``docs``, with the numbers of the ``removed`` lines."""
    removed = repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("line")).alias("removed"))
    return keyed.join(removed, ["doc_id", "text_hash"], "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))


def line_summary(docs: DataFrame) -> DataFrame:
    """Per document: ``n_lines``, ``n_removed`` and the numbers of the ``removed`` lines; a null text has no lines."""
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).cast("long")
    # Lines are counted before the join, so it moves no texts.
    rows = _with_removed(docs, docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("n_lines")))
    return rows.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones.  A document may end up empty; all other columns stay as they are.

    Repeated rows of a document stay, each with the same text left.
    """
    kept = F.filter(F.split("row.text", "\n", -1), lambda x, i: ~F.array_contains("removed", i))
    text = F.when(F.size("removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    # Rows travel whole, so their columns may have any names.
    rows = _with_removed(docs, docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
