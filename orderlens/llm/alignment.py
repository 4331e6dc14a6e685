"""Align the tokens of two tokenizers over the same texts, and find which token ids go together in a corpus.

Both sides' tokens cover the same bytes.  A document's tokens are cut into
groups wherever a token of each side ends at the same byte.  All tokens of one
side in a group are linked with all of the other side.  How many documents link
two ids tells which id of one vocabulary stands for which of the other.

Documents are handled in blocks, one for each batch of a task.  A block names
each pair of ids once, so counting pairs over the corpus and looking the counts
up again moves far fewer rows than there are links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.memory import Lists, Numbers, hold, release
from orderlens.llm.shared import distinct, mix, pieces, range_hashes, ranges, store, sums, text_bytes

#: Bytes of text in a block (a longer text is a block of its own), and bytes aligned at once.
BLOCK, SECTION = 2 << 20, 1 << 19

#: A worker forgets all words once it remembers this many, and encodes so many at once.
REMEMBERED, ENCODED = 500_000, 10_000


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Worker:
    """Both tokenizers, and the tokens of the words seen so far."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a, self.b = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        symbols = _byte_symbols()
        a = {i: bytes(map(symbols.get, t)) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(b)]
        self.bytes = [a.get(i, b"") for i in range(max(a) + 1)], b
        self.lengths = [np.array([*map(len, x)], np.int64) for x in self.bytes]
        self.blank = self.b.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.same = Numbers(), (Lists(), Lists()), np.zeros(0, bool)

    def learn(self, words: list[bytes]) -> None:
        """Encode words that begin with a space."""
        for at in range(0, len(words), ENCODED):
            self._learn(words[at : at + ENCODED])

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # The model adds the first space, but to an empty text.
        b = [ids or [self.blank] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        for known, lists in zip(self.ids, (a, b)):
            known.add(np.array([i for ids in lists for i in ids], np.int64), np.array([*map(len, lists)], np.int64))
        same = [all(b"".join([names[i] for i in ids]) == w for names, ids in zip(self.bytes, both)) for w, *both in zip(words, a, b)]
        self.same = np.append(self.same, np.array(same, bool))


def _worker(byte_tokenizer: str, piece_model: bytes) -> _Worker:
    return hold((byte_tokenizer, piece_model), lambda: _Worker(byte_tokenizer, piece_model))


def _words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts may be cut: at a space after a character that is no white space.  No token of either side spans such a place."""
    cut = data == 0x20
    cut[1:] &= data[:-1] > 0x20
    # White space beyond ASCII begins with one of these bytes, so a space after any character like that is left alone.
    cut[2:] &= (data[:-2] != 0xC2) | (data[1:-1] < 0x80)
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def _begins_group(a: pd.DataFrame, b: pd.DataFrame) -> list[np.ndarray]:
    """For each token of either side, whether a token of the other side begins at the same byte.

    ``a`` and ``b`` have the tokens' documents ``doc`` and first bytes ``at``, both ascending.  The token of the other
    side that covers a token's start overlaps it; these pairs of both directions are all overlaps.
    """
    return [pd.merge_asof(x, y.assign(cover=y["at"]), on="at", by="doc")["cover"].to_numpy() == x["at"].to_numpy() for x, y in ((a, b), (b, a))]


class _Groups:
    """Groups of tokens: ids of both sides one after the other, each group's number of them, and its document."""

    def __init__(self, doc: np.ndarray, ids: list[np.ndarray], sizes: list[np.ndarray]):
        self.doc, self.ids, self.sizes = doc, ids, sizes
        self.starts = [np.cumsum(n) - n for n in sizes]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct group stands, and the number of each group's among them."""
        a, b = (range_hashes(i, s, s + n) for i, s, n in zip(self.ids, self.starts, self.sizes))
        return distinct(mix(a * np.uint64(3) + b))

    def names(self, at: np.ndarray) -> np.ndarray:
        sides = [i[ranges(s[at], n[at])].astype(str).tolist() for i, s, n in zip(self.ids, self.starts, self.sizes)]
        ends = [np.cumsum(n[at]).tolist() for n in self.sizes]
        begin, out = (0, 0), np.empty(len(at), object)
        for k, end in enumerate(zip(*ends)):
            out[k] = "|".join(",".join(side[x:y]) for side, x, y in zip(sides, begin, end))
            begin = end
        return out

    def links(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of ids (first side's times 2 ** 32, plus the other's) of some groups, and each group's number of them."""
        a, b = (n[at] for n in self.sizes)
        k, group = ranges(np.zeros(len(at), np.int64), a * b), np.repeat(np.arange(len(at)), a * b)
        first = self.ids[0][self.starts[0][at][group] + k // b[group]].astype(np.int64)
        return (first << 32) + self.ids[1][self.starts[1][at][group] + k % b[group]], a * b


def _align(data: np.ndarray, offsets: np.ndarray, worker: _Worker) -> _Groups:
    """The groups of all texts; a text that a tokenizer changes has none."""
    if worker.numbers.count > REMEMBERED:
        worker.forget()
    start = _words(data, offsets)
    end = np.append(start[1:], len(data))[: len(start)]
    doc = np.searchsorted(offsets, start, side="right") - 1
    parts = np.split(np.arange(len(start)), np.flatnonzero(np.diff(start // SECTION)) + 1)
    number = np.zeros(len(start), np.int64)
    for part in parts:
        if len(part):
            base = start[part[0]]
            some = data[base : end[part[-1]]]
            hashes = range_hashes(some, start[part] - base, end[part] - base)
            new = np.flatnonzero(worker.numbers.find(hashes) < 0)
            fresh, at = np.unique(hashes[new], return_index=True)
            text = some.tobytes()
            worker.numbers.add(fresh)
            worker.learn([text[start[i] - base : end[i] - base] for i in part[new[at]]])
            number[part] = worker.numbers.find(hashes)
    changed = np.zeros(len(offsets), bool)
    changed[doc[~worker.same[number]]] = True
    found = [(np.zeros(0, np.int64), *[np.zeros(0, np.int64)] * 4)]
    for part in parts:
        part = part[~changed[doc[part]]]
        if not len(part):
            continue
        ids = [known.get(number[part]) for known in worker.ids]
        size = [lengths[i] for lengths, i in zip(worker.lengths, ids)]
        tokens = [pd.DataFrame({"doc": np.repeat(doc[part], known.sizes(number[part])), "at": np.cumsum(n) - n}) for known, n in zip(worker.ids, size)]
        first = [np.flatnonzero(f) for f in _begins_group(*tokens)]
        found.append((tokens[0]["doc"].to_numpy()[first[0]], *ids, *(np.diff(np.append(f, len(i))) for f, i in zip(first, ids))))
        del size, tokens, first
    doc, a, b, n_a, n_b = map(np.concatenate, zip(*found))
    return _Groups(doc, [a, b], [n_a, n_b])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, digest: bool = False) -> DataFrame:
    """Blocks of aligned documents, stored; see :func:`aligned_documents`, :func:`linked_ids` and :func:`link_counts`.

    ``byte_tokenizer`` and ``piece_model`` are the paths of a byte-level vocabulary and a sentencepiece model, sides a
    and b.  Both read a space and the text, and take special tokens in it as text.  A null or empty text, and one that
    a tokenizer changes, has no tokens.  With ``digest``, documents keep a SHA-256 of their groups, which is far shorter.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = context.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = _worker(*files.value)
        for batch in pieces(batches, "text", BLOCK):
            texts, offsets = text_bytes(batch["text"])
            full = np.diff(offsets) > 0
            spaced = offsets + np.append(0, np.cumsum(full))
            data = np.full(spaced[-1], 0x20, np.uint8)
            data[ranges(spaced[:-1] + full, np.diff(offsets))] = texts
            groups = _align(data, spaced, worker)
            n = len(batch)
            at, number = groups.distinct()
            links, sizes = groups.links(at)
            pairs, link = np.unique(links, return_inverse=True)
            # Each document's distinct groups, then its distinct pairs.
            key, times = np.unique(groups.doc * max(1, len(at)) + number, return_counts=True)
            doc, group = np.divmod(key, max(1, len(at)))
            key = np.repeat(doc, sizes[group]) * max(1, len(pairs)) + link[ranges((np.cumsum(sizes) - sizes)[group], sizes[group])]
            order = np.argsort(key)
            first = np.flatnonzero(np.append(True, np.diff(key[order]) > 0)[: len(key)])
            times = np.add.reduceat(np.repeat(times, sizes[group])[order], first) if len(first) else first
            doc, pair = np.divmod(key[order][first], max(1, len(pairs)))
            held = np.bincount(doc, minlength=n)

            names, bounds = groups.names(at), np.searchsorted(groups.doc, np.arange(n + 1))
            texts = [";".join(names[number[x:y]]) for x, y in zip(bounds, bounds[1:])]
            if digest:
                texts = [t and hashlib.sha256(t.encode()).hexdigest() for t in texts]
            per_doc = np.diff(bounds)
            columns = {
                "doc_id": batch["doc_id"],
                "n_a": pa.array(sums(groups.sizes[0], per_doc)),
                "n_b": pa.array(sums(groups.sizes[1], per_doc)),
                "n_groups": pa.array(per_doc),
                "n_links": pa.array(sums(times, held)),
                "groups": pa.array(texts, pa.string()),
                "pairs": _lists(pair.astype(np.int32), held),
                "times": _lists(times.astype(np.int64), held),
            }
            rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
            lists = [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), np.bincount(pair, minlength=len(pairs)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows), *(_lists(x, np.array([len(pairs)])) for x in lists)], ["docs", "a", "b", "n"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    row = f"doc_id: {kind}, n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, pairs: array<int>, times: array<long>"
    blocks = docs.select("doc_id", "text").mapInArrow(run, f"docs array<struct<{row}>>, a array<int>, b array<int>, n array<long>")
    return store(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")


def aligned_documents(blocks: DataFrame) -> DataFrame:
    """``doc_id``, numbers of tokens, groups and links, and ``groups`` (``a1,a2|b1;a3|b2``: each group's ids of both sides)."""
    return blocks.select(F.inline("docs")).drop("pairs", "times")


def linked_ids(blocks: DataFrame) -> DataFrame:
    """For ids ``a`` and ``b`` that any document links, the number of such ``documents``, and whether it is the highest of ``a``."""
    pairs = blocks.select(F.inline(F.arrays_zip("a", "b", "n"))).groupBy("a", "b").agg(F.sum("n").alias("documents"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def link_counts(blocks: DataFrame) -> DataFrame:
    """:func:`aligned_documents` with ``n_best``, links to the id that most documents link with the same a, and
    ``count_sum``, the :func:`linked_ids` documents of all links."""
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b")).alias("at", "pair")).select("block", "at", "pair.*")
    found = pairs.join(linked_ids(blocks), ["a", "b"]).groupBy("block").agg(F.collect_list(F.struct("at", "documents", "best")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for i in range(len(batch)):
                docs, found = batch["docs"][i].values, batch["found"][i].values
                if found is None:
                    found = pa.array([], batch["found"].type.value_type)
                order = np.argsort(found.field("at").to_numpy())
                pairs, times = docs.field("pairs"), docs.field("times").flatten().to_numpy()
                held = pairs.value_lengths().to_numpy()
                at = order[pairs.flatten().to_numpy()]
                values = (found.field("best").to_numpy(zero_copy_only=False), found.field("documents").to_numpy())
                columns = [docs.field(c) for c in names] + [pa.array(sums(v[at] * times, held)) for v in values]
                yield pa.RecordBatch.from_arrays(columns, [*names, "n_best", "count_sum"])

    plain = aligned_documents(blocks).schema
    names = plain.names
    schema = StructType([*plain.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return blocks.select("block", "docs").join(found, "block", "left").mapInArrow(run, schema)
