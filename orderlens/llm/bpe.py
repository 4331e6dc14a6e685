"""Byte-level BPE in DuckDB: recursive contraction to encode, ordered aggregation to decode.

Each partition cuts its texts into parts that stand alone and encodes every
different part once.  In DuckDB a piece is a row with its tokens.  A recursive
query joins neighbouring tokens with the merge table and contracts the pair of
smallest rank, the leftmost first, until no pair can be merged.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from orderlens.llm.memory import Lists, Numbers, hold
from orderlens.llm.shared import mix, pieces, range_hashes, ranges, schema_with, sums, text_bytes

#: Split pattern of the 50k vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces in one recursive query, and encoded parts that a worker remembers.
QUERY_PIECES = 20_000
REMEMBERED = 500_000

#: Bytes of text encoded at once.
TEXT_BYTES = 1 << 19

#: Pieces of more bytes merge all occurrences of a pair at once where that gives the same tokens.
LONG_BYTES = 200

# A row is a piece with its tokens.  ``best`` is the smallest rank of all neighbours that merge, and the place of the first.
_ENCODE = """
with recursive step(piece, ids, done) as (
    select piece, ids, false from words
    union all (
        with pairs as (
            select piece, unnest(ids[:-2]) as a, unnest(ids[2:]) as b, unnest(range(1, len(ids))) as place from step where not done
        ), least as (
            select piece, min((merged::bigint << 32) + place) as best from pairs join merges on pair = (a::bigint << 32) + b group by piece
        )
        select piece, case when best is null then ids else ids[: (best & 4294967295) - 1] || [(best >> 32)::int] || ids[(best & 4294967295) + 2 :] end, best is null
        from step left join least using (piece) where not done
    )
)
select ids from step where done order by piece
"""

# Rows: place = piece * 2^32 + first byte, bytes, token.  All pairs of the smallest rank are merged at once if the new token
# cannot take part in an earlier merge.
# In a run of one token (aaaa) every other pair is merged.
_ENCODE_LONG = """
with recursive step(place, bytes, id, done) as (
    select place, 1, id, false from symbols
    union all (
        with pairs as (
            select a.place, a.bytes, a.id, b.bytes as more, merged, safe, a.id = b.id as twin
            from step a left join step b on b.place = a.place + a.bytes left join merges on pair = (a.id::bigint << 32) + b.id
            where not a.done
        ), least as (select place >> 32 as piece, min(merged) as best from pairs group by 1),
        found as (
            select pairs.*, piece, row_number() over (partition by piece order by place) as n
            from pairs join least on place >> 32 = piece and merged = best
        ), ranked as (
            select *, row_number() over (partition by piece, case when twin then place - n * bytes else place end order by place) as k from found
        ), chosen as (select place, place + bytes as gone, merged from ranked where case when safe then k % 2 = 1 else n = 1 end)
        select p.place, case when c.place is null then bytes else bytes + more end, coalesce(c.merged, id), best is null
        from pairs p join least on p.place >> 32 = piece left join chosen c on c.place = p.place
        where not exists (select 1 from chosen g where g.gone = p.place)
    )
)
select list(id order by place) as ids from step where done group by place >> 32 order by place >> 32
"""

_DECODE = """
select run, string_agg(piece, '' order by place) as text from runs join vocabulary using (id) group by run order by run
"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


# Classes of bytes: letters, digits, other signs, the apostrophe, white space, and bytes of characters not told apart here.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _SPACE, _BLANK, _OTHER = range(7)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[ord("A") : ord("Z") + 1] = _KIND[ord("a") : ord("z") + 1] = _LETTER
_KIND[ord("'")], _KIND[ord(" ")] = _APOSTROPHE, _SPACE
_KIND[list(b"\t\n\x0b\x0c\r")] = _BLANK

# First bytes of characters that are not white space.  Those left out begin white space too.
_SOLID = _KIND < _SPACE
_SOLID[0xC3:] = True
_SOLID[0xE1:0xE4] = False

# Whether :data:`PATTERN` always cuts between a byte of one class and one of the other.
_CUT = np.zeros((7, 7), bool)
_CUT[[_LETTER, _DIGIT], :_OTHER] = True
_CUT[_LETTER, _LETTER] = _CUT[_DIGIT, _DIGIT] = False
_CUT[_SIGN, [_LETTER, _DIGIT, _SPACE, _BLANK]] = True
_CUT[_APOSTROPHE, [_DIGIT, _SPACE, _BLANK]] = True
_CUT[_BLANK, :_SPACE] = True


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, and places inside them at which :data:`PATTERN` cuts whatever stands around.

    Parts between these places can be split alone.  The last of several white
    characters before a word goes with the word or stands alone.
    """
    kind = _KIND[data]
    # Letters from U+00C0 to U+00FF are two bytes, of which the first is C3.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] | 0x20) != 0xB7]
    kind[lead] = kind[lead + 1] = _LETTER
    cut = np.zeros(len(data), bool)
    cut[1:] = _CUT.ravel()[kind[:-1] * np.uint8(7) + kind[1:]]
    white = (kind == _SPACE) | (kind == _BLANK)
    filled = offsets[:-1] < offsets[1:]
    white[offsets[1:][filled] - 1] = False
    cut[:-1] |= white[:-1] & _SOLID[data[1:]]
    cut[offsets[:-1][filled]] = True
    return np.flatnonzero(cut)


class Coder:
    """A vocabulary in DuckDB, with the pieces encoded so far."""

    def __init__(self, ranks: bytes, pattern: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.pattern = regex.compile(pattern)
        self.parts, self.ids = Numbers(), Lists()
        self.runs, self.texts = Numbers(), Lists(np.uint8)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        rows = (
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        left, right, merged = np.fromiter(chain.from_iterable(rows), np.int64).reshape(-1, 3).T
        first = np.full(max(self.ranks.values()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, left, merged)
        np.minimum.at(first, right, merged)
        self.opens = np.zeros(len(first), bool)
        self.opens[[r for t, r in self.ranks.items() if t[0] < 128 and not t[:1].isalnum()]] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._put("m", pair=(left << 32) + right, merged=merged.astype(np.int32), safe=first[merged] > merged)
        # Bytes are held as the characters of the same numbers.
        self._put("v", id=np.array(list(self.ranks.values()), np.int32), piece=[t.decode("latin-1") for t in self.ranks])
        self.db.execute("create table merges as select * from m; create table vocabulary as select * from v")

    def _put(self, name: str, **columns: object) -> None:
        self.db.register(name, pa.table(columns))

    def encode(self, texts: pa.Array | list[str | None]) -> pa.ListArray:
        """Token ids of each text; null: none.  A worker encodes each distinct part of the texts once."""
        if self.parts.count > REMEMBERED or len(self.ids.values) > 8 * REMEMBERED:
            self.parts, self.ids = Numbers(), Lists()
        data, offsets = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        start = _cuts(data, offsets) if self.pattern.pattern == PATTERN else offsets[:-1][offsets[:-1] < offsets[1:]]
        end = np.append(start[1:], len(data))[: len(start)]
        hashes = range_hashes(data, start, end)
        new = np.flatnonzero(self.parts.find(hashes) < 0)
        if len(new):
            fresh, at = np.unique(hashes[new], return_index=True)
            at, text = new[at], data.tobytes()
            split = [self.pattern.findall(text[a:b].decode()) for a, b in zip(start[at].tolist(), end[at].tolist())]
            ids, sizes = self._encode_words([word.encode() for words in split for word in words])
            self.parts.add(fresh)
            self.ids.add(ids, sums(sizes, map(len, split)))
        part = self.parts.find(hashes)
        ends = np.append(0, np.cumsum(self.ids.sizes(part)))[np.searchsorted(start, offsets)]
        return pa.ListArray.from_arrays(ends.astype(np.int32), self.ids.get(part))

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's number of ids."""
        known = np.array([self.ranks.get(word, -1) for word in words], np.int32)
        size = np.array([len(word) for word in words], np.int64)
        order, found = [np.flatnonzero(known >= 0)], Lists()
        found.add(known[order[0]], np.ones(len(order[0]), np.int64))
        for query, some in ((_ENCODE, size <= LONG_BYTES), (_ENCODE_LONG, size > LONG_BYTES)):
            some = np.flatnonzero(some & (known < 0))
            for at in range(0, len(some), QUERY_PIECES):
                part = some[at : at + QUERY_PIECES]
                symbols, number = self.bytes[np.frombuffer(b"".join(words[i] for i in part), np.uint8)], np.arange(len(part))
                if query is _ENCODE:
                    self._put("words", piece=number, ids=pa.ListArray.from_arrays(np.append(0, np.cumsum(size[part])).astype(np.int32), symbols))
                else:
                    self._put("symbols", place=ranges(number << 32, size[part]), id=symbols)
                ids = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
                found.add(ids.flatten().to_numpy(), ids.value_lengths().to_numpy())
                order.append(part)
        place = np.argsort(np.concatenate(order))
        return found.get(place), found.sizes(place)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids.  A worker decodes a run of tokens up to the next space or sign once."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        if not len(flat):
            return pa.array([b""] * len(ids), pa.large_binary())
        new = self.opens[flat]
        new[0] = True
        new[ends[ends < len(flat)]] = True
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(flat)))
        # The hash of a run sums its ids, each mixed with its place in the run.
        place = ranges(np.zeros(len(start), np.int64), size)
        keys = np.add.reduceat(mix(flat.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)) + np.uint64(1 << 63)), start)
        if self.runs.count > REMEMBERED:
            self.runs, self.texts = Numbers(), Lists(np.uint8)
        new = np.flatnonzero(self.runs.find(keys) < 0)
        if len(new):
            fresh, first = np.unique(keys[new], return_index=True)
            first = new[first]
            some = ranges(start[first], size[first])
            self._put("runs", run=np.repeat(np.arange(len(first)), size[first]), place=place[some], id=flat[some])
            texts = [t.encode("latin-1") for t in self.db.sql(_DECODE).to_arrow_table()["text"].to_pylist()]
            self.runs.add(fresh)
            self.texts.add(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
        run = self.runs.find(keys)
        data = self.texts.get(run)
        offsets = np.append(0, np.cumsum(self.texts.sizes(run)))[np.searchsorted(start, np.append(0, ends))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _coder(ranks: bytes, pattern: str) -> Coder:
    return hold((ranks, pattern), lambda: Coder(ranks, pattern))


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the column ``ids``, the token ids of ``text``, in place of one of that name.

    ``ranks`` is the path of a rank file.  A null or empty text has no ids.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(content.value, pattern)
        for piece in pieces(batches, "text", TEXT_BYTES):
            yield piece.append_column("ids", coder.encode(piece["text"]))

    return docs.mapInArrow(run, schema_with(docs, "ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes that ``ids`` stand for; null ids: none."""
    content = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(content.value, pattern)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield part.append_column("decoded", coder.decode(part["ids"]).cast(pa.binary()))

    return encoded.mapInArrow(run, schema_with(encoded, "decoded", BinaryType()))
