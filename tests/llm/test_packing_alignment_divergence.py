"""Packing, token alignment and source divergence against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import alignment, divergence, packing
from orderlens.llm.shared import prepare

WORDS, BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words in several scripts, signs, odd white space, special tokens as text, copies and long texts."""
    rng = random.Random(8)
    parts = ["the", "Élan", "don't", "a1b22", "中文", "naïve", "<|endoftext|>", "<0x41>", "▁", "||", "😀", "é́", "\x00", " ", "　", "\r\n", "\t", "  "]
    out = [None, "", " ", "  ", "\n", "x" * 5000, "a b " * 3000]
    out += ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "."]) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    return [*out, *out[20:60]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    # Columns named like those of the operators must do no harm.
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i * i % 5}" if i % 7 else None, "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string, length int").repartition(4)


def _fewest(lengths, capacity):
    """The fewest sequences for a few lengths, by trying everything."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest[rest.index(room)] -= lengths[i]
            go(i + 1, rest)
        go(i + 1, [*rooms, capacity - lengths[i]])

    go(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = np.random.default_rng(0)
    fixed = 0
    for _ in range(400):
        capacity = int(rng.integers(5, 40))
        lengths = rng.integers(rng.integers(1, capacity // 3 + 2), capacity + 1, rng.integers(1, 10))
        plan = packing.Plan(np.bincount(lengths, minlength=capacity + 1), capacity)
        rest = collections.Counter(lengths.tolist())
        for length, _, each, sequence, _ in plan.rows:
            if sequence < plan.fixed:
                # The next row of the same length, or the end, tells how many pieces a row takes.
                later = [r[1] for r in plan.rows if r[0] == length and r[1] > _first(plan, length, sequence)]
                rest[length] -= (min(later) if later else int((lengths == length).sum())) - _first(plan, length, sequence)
        assert plan.fixed + _fewest(list(rest.elements()), capacity) == _fewest(lengths.tolist(), capacity)
        fixed += plan.fixed
    assert fixed > 400


def _first(plan, length, sequence):
    return next(r[1] for r in plan.rows if r[0] == length and r[3] == sequence)


def test_packed_sequences_hold_all_tokens_without_gaps(docs, texts):
    capacity = 64
    pieces = packing.cut_documents(docs, WORDS, 1, capacity)
    rows = packing.pack(pieces, capacity).collect()
    library = Tokenizer.from_file(WORDS)
    found = collections.defaultdict(dict)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start == r.piece * capacity
        found[r.doc_id][r.piece] = bytes(r.ids)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(found[i][k] for k in range(len(found[i]))) == ids.tobytes()
        assert all(len(found[i][k]) == 4 * capacity for k in range(len(found[i]) - 1))
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.append(0, np.cumsum([n for _, n in places]))[:-1].tolist()
        assert sum(n for _, n in places) <= capacity
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // capacity)
    assert packing.pack(pieces.where("false"), capacity).count() == 0


def _tokens(text, a, b):
    """Ids and last bytes of both sides' tokens, or nothing if a side changes the text."""
    symbols = alignment._byte_symbols()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    data = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
    if any(b"".join(d) != (" " + text).encode() for d in data):
        return None
    return [list(zip(i, np.cumsum([*map(len, d)]).tolist())) for i, d in zip(ids, data)]


def test_alignment_equals_brute_force(docs, texts):
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    groups, documents = {}, collections.Counter()
    for i, text in enumerate(texts):
        sides = _tokens(text, a, b) if text else None
        cuts = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}) if sides else []
        groups[i] = [[[t for t, e in side if low < e <= high] for side in sides] for low, high in zip([0, *cuts], cuts)]
        documents.update({(x, y) for g in groups[i] for x in g[0] for y in g[1]})
    best = collections.Counter()
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    blocks = alignment.align(docs, BYTES, PIECES)
    found = {r.doc_id: r for r in alignment.link_counts(blocks).collect()}
    assert len(found) == len(texts) and sum(bool(g) for g in groups.values()) > 100
    for i, some in groups.items():
        links = [(x, y) for g in some for x in g[0] for y in g[1]]
        assert found[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in some)
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (sum(len(g[0]) for g in some), sum(len(g[1]) for g in some), len(some))
        assert (found[i].n_links, found[i].count_sum) == (len(links), sum(documents[x] for x in links))
        assert found[i].n_best == sum(documents[x] == best[x[0]] for x in links)
    assert {(r.a, r.b): r.documents for r in alignment.linked_ids(blocks).collect()} == documents
    assert alignment.link_counts(alignment.align(docs.where("false"), BYTES, PIECES)).count() == 0


@pytest.mark.parametrize("min_documents", [5, 10_000])
def test_divergence_equals_brute_force(docs, min_documents):
    rows = {tuple(r) for r in divergence.source_divergence(docs, min_documents, top_terms=3).collect()}
    lower = {c: c + 32 for c in range(65, 91)}
    counts, held, sources = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for r in docs.collect():
        lang, source = r.lang or "", r.source or ""
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        sources[lang].add(source)
        held.update((lang, t) for t in set(terms))
        counts.update((lang, source, t) for t in terms)
    expected = set()
    for lang, own in sources.items():
        kept = [t for (a, t), n in held.items() if a == lang and n >= min_documents]
        n = {s: [counts[lang, s, t] for t in kept] for s in own}
        share = lambda c: [1 + 10**9 * (x + 5) // (sum(c) + 5 * len(kept)) for x in c]
        usual = share([sum(c) for c in zip(*n.values())])
        for s in own:
            far = sorted((-sum(abs(x - y) for x, y in zip(share(n[s]), share(n[o]))), o) for o in own - {s})
            more = sorted((q - p, t) for p, q, c, t in zip(share(n[s]), usual, n[s], kept) if c and p > q)[:3]
            expected |= {(lang, s, part, item, -v, i) for part, found in (("pair", far), ("term", more)) for i, (v, item) in enumerate(found, 1)}
    assert rows == expected
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_long_texts_are_cut_into_sections(docs, monkeypatch):
    # Workers import the module anew, so the section size is tried on the arrays themselves.
    text = ("one two Three one " * 50).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, 400, len(text)])
    whole = divergence._text_terms(divergence._LOWER[data], offsets)
    monkeypatch.setattr(divergence, "SECTION", 70)
    cut = divergence._text_terms(divergence._LOWER[data], offsets)
    count = lambda found: {(int(t), int(h)): int(n) for t, h, _, _, n in zip(*found)}
    assert count(cut) == count(whole)


def test_alignment_encodes_few_words_at_once(monkeypatch):
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        worker = alignment._Worker(a.read(), b.read())
    words, sizes, encode = [f" word{i}".encode() for i in range(10)], [], worker._learn
    monkeypatch.setattr(alignment, "ENCODED", 4)
    monkeypatch.setattr(worker, "_learn", lambda some: (sizes.append(len(some)), encode(some)))
    worker.learn(words)
    assert sizes == [4, 4, 2] and len(worker.same) == 10 and worker.same.all()
