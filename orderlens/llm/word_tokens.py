"""Token ids by a vocabulary that drops white space, lower-cases words and splits them into letters, digits and signs.

Such a vocabulary encodes each run of letters, each digit and each run of signs
alone, so a worker encodes every distinct one once.  Words with an apostrophe,
a bar (special tokens hold one), control characters or letters beyond Latin-1
are encoded whole, as the library splits them by further rules.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from orderlens.llm.memory import Lists, Numbers, hold
from orderlens.llm.shared import range_hashes, sections, sums

#: How such a vocabulary file splits words; words of any other file are encoded whole.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Bytes of text turned into arrays at once; the arrays take about 60 times as much memory.
SECTION = 4 << 20

#: A worker forgets all words once it remembers this many.
REMEMBERED = 1_000_000

_BLANK, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)


def _classes() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower case of each byte."""
    kind, lower = np.full(256, _OTHER, np.uint8), np.arange(256, dtype=np.uint8)
    kind[0x21:0x7F] = _SIGN
    kind[[ord(c) for c in "'|"]] = _OTHER
    kind[list(b" \t\n\r")] = _BLANK
    kind[ord("0") : ord("9") + 1] = _DIGIT
    kind[ord("a") : ord("z") + 1] = kind[ord("A") : ord("Z") + 1] = _LETTER
    lower[ord("A") : ord("Z") + 1] += 32
    return kind, lower


_KIND, _LOWER = _classes()


def _runs(data: np.ndarray, offsets: np.ndarray, split: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text with lower-case words, and start and end of every run that is encoded alone."""
    kind = _KIND[data]
    low = _LOWER[data]
    # Letters from U+00C0 to U+00FF are two bytes, of which the first is C3.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] | 0x20) != 0xB7]
    kind[lead] = kind[lead + 1] = _LETTER
    capital = lead[data[lead + 1] < 0x9F] + 1
    low[capital] += 0x20
    word = kind != _BLANK
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = word[heads]
    number = np.cumsum(first)
    odd = np.zeros(number[-1] + 1 if len(number) else 1, bool)
    odd[number[kind == _OTHER] if split else slice(None)] = True
    whole = odd[number] & word
    low[whole] = data[whole]
    cut = first.copy()
    cut[1:] |= ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) & word[1:] & ~whole[1:]
    start = np.flatnonzero(cut)
    # A run ends where the next begins or before the next blank.
    last = word.copy()
    last[:-1] &= cut[1:] | ~word[1:]
    return low, start, np.flatnonzero(last) + 1


class _Worker:
    """The library's tokenizer, whether its words are split by :data:`SPLIT`, and the ids of the words seen so far."""

    def __init__(self, tokenizer: str):
        steps = (json.loads(tokenizer).get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.library, self.split = Tokenizer.from_str(tokenizer), any(s.get("pattern") == {"Regex": SPLIT} for s in steps)
        self.numbers, self.ids = Numbers(), Lists()


def _encode(words: list[str], library: Tokenizer, split: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and each word's number of ids."""
    # Lower-case ASCII letters are their own byte symbols, so they need none of the steps before the merges.
    plain = [split and w.isascii() and w.isalpha() and w.islower() for w in words]
    others = [w for w, p in zip(words, plain) if not p]
    found = library.encode(others, is_pretokenized=True, add_special_tokens=False)
    sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(others)).tolist()
    ids, merge, at, lengths = found.ids, library.model.tokenize, 0, iter(sizes)
    lists = []
    for word, p in zip(words, plain):
        if p:
            lists.append([t.id for t in merge(word)])
        else:
            size = next(lengths)
            lists.append(ids[at : at + size])
            at += size
    return np.array([i for some in lists for i in some], np.int64), np.array([len(some) for some in lists], np.int64)


def encode_words(data: np.ndarray, offsets: np.ndarray, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and each text's number of ids.

    ``data`` and ``offsets`` are the texts' bytes and where each starts;
    ``tokenizer`` is the content of the vocabulary file.
    """
    ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(offsets) - 1, np.int64)
    for start, end, bounds in sections(data, offsets, SECTION):
        some, counts = _encode_section(data[start:end], bounds, tokenizer)
        ids.append(some)
        sizes += counts
    return np.concatenate(ids), sizes


def _encode_section(data: np.ndarray, offsets: np.ndarray, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    worker = hold(tokenizer, lambda: _Worker(tokenizer))
    if worker.numbers.count > REMEMBERED:
        worker.numbers, worker.ids = Numbers(), Lists()
    numbers, ids = worker.numbers, worker.ids
    low, start, end = _runs(data, offsets, worker.split)
    hashes = range_hashes(low, start, end)
    new = np.flatnonzero(numbers.find(hashes) < 0)
    if len(new):
        fresh, at = np.unique(hashes[new], return_index=True)
        at, text = new[at], low.tobytes()
        numbers.add(fresh)
        for k in range(0, len(at), 10_000):
            ids.add(*_encode([text[a:b].decode() for a, b in zip(start[at[k : k + 10_000]], end[at[k : k + 10_000]])], worker.library, worker.split))
    number = numbers.find(hashes)
    return ids.get(number), sums(ids.sizes(number), np.diff(np.searchsorted(start, offsets)))
