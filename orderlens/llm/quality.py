"""Quality rules: document statistics, two fixed limits and boosted trees.

A document fails outright when it is very short or repeats itself.  The rest
is judged by gradient-boosted trees over its statistics, fitted to labelled
documents.  The score may only fall as repetition or symbols grow, so a worse
document of the same shape never scores better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import boosting
from orderlens.llm.memory import release
from orderlens.llm.shared import SPACES, Words, mix, pieces, text_bytes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Model features, each with the direction in which the score may move as it grows.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "distinct_words": 1,
    "upper_case": -1,
    "digits": 0,
    "exclamation": -1,
    "punctuation": 0,
    "line_words": 0,
}

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: Rows that the model is fitted to at most, drawn by a hash of the id.
TRAINING_ROWS = 20_000

_STATISTICS = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FEATURES)])


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _bytes_in(b"#*$%&|<>")
_UPPER = _bytes_in(bytes(range(65, 91)))
_DIGITS = _bytes_in(b"0123456789")
_PUNCTUATION = _bytes_in(b".,;:?")
_EXCLAMATION = _bytes_in(b"!")
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _duplicate_lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and those of them equal to an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(SPACES.decode())]
    return len(lines), len(lines) - len(set(lines))


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and features of each text."""
    words = Words(*text_bytes(column))
    n, texts, hashes = words.counts(), len(column), words.hashes()

    def per_text(marks: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[words.offsets])

    def repeats(keys: np.ndarray) -> np.ndarray:
        """Marks keys that occur more than once."""
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        marks = np.zeros(len(keys), bool)
        marks[order[1:][same]] = marks[order[:-1][same]] = True
        return marks

    # Texts are told apart by mixing their number into the hash.
    number = mix(np.arange(1, texts + 1).astype(np.uint64))
    first, windows = words.windows(WINDOW, hashes)
    full = n[words.text[first]] >= WINDOW
    first, windows = first[full], windows[full]
    found = first[repeats(windows ^ number[words.text[first]])]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + WINDOW, -1)
    repeated = np.bincount(words.text[np.cumsum(covered[:-1]) > 0], minlength=texts)
    keys = hashes ^ number[words.text]
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    distinct = np.bincount(words.text[order[new]], minlength=texts)

    chars = per_text(words.solid & _FIRST_BYTE[words.data])
    symbols = per_text(_SYMBOLS[words.data])
    lines, duplicates = np.array([_duplicate_lines(x) for x in column.to_pylist()], np.int64).reshape(-1, 2).T
    some = np.maximum(n, 1)
    share = lambda marks: per_text(marks[words.data]) / np.maximum(chars, 1)
    return {
        "n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": duplicates, "n_repeat_words": repeated,
        "log_words": np.log1p(n), "mean_word_chars": chars / some, "symbols_per_word": symbols / some,
        "duplicate_lines": duplicates / np.maximum(lines, 1), "repeated_words": repeated / some, "distinct_words": distinct / some,
        "upper_case": share(_UPPER), "digits": share(_DIGITS), "exclamation": share(_EXCLAMATION),
        "punctuation": share(_PUNCTUATION), "line_words": n / np.maximum(lines, 1),
    }


def document_statistics(docs: DataFrame, model: boosting.Trees | None = None) -> DataFrame:
    """``doc_id``, the counts and features of each text and the model's score (1 without a model)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for piece in pieces(batches, "text"):
            found = statistics(piece["text"])
            score = model.score(np.stack([found[f] for f in FEATURES], axis=1)) if model else np.ones(len(piece))
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], **found, "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_STATISTICS}, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Trees | None:
    """Trees fitted to at most ``rows`` labelled documents; None unless both classes occur among them.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad).  A null id or
    quality is no label.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    # At most ``rows`` ids, so the join can broadcast them.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    table = document_statistics(chosen).select("doc_id", *FEATURES).join(F.broadcast(sample), "doc_id").toPandas()
    table = table.sort_values([*FEATURES, "quality"])
    y = table["quality"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return None
    return boosting.fit(table[list(FEATURES)].to_numpy(float), y, np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, model: boosting.Trees | None, threshold: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``score`` and ``kept``.

    A null or empty text has no words and fails.  Repeated rows are judged
    alike; other columns of ``docs`` are ignored.  Without a model (no labels,
    or labels of one class) only the fixed limits decide.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return document_statistics(docs, model).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score"
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    The verdict is taken in the same pass over the text, without a join, so rows
    with a null or repeated ``doc_id`` are judged by their own text too.
    """
    model = fit_quality(docs if labelled_docs is None else labelled_docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for piece in pieces(batches, "text"):
            found = statistics(piece["text"])
            good = (found["n_words"] >= MIN_WORDS) & (100 * found["n_repeat_words"] <= MAX_REPEATED_PERCENT * found["n_words"])
            if model:
                good &= model.score(np.stack([found[f] for f in FEATURES], axis=1)) >= 0.5
            yield piece.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
