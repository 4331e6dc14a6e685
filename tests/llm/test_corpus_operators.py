"""Each corpus operator against a plain brute-force version, on small made-up tables with odd rows."""

from __future__ import annotations

import base64
import collections
import glob
import gzip
import hashlib
import os
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import bpe, decontaminate, lines, quality, repeats, secrets, simhash, surrogates, token_files, warc
from orderlens.llm.memory import Numbers
from orderlens.llm.shared import mix, new_folder, prepare
from orderlens.llm.suffixes import maximal_repeats

WORD = r"[^\x20\x09-\x0D]+"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, empty ones and a very long one."""
    rng = np.random.default_rng(5)
    vocabulary = [f"{a}{b}" for a in "ta ke lo mi élan zu pra the of".split() for b in ["", "n", "rd", "sté", "."]]
    write = lambda n: " ".join(rng.choice(vocabulary, n))
    passage = write(60)
    out = [None, "", " ", "\n\n", "x" * 700, write(9000), "short"]
    for i in range(40):
        out.append("\n".join(write(int(n)) for n in rng.integers(1, 40, 6)) + ("\n" + passage if i % 3 == 0 else ""))
    return [*out, *out[8:12], *(t.replace("the", "then", 1) + " end" for t in out[8:14])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    # A column named like one of an operator's own must do no harm.
    rows = [(i, t, "s" if i % 3 else None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_quality_counts_and_verdict(spark, docs, texts, nothing):
    found = by_id(quality.judge_quality(docs, None))
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        rows = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(rows) - len(set(rows)), len(covered))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert found[i][:7] == (*counts, failed, not failed)
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels) is None
    assert quality.judge_quality(nothing, None).count() == 0


def test_boosted_trees_learn_and_stay_monotone():
    from orderlens.llm import boosting

    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + 0.1 * rng.normal(size=4000) > 0).astype(float)
    model = boosting.fit(x[:2000], y[:2000], np.array([1, 0, 0]))
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    steps = np.stack([np.linspace(-3, 3, 200), np.full(200, 0.3), np.zeros(200)], axis=1)
    assert (np.diff(model.score(steps)) >= 0).all()


def test_near_duplicate_groups(docs, texts, nothing):
    prints = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = by_id(simhash.near_duplicate_groups(docs))
    assert {i: (p & 2**64 - 1, c) for i, (p, c) in found.items()} == dict(enumerate(zip(prints, group)))
    assert {r.doc_id for r in simhash.keep_one_per_group(docs).collect()} == set(group)
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_large_files_of_fingerprints_are_split_without_loss(docs):
    assert by_id(simhash.near_duplicate_groups(docs, part_rows=2)) == by_id(simhash.near_duplicate_groups(docs))


def test_rows_without_an_id_link_near_duplicates(spark):
    words = [f"w{i}" for i in range(400)]
    # Each text is near the next; the row without an id alone joins the other two.
    rows = [(7, " ".join(words))]
    prints = lambda texts: [r.print & 2**64 - 1 for r in simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()]
    tries = [" ".join([*words[:k], "new", *words[k + n :]]) for k in range(0, 390, 3) for n in (1, 8)]
    base, *found = prints([rows[0][1], *tries])
    apart = lambda a, b: (a ^ b).bit_count()
    middle, end = next((i, j) for i, a in enumerate(found) if apart(a, base) <= 4 for j, b in enumerate(found) if apart(a, b) <= 4 < apart(b, base))
    rows += [(None, tries[middle]), (9, tries[end]), (None, "quite another text that stands alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = sorted((tuple(r) for r in simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()), key=str)
    assert groups == [(7, 7), (9, 7), (None, 7), (None, None)]


def test_maximal_repeats():
    found = {(n, tuple(zip(s.tolist(), o.tolist()))) for n, s, o in maximal_repeats([b"xabcy", b"zabcabw"], 2)}
    assert {(n, tuple(sorted(o))) for n, o in found} == {(3, ((0, 1), (1, 1))), (2, ((0, 1), (1, 1), (1, 4)))}


@pytest.mark.parametrize("least", [12, 100])
def test_repeated_passages(docs, texts, nothing, least):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[k : k + least] for d in data for k in range(len(d) - least + 1))
    found = by_id(repeats.removal_summary(docs, least))
    for i, d in enumerate(data):
        marks = bytearray(len(d))
        for k in range(len(d) - least + 1):
            if seen[d[k : k + least]] > 1:
                marks[k : k + least] = b"\1" * least
        kept = bytes(b for b, m in zip(d, marks) if not m)
        assert found[i] == (len(d), sum(marks), len(re.findall(b"\1+", marks)), hashlib.sha256(kept).hexdigest())
    assert repeats.removal_summary(nothing, least).count() == 0


def test_large_anchors_are_searched_by_window_without_loss(spark, docs, monkeypatch):
    rng = np.random.default_rng(1)
    write = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    footer, shared = write(40), write(30)
    rows = [(i, write(80) + (shared if i % 4 == 0 else "") + footer + write(80)) for i in range(60)]
    for table in (docs, spark.createDataFrame(rows, "doc_id long, text string")):
        expected = by_id(repeats.removal_summary(table, 50))
        with monkeypatch.context() as patch:
            # No anchor's contexts may meet in one array.
            patch.setattr(repeats, "maximal_repeats", None)
            assert by_id(repeats.removal_summary(table, 50, anchor_bytes=0)) == expected


def test_repeated_lines(docs, texts, nothing):
    earlier, found = [], by_id(lines.line_summary(docs))
    for i, text in enumerate(texts):
        removed = []
        for k, line in enumerate(text.split("\n") if text is not None else []):
            words = set(re.findall(WORD, line))
            if words:
                if any(5 * len(words & e) >= 4 * len(words | e) for e in earlier):
                    removed.append(k)
                earlier.append(words)
        assert found[i][2] == removed
    assert lines.remove_repeated_lines(docs).columns == docs.columns
    assert lines.line_summary(nothing).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_lines_of_a_repeated_row_stay(spark, parts):
    first, near = "one two three four five six\nseven eight nine", "one two three four five six\nnew words here only"
    rows = [(1, first), (2, near), (2, near), (1, first), (2, "seven eight nine\nmore"), (1, first), (3, "one two three four five six again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    kept = sorted(tuple(r) for r in lines.remove_repeated_lines(docs).collect())
    assert kept == [(1, first)] * 3 + [(2, "more"), (2, "new words here only"), (2, "new words here only"), (3, "")]


def test_benchmark_leaks(spark, docs, texts, nothing):
    long = texts[5].split()
    items = [(1, " ".join(long[50:90])), (2, " ".join([*long[200:240], "new"])), (3, " ".join(long[::7][:40])), (4, None), (5, ""), (6, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for i, text in enumerate(texts):
        own = decontaminate.shingles(text)
        expected |= {(i, k) for k, t in items if (w := decontaminate.shingles(t)) and 5 * len(w & own) >= 4 * len(w)}
    assert {(5, 1), (5, 2), (6, 6)} <= expected
    for block in (2, 100):
        assert {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, benchmark, block).collect()} == expected
    assert decontaminate.leaked_items(docs, benchmark.where("false")).count() == decontaminate.leaked_items(nothing, benchmark).count() == 0


def test_byte_tokens_equal_the_library(docs, texts, nothing):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b", "a \n b\n \nc  ", " lead trail ", "\0a \0", "I'll 's can't", "ab" * 900, "a" * 501, "日本語 текст 😀", "a   b    c"]
    for text, ids in zip(odd, bpe.Coder(bpe.read_ranks(RANKS), bpe.PATTERN).encode(odd).to_pylist()):
        assert ids == library.encode_ordinary(text)
    found = {r.doc_id: (r.ids, bytes(r.decoded)) for r in bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()}
    assert found == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert bpe.encode(nothing, RANKS).count() == 0


def test_byte_tokens_of_mixed_signs_equal_the_library():
    # The texts are random junk made of parts that the split pattern treats differently.
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, coder = np.random.default_rng(4), bpe.Coder(bpe.read_ranks(RANKS), bpe.PATTERN)
    parts = ["'s", "'", "'ll", "a", "The", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "\u2003", "é", "Ñ", "×", "7", "²", ".", "“", "語", " слово", "😀"]
    texts = ["".join(rng.choice(parts, int(n))) for n in rng.integers(0, 12, 5000)]
    assert coder.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]
    known = coder.parts.count
    coder.encode(["zqword, zqword. zqword! zqword?", "(zqword)"])
    # A word is encoded once, whatever sign follows it: with and without a space before it.
    assert coder.parts.count <= known + 2 + len(",.!?()")


def test_remembered_values_take_little_memory():
    numbers, hashes = Numbers(), mix(np.arange(1, 300_001, dtype=np.uint64))
    for some in np.split(hashes, 30):
        numbers.add(some)
    assert (numbers.find(hashes) == np.arange(len(hashes))).all() and (numbers.find(mix(hashes)) == -1).all()
    assert numbers.hash.nbytes + numbers.number.nbytes <= 48 * numbers.count


def test_token_files_round_trip(spark, docs, texts, nothing):
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, WORDS, 1)
    found, at = by_id(token_files.read_token_files(spark, path)), 0
    library = Tokenizer.from_file(WORDS)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[i][:2] == (at, len(ids)) and zlib.crc32(found[i][2]) == zlib.crc32(ids)
        at += len(ids)
    path = new_folder(spark, "test-no-tokens")
    token_files.write_token_files(nothing, path, WORDS, 1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_secrets_by_ownership(spark, nothing):
    # All credentials here are made up for the test.
    copied, own = "a1b2c3d4e5f6a7b8c9", "Zx81kQ0pLm44"
    rows = [(i, f"é token = '{copied}'", f"s{i}") for i in range(5)] + [(9, f"API_KEY:{own} AKIAABCDEFGHIJKL12 password=short", "s1"), (10, None, None)]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0].base_spans == found[0].spans == f"assign:2:{11 + len(copied)}" and found[0].n_copied == 1
    assert found[9].spans == "assign:0:20,live:8:20,access:21:39,live:21:39" and found[10].spans == ""
    assert secrets.find_secrets(nothing).count() == 0


def plain_spans(text):
    """All plain matches by start, then kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(secrets.KINDS.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(s for _, _, s in sorted(found))


def test_secrets_equal_plain_matching(spark):
    # The texts are random junk made of parts of credentials.
    rng = np.random.default_rng(3)
    parts = ["token", "API_KEY", "secret", "=", ": ", '"', "'", " ", "é", "😀", "\n", "AKIA", "ABCDEFGH1234", "abcdef0123456789", "hunter2hunter2", "x", "0" * 40]
    texts = ["".join(rng.choice(parts, int(n))) for n in rng.integers(0, 60, 400)]
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))).select("doc_id", "base_spans"))
    assert found == {i: (plain_spans(t),) for i, t in enumerate(texts)}


def test_many_secrets_in_one_text(spark):
    # Made-up hashes; time must not grow with the square of their number.
    text = " ".join(f"{i:040x}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    start = time.monotonic()
    (row,) = secrets.find_secrets(docs).collect()
    assert row.n_hex == 60_000 and row.base_spans == plain_spans(text)
    assert time.monotonic() - start < 60


def test_a_secret_in_many_texts_of_one_owner_is_live(spark):
    # Both credentials are made up for the test.
    rows = [(i, "token=Zx81kQ0pLm44", "s1") for i in range(25)] + [(i, "token=Yw72jR9qKn33", f"s{i % 2}") for i in range(25, 50)]
    found = by_id(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc_id", "spans", "n_copied"))
    assert found == {i: ("assign:0:18,live:6:18", 0) if i < 25 else ("assign:0:18", 1) for i in range(50)}


def test_surrogates_are_consistent_and_distinct(spark, nothing):
    # All persons and numbers here are made up for the test.
    rows = [(1, "Maria Lopez (maria.l@x.org) met John Smith, card 4111-1111-1111-1111."), (2, "MARIA.L@X.ORG: 4111 1111 1111 1111, Maria Lopez"), (3, None), (4, "clean")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    assert found[3] == (None, 0) and found[4] == ("clean", 0) and not re.search("Lopez|Smith|maria|4111", found[1][0] + found[2][0])
    name = re.match(r"\w+ \w+", found[1][0])[0]
    assert name in found[2][0] and name.split()[0] in surrogates.GIVEN_NAMES["latin", "female"]
    assert re.sub(r"\D", "", found[1][0])[-16:] == re.sub(r"\D", "", found[2][0])[-16:]
    many = spark.createDataFrame([(i, f"{1 + i % 9}.{i // 9}.0.{n}") for i in range(900) for n in (1, 2)], "doc_id long, text string")
    assert surrogates.replace_personal_data(many, "key").select("text").distinct().count() == 1800
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_personal_data_in_many_forms():
    # All persons and numbers here are made up for the test.
    for value in [
        "(415) 555-0132", "415-555-0132", "0171 1234567", "020 7946 0958", "01 23 45 67 89", "612 34 56 78", "+1 (415) 555-0132", "078-05-1120", "QQ 12 34 56 C",
        "12345678Z", "X-1234567-L", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "Jennifer O'Neill", "John F. Smith", "Ludwig",
    ]:
        text = f"It is {'Herr ' * (value == 'Ludwig')}{value} AND more"
        (start, end, kind, found), = surrogates.find_entities(text)
        assert text[start:end] == value
        new = surrogates.surrogate(b"key", kind, found)
        assert new != found and (kind != "account" or surrogates._account_rest(new) == 1)
    for text in ["in 2024-10-11 at 10.30", "1,234,567.89 or 10 000 000", "version 1.2.3", "Maria went home"]:
        assert surrogates.find_entities(text) == []


def test_surrogates_keep_a_phones_country():
    # The numbers are made up for the test.
    for code, number in [("+34", "+34 612 345 678"), ("+1", "+1 (415) 555-0132"), ("+351", "+351 21 123 4567"), ("+49", "+4930123456")]:
        ((start, end, kind, value),) = surrogates.find_entities(number)
        new = surrogates._written_like(number[start:end], kind, surrogates.surrogate(b"key", kind, value))
        assert new.startswith(code) and new != number and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)


def test_surrogates_allow_any_column_names(spark):
    # The address is made up for the test.
    columns = ["late", "key", "text", "a", "kind", "value", "c0", "x.y"]
    rows = [(1, "k", "10.1.2.3", "b", None, 2.5, "z", 7)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "late int, key string, text string, a string, kind string, value double, c0 string, `x.y` int"), "key")
    assert found.columns == [*columns, "n_replaced"]
    (row,) = found.collect()
    assert (*row[:2], *row[3:]) == (1, "k", "b", None, 2.5, "z", 7, 1) and row.text != "10.1.2.3"


def test_a_later_surname_follows_the_person(spark):
    # The persons are made up for the test.
    docs = spark.createDataFrame([(1, "John Smith came. Mr Smith sat, and Smith spoke to Dr. Jones.")], "doc_id long, text string")
    text, n = by_id(surrogates.replace_personal_data(docs, "key"))[1]
    _, surname, title, lone, other = re.fullmatch(r"(\w+) (\w+) came. Mr (\w+) sat, and (\w+) spoke to Dr. (\w+).", text).groups()
    assert n == 4 and surname == title == lone != other and not {"Smith", "Jones"} & {surname, other}


def test_every_value_gets_a_surrogate(spark):
    # The addresses are made up for the test; the first is junk, and the others use up all that have their form.
    texts = ["--@--.--", *(f"{i}@{j}.x" for i in range(10) for j in range(10))]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    assert found.pop(0) == ("--@--.--", 0)
    assert len({t for t, _ in found.values()} - set(texts)) == 100


def test_web_archive_round_trip(spark):
    prepare(spark)
    pages = [(1, "u", "é" * 60), (2, None, "é" * 60), (3, "a\r\nb", "y" * 99), (4, "u", "y" * 99), (5, "u", None), (6, "u", "")]
    path = new_folder(spark, "test-archive")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert found[page].payload_digest == "sha256:" + hashlib.sha256(data).hexdigest() and found[page].payload_bytes == len(data)
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 1) if page == 2 else ("response", None))
        assert found[page].payload == (None if page == 2 else data)
    assert [r.page_id for r in warc.read_pages(spark, path).where("record_type = 'revisit'").collect()] == [2]


def test_web_archive_tells_damaged_payloads(spark):
    prepare(spark)
    pages = [(1, "u", "a" * 200), (2, "u", "b" * 200), (3, "u", "c" * 200), (None, "u", "a" * 200), (None, "u", "d"), (3, "u", "c" * 200)]
    path = new_folder(spark, "test-damage")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    digest = {c: "sha256:" + hashlib.sha256(c.encode() * (1 if c == "d" else 200)).hexdigest() for c in "abcd"}
    read = lambda: sorted((tuple(r) for r in warc.check_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact").collect()), key=str)
    whole = [(1, 200, digest["a"], "response", None, True), (2, 200, digest["b"], "response", None, True), *[(3, 200, digest["c"], "response", None, True)] * 2]
    rest = [(None, 1, digest["d"], "response", None, True), (None, 200, digest["a"], "revisit", 1, None)]
    assert read() == whole + rest
    # Deliberately damage page 2: first its payload's bytes, then by another payload of the same length.
    for new, size, found in [(b"\0" * len(gzip.compress(b"b" * 200, 6, mtime=0)), None, None), (gzip.compress(b"a" * 200, 6, mtime=0), 200, digest["a"])]:
        old = gzip.compress(b"b" * 200, 6, mtime=0)
        assert len(new) == len(old)
        (file,) = [f for f in glob.glob(f"{path.removeprefix('file:')}/*.warc") if old in open(f, "rb").read()]
        data = open(file, "rb").read()
        open(file, "wb").write(data.replace(old, new))
        assert read() == sorted([*whole[:1], (2, size, found, "response", None, False), *whole[2:], *rest], key=str)
        open(file, "wb").write(data)


def test_web_archive_of_no_pages(spark):
    path = new_folder(spark, "test-no-pages")
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.check_pages(spark, path).count() == 0
