"""How the sources of a corpus differ in their words, within each language.

Each source has a smoothed share for every term that is common in its
language.  Two sources are as far apart as the sum of their shares'
differences, over all terms.  Most terms are missing from most sources, so
these sums start from all terms being missing and are corrected where a source
has a term (:func:`_own_corrections`) and where both have it.  The latter come
from a frequent-pattern tree (:func:`_tree_corrections`): a term's row lists the
sources that have it, in order, and rows that begin alike share a path.

Shares are whole numbers: parts of 10 ** 9, rounded down, plus 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.shared import Words, distinct, pieces, ranges, sections, store, text_bytes

#: Terms in fewer documents of a language do not count.
MIN_DOCUMENTS = 30

#: Occurrences that every term has in every source beforehand.
SMOOTHING = 5

#: Terms listed for each source.
TOP_TERMS = 50

#: Bytes of text turned into arrays at once.
SECTION = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_TERM = np.zeros(256, bool)
_TERM[0x80:] = _TERM[ord("a") : ord("z") + 1] = True


def _text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, hash, start, end and number of occurrences of each text's distinct terms."""
    found = []
    for start, end, bounds in sections(data, offsets, SECTION):
        words = Words(data[start:end], bounds, _TERM)
        hashes = words.hashes()
        at, number = distinct(hashes)
        if len(at):
            key, n = np.unique(words.text * len(at) + number, return_counts=True)
            text, at = key // len(at), at[key % len(at)]
            found.append((text, hashes[at], start + words.start[at], start + words.end[at], n))
    if not found:
        return (*(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64)),)
    text, hashes, start, end, n = map(np.concatenate, zip(*found))
    if len(found) > 1:
        # A text that was cut may have a term in several sections.
        order = np.lexsort((hashes, text))
        new = np.append(True, (np.diff(text[order]) > 0) | (hashes[order][1:] != hashes[order][:-1]))
        n, order = np.add.reduceat(n[order], np.flatnonzero(new)), order[new]
        text, hashes, start, end = (x[order] for x in (text, hashes, start, end))
    return text, hashes, start, end, n


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each ``term`` by ``lang`` and ``source``; null columns count as ''.

    A term is a run of letters A to Z and characters beyond ASCII, with A to Z in lower case.  Each group of
    documents also has a row for the term '', so groups without terms are known.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 * SECTION):
            groups: dict[tuple[str, str], int] = {}
            own = [groups.setdefault(g, len(groups)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]
            data, offsets = text_bytes(batch["text"])
            data = _LOWER[data]
            text, hashes, start, end, n = _text_terms(data, offsets)
            at, number = distinct(hashes)
            key = np.array(own)[text] * len(at) + number
            order = np.argsort(key, kind="stable")
            new = np.flatnonzero(np.append(True, np.diff(key[order]) > 0)) if len(key) else np.zeros(0, np.int64)
            first = order[new]
            sizes = (end - start)[first]
            ends = np.append(0, np.cumsum(sizes))
            term = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(data[ranges(start[first], sizes)]))
            names = [pa.array([g[k] for g in groups], pa.string()) for k in (0, 1)]
            group = pa.array(key[first] // max(1, len(at)))
            counts = [np.add.reduceat(n[order], new), np.diff(np.append(new, len(key)))] if len(key) else [new, new]
            yield pa.RecordBatch.from_arrays([*(c.take(group) for c in names), term.cast(pa.string()), *map(pa.array, counts)], _COUNTED)
            zeros = pa.array(np.zeros(len(groups), np.int64))
            yield pa.RecordBatch.from_arrays([*names, pa.array([""] * len(groups)), zeros, zeros], _COUNTED)

    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), "text")
    counted = named.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


_COUNTED = ["lang", "source", "term", "n", "docs"]


def _share(n: str, total: str, terms: str) -> Column:
    """A term's share, exact at any size."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * cast({n} + {SMOOTHING} as decimal(20, 0))) div cast({total} + {SMOOTHING} * {terms} as decimal(20, 0))")


def _tree_corrections(rows: DataFrame) -> DataFrame:
    """For sources ``a`` < ``b`` of a language, what terms that both have change in their distance.

    ``rows`` has ``lang`` and ``items``: a term's sources in order, each with its share of the term and of a missing term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["items"]
            items = lists.flatten()
            sizes = lists.value_lengths().to_numpy()
            names = items.field("source").dictionary_encode()
            source = names.indices.to_numpy().astype(np.int64)
            share, missing = (items.field(c).to_numpy() for c in ("share", "missing"))
            langs = batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)
            # Level by level, rows with the same parent and item share a node; ``terms`` is the number of such rows.
            node, begin, active = lang - lang.max() - 1, np.cumsum(sizes) - sizes, np.arange(len(sizes))
            levels, count = [], 0
            for depth in range(sizes.max()):
                active = active[sizes[active] > depth]
                item = begin[active] + depth
                order = np.lexsort((share[item], source[item], node[active]))
                keys = np.stack([node[active], source[item], share[item]])[:, order]
                new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
                levels.append((keys[0][new], item[order[new]], np.diff(np.append(np.flatnonzero(new), len(order))), lang[active[order[new]]]))
                node[active[order]] = count + np.cumsum(new) - 1
                count += int(new.sum())
            parent, item, terms, lang = map(np.concatenate, zip(*levels))
            # Each node meets each of its ancestors once.
            width, totals = len(names.dictionary), {}
            at, above = np.arange(count), parent
            while True:
                at, above = at[above >= 0], above[above >= 0]
                if not len(at):
                    break
                a, b = item[above], item[at]
                change = np.abs(share[a] - share[b]) - np.abs(share[a] - missing[b]) - np.abs(missing[a] - share[b]) + np.abs(missing[a] - missing[b])
                key = (lang[at] * width + source[a]) * width + source[b]
                pair, group = np.unique(key, return_inverse=True)
                sums = np.zeros(len(pair), np.int64)
                np.add.at(sums, group, change * terms[at])
                for k, v in zip(pair.tolist(), sums.tolist()):
                    totals[k] = totals.get(k, 0) + v
                above = parent[above]
            keys = np.fromiter(totals, np.int64, len(totals))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(keys // width**2)),
                    names.dictionary.take(pa.array(keys // width % width)),
                    names.dictionary.take(pa.array(keys % width)),
                    pa.array(list(totals.values()), pa.int64()),
                ],
                ["lang", "a", "b", "value"],
            )

    # Neighbouring rows begin alike and so share paths.  Ranges split even a beginning that most rows have.
    alike = rows.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
    return alike.mapInArrow(run, "lang string, a string, b string, value long")


def _own_corrections(own: DataFrame, groups: DataFrame) -> DataFrame:
    """What the terms that source ``a`` has change in its distance from each ``b``, if ``b`` has none of them.

    ``own`` has the number of ``terms`` for each ``share`` of a source; ``groups`` every source's share of a ``missing`` term.
    """
    others = groups.groupBy("lang").agg(F.collect_list(F.struct(F.col("source").alias("b"), F.col("missing").alias("z"))).alias("others"))
    shares = own.groupBy("lang", "source").agg(F.collect_list(F.struct("share", "terms")).alias("shares"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shares, others = batch["shares"][i].values, batch["others"][i].values
                share, terms = (shares.field(c).to_numpy() for c in ("share", "terms"))
                order = np.argsort(share)
                share, terms = share[order], terms[order]
                z, missing = others.field("z").to_numpy(), batch["missing"][i].as_py()
                # Sums of terms and of their shares, up to each share.
                n, total = (np.append(0, np.cumsum(x)) for x in (terms, terms * share))
                at = np.searchsorted(share, z)
                apart = z * n[at] - total[at] + total[-1] - total[at] - z * (n[-1] - n[at])
                value = apart - n[-1] * np.abs(z - missing)
                yield pa.RecordBatch.from_arrays(
                    [batch[c].take(pa.array(np.full(len(z), i))) for c in ("lang", "source")] + [others.field("b"), pa.array(value)], ["lang", "a", "b", "value"]
                )

    rows = groups.select("lang", "source", "missing").join(shares, ["lang", "source"]).join(others, "lang")
    return rows.mapInArrow(run, "lang string, a string, b string, value long")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranked distances between the sources of each language, and the terms that each source has more of than the language.

    Gives ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the items are all other
    sources of the language; in part ``term`` the ``top_terms`` terms furthest above the language's share.  The largest
    value is first, equal ones in the order of their UTF-8 bytes.  Null ``lang``, ``source`` and ``text`` count as '';
    repeated rows are documents of their own; an empty table gives no rows; sources are 0 apart where no term is common.
    """
    counted = store(count_terms(docs), "source-terms")
    rows = counted.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("items")
    )
    rows = store(rows.where(F.col("docs") >= min_documents).drop("docs"), "common-terms")
    langs = rows.groupBy("lang").agg(F.sum("all").alias("lang_total"), F.count("*").alias("terms"))
    totals = rows.select("lang", F.inline("items")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counted.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    # Without common terms there are no shares.
    groups = store(groups.withColumn("missing", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0)), "sources")

    shares = rows.select("lang", "term", "all", F.inline("items")).join(groups, ["lang", "source"])
    shares = store(shares.select("lang", "source", "term", "missing", _share("n", "total", "terms").alias("share"), _share("`all`", "lang_total", "terms").alias("usual")), "term-shares")

    items = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "missing"))).alias("items")).drop("term")
    both = _tree_corrections(items)
    own = _own_corrections(shares.groupBy("lang", "source", "share").agg(F.count("*").alias("terms")), groups)
    other = groups.select("lang", F.col("source").alias("b"), F.col("missing").alias("z"))
    none = groups.join(other, "lang").select("lang", F.col("source").alias("a"), "b", (F.col("terms") * F.abs(F.col("missing") - F.col("z"))).alias("value"))
    turned = lambda df: df.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    pairs = none.union(own).union(turned(own)).union(both).union(turned(both)).where("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")
    terms = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
