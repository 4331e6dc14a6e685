"""Secret scan with corpus-wide ownership frequency, in DataFrame expressions only.

A credential in use is known to its owner; one from a manual is copied by many.
So every candidate's hash is counted over the distinct repositories and owners
that hold it.  Candidates of few owners that also look random are reported as
``live``, besides the plain matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shared import store

#: Kind: pattern, group that holds the secret, its least length.  Shorter matches are dropped after matching.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

#: For kinds of one character class, the same matches found faster: too short ones are passed over.
_FAST = {"access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}

#: A value in this many owners' texts is a copied example.  If it is in many repositories, two owners are enough;
#: one owner may use a credential in any number of repositories.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20

#: Words that mark a made-up value.
_PLACEHOLDER = r"(?i:example|sample|changeme|dummy|placeholder|xxxx|your)"

_SPAN = "array<struct<start: bigint, rank: int, kind: string, until: bigint, secret: string>>"


def _running_sums(values: Column) -> Column:
    """For each value of an array, the sum of it and all before it.

    An array grows by copying, so the sums are taken within blocks of about the
    square root of the length, and then over the blocks.
    """
    grow = lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value))
    total = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda a, b: a + b)
    zero = F.array(F.lit(0).cast("long"))
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values)))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / width).cast("int")), lambda k: F.slice(values, k * width + 1, width))
    before = F.aggregate(F.transform(blocks, total), zero, grow)
    sums = lambda part: F.aggregate(part["block"], F.array(part["before"]), grow)
    # The first sum of a block is that of the blocks before it, and the last "before" has no block.
    parts = F.filter(F.arrays_zip(blocks.alias("block"), before.alias("before")), lambda part: part["block"].isNotNull())
    return F.flatten(F.transform(F.transform(parts, sums), lambda s: F.slice(s, F.lit(2), F.size(s))))


def _matches(text: Column, kind: str, rank: int) -> Column:
    """All matches of one kind with their places, counted in code points."""
    pattern, group, least = KINDS[kind]
    fast = F.lit(_FAST.get(kind, pattern))
    # The texts between matches give the places of the matches.
    between = F.transform(F.split(text, _FAST.get(kind, pattern), -1), F.length)
    whole, secret = F.regexp_extract_all(text, fast, F.lit(0)), F.regexp_extract_all(text, fast, F.lit(group))
    parts = F.arrays_zip(between.alias("gap"), F.transform(whole, F.length).alias("size"), secret.alias("secret"))
    # What follows the last match is no part.
    parts = F.filter(parts, lambda p: p["size"].isNotNull())

    def placed(parts: Column) -> Column:
        until = _running_sums(F.transform(parts, lambda p: (p["gap"] + p["size"]).cast("long")))
        return F.transform(F.arrays_zip(parts.alias("part"), until.alias("until")), lambda p: F.struct(
            (p["until"] - p["part"]["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), p["until"].alias("until"), p["part"]["secret"].alias("secret"),
        ))

    # An array of one element gives the parts a name, so they are found once.
    found = F.flatten(F.transform(F.array(parts), placed))
    found = F.filter(found, lambda s: F.length(s["secret"]) >= least)
    return F.when(text.rlike(_FAST.get(kind, pattern)), found).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["until"].cast("string"))))


def ownership(candidates: DataFrame) -> DataFrame:
    """For every ``hash``, the distinct ``repositories`` and ``owners`` that hold it."""
    # Copies within a repository are merged before the shuffle, so a value that a third of all texts hold is no large group.
    held = candidates.groupBy("hash", "repository", "owner").agg(F.count("*").alias("n"))
    return held.groupBy("hash").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: counts of the plain kinds, all spans and those that are copied examples.

    A null or empty text has no spans.  A missing repository or owner is not
    counted, so its candidates can still be live.  Repeated rows each get a row.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.flatten(F.array(*[_matches(text, kind, rank) for rank, kind in enumerate(KINDS)]))
    rows = docs.select(
        F.col("doc_id"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), found.alias("found")
    )
    # Only hashes of the secrets are stored.
    looks_live = lambda s: ~s.rlike(_PLACEHOLDER) & s.rlike("[0-9]") & s.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(s, ""))) >= 8)
    rows = rows.withColumn("found", F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["until"].alias("until"),
        F.length(s["secret"]).alias("size"), F.sha2(s["secret"], 256).alias("hash"), looks_live(s["secret"]).alias("random"),
    )))
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = rows.select("row", "repository", "owner", F.explode("found").alias("f")).select("row", "repository", "owner", "f.*")
    common = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    verdict = ownership(each).select("hash", common.alias("copied"))
    # The secret ends the match, but for a closing quote, which no pattern takes in.
    live = F.struct((F.col("until") - F.col("size")).alias("start"), F.lit(len(KINDS)).alias("rank"), F.lit("live").alias("kind"), F.col("until"))
    judged = each.join(verdict, "hash").groupBy("row").agg(
        F.collect_set(F.when(~F.col("copied") & F.col("random"), live)).alias("live"), F.sum(F.col("copied").cast("long")).alias("n_copied")
    )
    base = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["until"].alias("until")))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.join(judged, "row", "left").select(
        "doc_id", *map(count, KINDS), _listed(base).alias("base_spans"),
        _listed(F.when(F.col("live").isNull(), base).otherwise(F.concat(base, F.col("live")))).alias("spans"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
