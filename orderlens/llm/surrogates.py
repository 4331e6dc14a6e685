"""Surrogates for personal data: consistent, keyed replacements of the same form.

A value gets one surrogate everywhere, so texts still tell who is who.  It is
derived from the value and a secret key, keeps the value's form (digits,
separators, letter case, check digits of cards and accounts, a name's gender and script), and is
checked over the corpus: no two values share a surrogate, and none is itself a
value that occurs.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.llm.shared import pieces, schema_with, store, with_text_key

#: Given names by script and gender.  A given name before a capitalised word marks a person, as does a title.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Amy Ana Andrea Angela Anna Anne Barbara Beatriz Brigitte Camille Carmen Caroline Catherine Charlotte Christine Claire Claudia "
        "Cristina Deborah Elena Elizabeth Emily Emma Eva Hannah Heike Helen Isabel Isabelle Jennifer Jessica Julia Julie Karen Katharina Laura Linda Lisa "
        "Lucia Lucía Margaret Maria María Marie Marta Mary Michelle Monika Nancy Nathalie Nicole Olivia Patricia Petra Pilar Rachel Rebecca Sabine Sandra "
        "Sara Sarah Sofia Sophie Stephanie Susan Susanne Teresa Ursula Valérie"
    ).split(),
    ("latin", "male"): (
        "Alain Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Bernard Brian Carlos Charles Christian Christopher Daniel David Diego Edward Eric "
        "Felix Fernando Francisco François Frank George Hans Henry Jacques James Javier Jean Joachim John Jonathan Jorge José Joseph Juan Jürgen Kevin Klaus "
        "Laurent Louis Lucas Luis Manuel Mark Martin Matthew Michael Miguel Nicolas Olivier Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ryan "
        "Sebastian Stefan Stephen Steven Thomas Timothy Uwe William Wolfgang"
    ).split(),
    ("cyrillic", "female"): "Анна Вера Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "male"): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Άννα Ελένη Ειρήνη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Ανδρέας Γιώργος Δημήτρης Κώστας Νίκος Πέτρος".split(),
}

#: Syllables that surrogate surnames are made of.
SYLLABLES = {
    "latin": "ba ber do den fal gar hol kin lan mar mon nor pel ran sel tam tor ven wil zan".split(),
    "cyrillic": "ба вер го дан жел зор кал лин мар нов пол рад сев тор хом чер".split(),
    "greek": "βα γα δη ζω θε κα λο μα νι πα ρο σα τη φω χα".split(),
}

_KIND_OF_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
_SURNAME = rf"(?:[{_UPPER}]['’])?[{_UPPER}][^\W\d_]+(?:['’-][{_UPPER}][^\W\d_]+)*"
_GIVEN = "|".join(sorted(_KIND_OF_NAME, key=len, reverse=True))
_TITLES = r"Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа|Κύριος|Κυρία"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: Country calling codes of one digit and of two; all others have three.
_SHORT_CODES = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")

#: In order of precedence where matches overlap.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@(?=-*[A-Za-z0-9])[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    # International account numbers; their check digits tell them from other codes.
    "account": re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.A),
    "card": re.compile(r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w])", re.A),
    "phone": re.compile(r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})[ -]?\d{3}[ -]?\d{3,4}(?!\w)", re.A),
    "ip": re.compile(rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)", re.A),
    # United States, United Kingdom, Spain (persons, then foreigners), and numbers that are named as one.
    "id": re.compile(
        r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|\d{8}-?[A-HJ-NP-TV-Z]|[XYZ]-?\d{7}-?[A-Z])(?![\w-])"
        r"|\b(?i:passport|passeport|pasaporte|reisepass|steuer-id|tax id|national id|account|konto|compte|cuenta)(?i: number| no\.?| nr\.?|nummer)?:? (?P<value>[A-Z]{0,2}\d[\d ]{4,16}\d)(?!\w)",
        re.A,
    ),
    # Without a country code: (415) 555-0132, 415-555-0132, 0171 1234567, 020 7946 0958, 01 23 45 67 89, 612 34 56 78.
    "local phone": re.compile(
        r"(?<![\w+])(?<!\d[ .,-])(?:\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,4}|\d{3}([ .-])\d{3}\1\d{4}|0\d([ .-])\d{2}(?:\2\d{2}){3}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|[67]\d{2}(?: \d{2}){3})(?!\w|[.,-]\d)",
        re.A,
    ),
    "name": re.compile(rf"\b(?P<given>{_GIVEN})(?:[ -](?:{_GIVEN}|[{_UPPER}]\.))* (?:(?:de|del|la|von|van|der|den|di|da|du|le) )*(?P<surname>{_SURNAME})\b"),
    "titled": re.compile(rf"\b(?:{_TITLES})\.? (?P<value>{_SURNAME})\b"),
}

_NUMBERS = ("card", "phone", "ip", "account", "id", "local phone")


def _account_rest(code: str) -> int:
    """1 for a valid international account number."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _free(found: list[tuple[int, int, str, str]], start: int, end: int) -> bool:
    return all(end <= a or b <= start for a, b, _, _ in found)


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of every mention, in order.  Mentions of one value may be written differently.

    A surname after a title, or alone after the full name, stands for the first person of that name in the text.
    """
    found: list[tuple[int, int, str, str]] = []
    digits = any(d in text for d in "0123456789")
    # Surname: where its person is first named in full, and the value.
    persons: dict[str, tuple[int, str]] = {}
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind in _NUMBERS and not digits:
            continue
        for m in pattern.finditer(text):
            group = "value" if pattern.groupindex.get("value") and m["value"] else 0
            (start, end), mention = m.span(group), m[group]
            if kind == "account":
                # Words in capitals may follow.
                while " " in mention and _account_rest(mention.replace(" ", "")) != 1:
                    mention = mention.rpartition(" ")[0]
                end = start + len(mention)
                if len(mention) < 5 or _account_rest(mention.replace(" ", "")) != 1:
                    continue
            if not _free(found, start, end):
                continue
            if kind == "name":
                value = f"{m['given']} {m['surname']}"
                persons.setdefault(m["surname"], (end, value))
            elif kind == "titled":
                value = persons.get(mention, (0, mention))[1]
            elif kind in ("account", "id"):
                value = re.sub(r"[ -]", "", mention)
            else:
                value = mention.lower() if kind == "email" else mention if kind == "ip" else re.sub(r"[^\d+]", "", mention)
            found.append((start, end, {"titled": "name", "local phone": "phone"}.get(kind, kind), value))
    if persons:
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(persons, key=len, reverse=True)))})\b", text):
            named, value = persons[m[0]]
            if m.start() >= named and _free(found, *m.span()):
                found.append((*m.span(), "name", value))
    return sorted(found)


def _choices(key: bytes, kind: str, value: str, attempt: int) -> Callable[[int], int]:
    """A keyed source of numbers below a bound."""
    stream, part = b"", 0

    def below(n: int) -> int:
        nonlocal stream, part
        if len(stream) < 4:
            stream += hmac.digest(key, f"{kind}\0{value}\0{attempt}\0{part}".encode(), hashlib.sha256)
            part += 1
        number, stream = int.from_bytes(stream[:4]), stream[4:]
        return number % n

    return below


def _luhn(digits: str) -> int:
    """0 for a valid card number."""
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a value, in the form of :func:`find_entities`' values.

    Where a form has few values, many attempts fail; later ones are longer, so a free one is always found.
    Network addresses always have four parts, as four billion of them exist.
    """
    below = _choices(key, kind, value, attempt)
    longer = attempt // 8
    if kind == "name":
        given = value.split()[0] if " " in value else None
        script, gender = _KIND_OF_NAME[given] if given else ("cyrillic" if "Ѐ" <= value[0] else "greek" if "Ͱ" <= value[0] else "latin", None)
        surname = "".join(SYLLABLES[script][below(len(SYLLABLES[script]))] for _ in range(3 + attempt // 4))
        if not given:
            return surname.capitalize()
        others = [n for n in GIVEN_NAMES[script, gender] if n != given]
        return f"{others[below(len(others))]} {surname.capitalize()}"
    if kind == "ip":
        return ".".join(str(1 + below(254)) for _ in range(4))
    if kind == "email":
        name, _, top = value.rpartition(".")
        return "".join(chr(97 + below(26)) for _ in range(longer)) + "".join(chr(97 + below(26)) if c.isalpha() else str(below(10)) if c.isdigit() else c for c in name) + "." + top
    if kind in ("account", "id"):
        # An account's country stays.
        kept = 4 if kind == "account" else 0
        out = "".join(chr(65 + below(26)) if c.isalpha() else str(below(10)) for c in value[kept:] + "0" * longer)
        return f"{value[:2]}{98 - _account_rest(value[:2] + '00' + out):02}{out}" if kept else out
    # A phone's country code stays, or else its first digit, which tells the region, or a card's issuer.
    kept = _SHORT_CODES.match(value)
    kept = kept[0] if kept else value[0]
    out = kept + "".join(str(below(10)) for _ in range(len(value) - len(kept) + longer))
    if kind == "card":
        # A card number stays valid, or invalid.
        out = next(c for d in range(10) if (_luhn(c := out[:-1] + str((int(out[-1]) + d) % 10)) == 0) == (_luhn(value) == 0))
    return out


def _written_like(mention: str, kind: str, new: str) -> str:
    """The surrogate with the mention's separators or capitals; of a name, only the surname where the mention has no more."""
    if kind in ("card", "phone", "account", "id"):
        signs = iter(new.lstrip("+"))
        return "".join(next(signs) if c.isalnum() else c for c in mention) + "".join(signs)
    if kind == "name" and " " not in mention:
        return new.split()[-1]
    return new.upper() if kind == "email" and mention.isupper() else new


def _settle(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the values whose first surrogate was taken.

    Each round derives surrogates for the open values.  Of equal ones the
    smallest value keeps its own, unless the surrogate occurs in the corpus or
    is taken already; the others go on to the next attempt.
    """
    spark, attempt = values.sparkSession, 0
    used = values.select("kind", F.col("value").alias("new"))
    waiting, settled = values, None
    while True:

        def derive(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for b in batches:
                new = [surrogate(key, k, v, attempt) for k, v in zip(b["kind"].to_pylist(), b["value"].to_pylist())]
                yield b.append_column("new", pa.array(new, pa.string()))

        tried = waiting.mapInArrow(derive, "kind string, value string, new string")
        best = tried.groupBy("kind", "new").agg(F.min("value").alias("best")).join(used, ["kind", "new"], "left_anti")
        tried = store(tried.join(best, ["kind", "new"], "left").select("kind", "value", "new", F.coalesce(F.col("best") == F.col("value"), F.lit(False)).alias("free")), "surrogates")
        done = tried.where("free")
        if attempt:
            late = done.select("kind", "value", F.lit(attempt).alias("attempt"))
            settled = late if settled is None else settled.union(late)
        waiting = tried.where("not free").select("kind", "value")
        if waiting.isEmpty():
            return settled if settled is not None else spark.createDataFrame([], "kind string, value string, attempt int")
        used, attempt = used.union(done.select("kind", "new")), attempt + 1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of mentions as ``n_replaced``.

    Null texts stay null.  Equal values get equal surrogates in all rows and, with
    the same ``key`` and corpus, in every run.  All other columns are kept,
    whatever their names, but for an earlier ``n_replaced``.
    """
    secret = key.encode()
    rest = docs.drop("n_replaced")
    # Columns are numbered meanwhile, so that none meets a name used here.
    names = ["text" if c == "text" else f"c{i}" for i, c in enumerate(rest.columns)]
    numbered = rest.toDF(*names)

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = [(k, e[2], e[3]) for k, t in zip(piece["key"].to_pylist(), piece["text"].to_pylist()) for e in dict.fromkeys(find_entities(t or ""))]
            names = ("key", "kind", "value")
            types = (piece.schema.field("key").type, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    keyed = with_text_key(numbered)
    found = store(keyed.select("key", "text").mapInArrow(mentions, "key struct<a: long, b: long>, kind string, value string"), "mentions")
    late = _settle(store(found.select("kind", "value").distinct(), "values"), secret)
    late = found.distinct().join(late, ["kind", "value"]).groupBy("key").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("late"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts, counts = [], []
            for text, late in zip(piece["text"].to_pylist(), piece["late"].to_pylist()):
                attempts = {(e["kind"], e["value"]): e["attempt"] for e in late or ()}
                parts, at, entities = [], 0, find_entities(text or "")
                for start, end, kind, value in entities:
                    new = surrogate(secret, kind, value, attempts.get((kind, value), 0))
                    parts += [text[at:start], _written_like(text[start:end], kind, new)]
                    at = end
                texts.append(text and "".join(parts) + text[at:])
                counts.append(len(entities))
            columns = {c: piece[c] for c in piece.schema.names if c != "late"} | {"text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    done = keyed.join(late, "key", "left").select(*names, "late").mapInArrow(replace, schema_with(numbered, "n_replaced", LongType()))
    return done.toDF(*rest.columns, "n_replaced")
