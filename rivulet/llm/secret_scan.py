"""Passwords, keys and tokens left in texts.

Three kinds have a form of their own and are found by pattern: assignments to a name such
as ``token``, access key ids, and long runs of hex digits.  Other secrets look like any
word, so what stands where a credential belongs (after ``password:``, in ``user:...@host``)
is judged by how hard it is to guess.  The cost of a value is that of its cheapest
segmentation, found by dynamic programming, into common words, dates, repeats, walks over
the keyboard, and single characters that only trying all of them finds.  Placeholders
and plain words are cheap; values of ``MIN_BITS`` or more are secrets.  Values inside an
assignment are judged too, so that real secrets stand out from harmless ones.

Costs are in bits, the binary logarithm of the number of guesses.  Offsets count code
points, ends are exclusive.  Null and empty texts have no spans.  Time grows linearly
with the length of a text and of a value.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.byte_tokens import vocabulary_folder
from rivulet.sources.tables import read_table

#: Kinds found by pattern, in the order of spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET = "secret"
KINDS = (*PATTERN_KINDS, SECRET)

#: From this cost on a value is a secret: a billion guesses.
MIN_BITS = 30.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Names of credentials with their value behind a colon, an equals sign or "is", and passwords inside addresses.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[ _-]?key)["']?"""
    r"""(?:\x20?(?::=|=>|[:=])\x20?|\x20is\x20)["'`]?(?P<value>[^\s"'`<>,;]{6,})"""
    r"""|(?:authorization:\x20?)?bearer\x20(?P<bearer>[^\s"'`<>,;]{6,})"""
    r"""|://[^\s/:@]{1,64}:(?P<inside>[^\s/@]{6,})@""",
    re.ASCII | re.IGNORECASE,
)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "bearer", "://")

#: Passwords that are tried first, the most common ones in front.
FIRST_GUESSES = (
    "password 123456 qwerty letmein admin welcome secret changeme default monkey dragon master login test guest "
    "example sample placeholder your none null true false undefined redacted hidden xxxx"
).split()

#: Letters that digits and signs stand for in a word.
STANDS_FOR = str.maketrans("013457@$", "oieastas")

LONGEST_WORD = 24
LONGEST_UNIT = 8

#: Bits to choose one of the four patterns.
PATTERN_BITS = 2.0

#: Keys of a keyboard, every row half a key to the right of the one above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")

_YEAR = r"(?:19|20)[0-9]{2}"
_MONTH, _DAY = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12][0-9]|3[01])"
_DATE = re.compile(
    rf"(?=({_YEAR}([-/._]?){_MONTH}\2{_DAY}|{_DAY}([-/._]?){_MONTH}\3{_YEAR}|{_MONTH}([-/._]?){_DAY}\4{_YEAR}))"
)
_YEARS = re.compile(rf"(?=({_YEAR}))")
DATE_BITS, YEAR_BITS = log2(200 * 366), log2(200)


def _neighbours() -> dict[str, str]:
    places = {key: (row, 2 * column + row) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
    return {
        key: "".join(k for k, (r, x) in places.items() if abs(r - row) <= 1 and 0 < abs(x - at) + abs(r - row) <= 2)
        for key, (row, at) in places.items()
    }


NEXT_TO = _neighbours()


def character_bits(c: str) -> float:
    """Bits of one character among its kind."""
    if c.isdigit():
        return log2(10)
    return log2(26) if c.isascii() and c.isalpha() else log2(33)


class GuessCost:
    """Guess costs by a list of words, the most common first."""

    def __init__(self, words: list[str]):
        self.rank: dict[str, int] = {}
        for word in [*FIRST_GUESSES, *words]:
            self.rank.setdefault(word, len(self.rank) + 1)

    def _words(self, value: str) -> Iterator[tuple[int, int, float]]:
        lower = value.lower() if value.isascii() else value
        plain = lower.translate(STANDS_FOR)
        for end in range(3, len(value) + 1):
            for start in range(max(0, end - LONGEST_WORD), end - 2):
                rank = self.rank.get(lower[start:end])
                swapped = 0
                if rank is None:
                    rank = self.rank.get(plain[start:end])
                    if rank is None:
                        continue
                    swapped = sum(a != b for a, b in zip(lower[start:end], plain[start:end]))
                capitals = sum(a != b for a, b in zip(value[start + 1 : end], lower[start + 1 : end]))
                first = value[start] != lower[start]
                yield start, end, log2(rank) + swapped + first + min(capitals, 1 + (end - start - 1 - capitals))

    def patterns(self, value: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and bits of all words and dates, and of the longest repeats and keyboard walks."""
        yield from self._words(value)
        for pattern, bits in ((_DATE, DATE_BITS), (_YEARS, YEAR_BITS)):
            for m in pattern.finditer(value):
                yield *m.span(1), bits
        for unit in range(1, LONGEST_UNIT + 1):
            same = 0
            for i in range(unit, len(value) + 1):
                if i < len(value) and value[i] == value[i - unit]:
                    same += 1
                    continue
                if same >= max(unit, 2):
                    start = i - same - unit
                    times = (same + unit) // unit
                    once = sum(map(character_bits, value[start : start + unit]))
                    yield start, start + times * unit, once + log2(times)
                same = 0
        start = turns = 0
        lower = value.lower() if value.isascii() else value
        for i in range(1, len(lower) + 1):
            if i < len(lower) and lower[i] in NEXT_TO.get(lower[i - 1], ""):
                step = ord(lower[i]) - ord(lower[i - 1]), NEXT_TO[lower[i - 1]].index(lower[i])
                turns += i - start < 2 or step != last
                last = step
                continue
            if i - start >= 3:
                yield start, i, log2(len(NEXT_TO)) + log2(i - start) + turns
            start, turns = i, 0

    def bits(self, value: str) -> float:
        """The cost of the cheapest segmentation."""
        ending: dict[int, list[tuple[int, float]]] = {}
        for start, end, bits in self.patterns(value):
            ending.setdefault(end, []).append((start, bits + PATTERN_BITS))
        cost = [0.0]
        for end, c in enumerate(value, 1):
            best = cost[-1] + character_bits(c)
            for start, bits in ending.get(end, ()):
                best = min(best, cost[start] + bits)
            cost.append(best)
        return cost[-1]


@cache
def public_words(folder: str) -> GuessCost:
    """Costs by the whole words of a public vocabulary, whose ids ascend from common to rare."""
    with open(os.path.join(folder, "word_bpe_49k.json")) as file:
        ids = json.load(file)["model"]["vocab"]
    words = sorted((i, w[:-4]) for w, i in ids.items() if w.endswith("</w>"))
    return GuessCost([w for _, w in words if len(w) > 2 and w.isascii() and w.isalpha()])


def pattern_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans of the kinds with a form of their own."""
    for m in _ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= 6:
            yield *m.span(), "assign"
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield *m.span(), "access"
    for m in _HEX.finditer(text):
        yield *m.span(), "hex"


def secret_spans(text: str, cost: GuessCost, min_bits: float = MIN_BITS) -> Iterator[tuple[int, int, str]]:
    """Values that stand where a credential belongs and are hard to guess."""
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        for m in _CONTEXT.finditer(text):
            if cost.bits(m[m.lastgroup]) >= min_bits:
                yield *m.span(m.lastgroup), SECRET


def found_secrets(text: Column, folder: str | None = None, min_bits: float = MIN_BITS) -> Column:
    """All spans of a text as an array of ``start, stop, kind``, ordered by start and kind."""
    folder = folder or vocabulary_folder()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start:long,stop:long,kind:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        cost, out = public_words(folder), []
        for value in texts:
            text = value.as_py() or ""
            found = [*pattern_spans(text), *secret_spans(text, cost, min_bits)]
            found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            out.append([{"start": a, "stop": b, "kind": k} for a, b, k in found])
        return pa.array(out, kind)

    return spans(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table.

    The counts and ``base_sha256`` are of spans found by pattern, ``spans`` lists all.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", found_secrets(F.col("text")).alias("spans"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(of_kinds(*PATTERN_KINDS)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
