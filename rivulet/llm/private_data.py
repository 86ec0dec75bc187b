"""Personal data and secrets in texts.

E-mail addresses, IP addresses, card and phone numbers have exact forms and are found by
pattern; check digits and ranges rule out lookalikes.  Secrets (keys, tokens, passwords)
have no form of their own.  They are found by a linear-chain conditional random field
over the shapes of words: which kinds of characters a word has, how long it is, and
what stands around it.  It is trained on a small labelled table and decoded by Viterbi,
for all lines of a batch at once.  It also finds the other kinds where their form is not
exact, such as a mistyped card number.  Its spans stand beside those found by pattern,
also where they overlap, unless one of the same kind covers them.  Texts never leave the
executors.

Offsets count code points, ends are exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.private_examples import EXAMPLES
from rivulet.sources.tables import read_table

#: Kinds found by pattern, in the order of spans with the same start.
PATTERN_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
KINDS = (*PATTERN_KINDS, SECRET)

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looking out from every ``@``."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All spans of the kinds with an exact form."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
                found.append((*m.span(), "phone"))
    return found


# Word shapes.  A word is a run of letters, digits, underscores and non-ASCII characters;
# any other visible character is a word of its own.

_BITS = np.zeros(256, np.uint8)
for _chars, _bit in ((b"0123456789", 1), (b"abcdef", 2), (b"ghijklmnopqrstuvwxyz_", 4), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 8)):
    _BITS[list(_chars)] = _bit
_BITS[128:] = 16
_VISIBLE = np.ones(256, bool)
_VISIBLE[:33] = _VISIBLE[127] = False
_LENGTHS = np.array([2, 4, 8, 16, 32])
SHAPES = 32 * 6 + 128

#: The sort of every shape: letters, digits or both, short or long; other characters are sorts of their own.
_KINDS, _SIZES = np.divmod(np.arange(32 * 6), 6)
_WORD_SORTS = ((_KINDS & 1) + 2 * (_KINDS > 1)) * 2 + (_SIZES > 2)
SORTS = np.concatenate([_WORD_SORTS, np.arange(8, 8 + 129)])

#: Neighbours whose shapes count, relative to the word.
AROUND = (-2, -1, 0, 1, 2)


def word_shapes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, shape and line number of every word in UTF-8 bytes."""
    bits = _BITS[data]
    inside = bits > 0
    starts = np.nonzero(_VISIBLE[data] & ~(inside & np.concatenate([[False], inside[:-1]])))[0]
    if not len(starts):
        return starts, starts, starts, starts
    ends = starts + 1
    word = inside[starts]
    stops = np.nonzero(inside & ~np.concatenate([inside[1:], [False]]))[0] + 1
    ends[word] = stops
    size = ends - starts
    kinds = np.bitwise_or.reduceat(bits, starts).astype(np.int64)
    shape = np.where(word, kinds * 6 + np.searchsorted(_LENGTHS, size, side="right"), 32 * 6 + (data[starts] & 127))
    return starts, ends, shape, np.cumsum(data == 10)[starts]


class WordTagger:
    """Linear-chain conditional random field: label 0 is plain text, the others are ``KINDS``."""

    def __init__(self, labels: int = len(KINDS) + 1):
        self.shape = np.zeros((len(AROUND), SHAPES + 1, labels))
        self.follows = np.zeros((labels, labels))

    def _around(self, shapes: np.ndarray, line: np.ndarray) -> np.ndarray:
        """Shapes of every word's neighbours in its line; the last shape stands for none."""
        n = len(shapes)
        out = np.full((len(AROUND), n), SHAPES)
        for k, step in enumerate(AROUND):
            to = slice(max(0, -step), n - max(0, step))
            other = slice(max(0, step), n + min(0, step))
            out[k, to] = np.where(line[to] == line[other], shapes[other], SHAPES)
        return out

    def scores(self, shapes: np.ndarray, line: np.ndarray) -> np.ndarray:
        around = self._around(shapes, line)
        return sum(self.shape[k][around[k]] for k in range(len(AROUND)))

    def fit(self, shapes: np.ndarray, line: np.ndarray, labels: np.ndarray, steps: int = 200) -> None:
        """Raise the likelihood of the labels by gradient steps, shorter where many were made, with light shrinkage.

        Shapes of one sort also learn together, so that a rare shape is judged like its kin.
        """
        around = self._around(shapes, line)
        begins = np.diff(line, prepend=-1) != 0
        row = np.cumsum(begins) - 1
        place = np.arange(len(line)) - np.nonzero(begins)[0][row]
        k = self.follows.shape[0]
        goal = np.zeros((k, k))
        np.add.at(goal, (labels[:-1][~begins[1:]], labels[1:][~begins[1:]]), 1)
        parts = [self.shape, np.zeros((len(AROUND), SORTS.max() + 1, k)), self.follows]
        made = [np.full_like(w, 1e-6) for w in parts]
        for _ in range(steps):
            score = sum(parts[0][j][around[j]] + parts[1][j][SORTS[around[j]]] for j in range(len(AROUND)))
            chance, follows = self._expect(score, row, place)
            off = np.eye(k)[labels] - chance
            step = [np.zeros_like(parts[0]), np.zeros_like(parts[1]), goal - follows]
            for j in range(len(AROUND)):
                np.add.at(step[0][j], around[j], off)
                np.add.at(step[1][j], SORTS[around[j]], off)
            for w, m, g in zip(parts, made, step):
                g -= 0.05 * w
                m += g * g
                w += 0.3 * g / np.sqrt(m)
        self.shape += parts[1][:, SORTS]

    def _expect(self, score: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of every label at every word, and the expected label pairs, for all lines at once."""
        up = np.exp(self.follows)
        shape = (row[-1] + 1, place.max() + 1, score.shape[1])
        each, there = np.ones(shape), np.zeros(shape[:2], bool)
        each[row, place] = np.exp(score - score.max(axis=1, keepdims=True))
        there[row, place] = True
        before, after = each.copy(), np.ones(shape)
        for i in range(1, shape[1]):
            before[:, i] *= before[:, i - 1] @ up
            before[:, i] /= before[:, i].sum(axis=1, keepdims=True)
        for i in range(shape[1] - 2, -1, -1):
            back = (each[:, i + 1] * after[:, i + 1]) @ up.T
            after[:, i] = np.where(there[:, i + 1, None], back / back.sum(axis=1, keepdims=True), 1)
        chance = (before * after)[row, place]
        pairs = before[:, :-1, :, None] * up * (each * after)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return chance / chance.sum(axis=1, keepdims=True), pairs[there[:, 1:]].sum(axis=0)

    def decode(self, shapes: np.ndarray, line: np.ndarray) -> np.ndarray:
        """The likeliest labels of all lines: one Viterbi step at a time for all lines that go on."""
        n = len(shapes)
        if not n:
            return np.zeros(0, np.int64)
        score = self.scores(shapes, line)
        first = np.nonzero(np.diff(line, prepend=-1))[0]
        size = np.diff(first, append=n)
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        going = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right")
        came_from = np.zeros(score.shape, np.int8)
        best = score[first]
        for i in range(1, size[0]):
            at = first[: going[i]] + i
            paths = best[: going[i], :, None] + self.follows
            came_from[at] = paths.argmax(axis=1)
            best[: going[i]] = paths.max(axis=1) + score[at]
        labels = np.zeros(n, np.int64)
        label = best.argmax(axis=1)
        for i in range(size[0] - 1, -1, -1):
            at = first[: going[i]] + i
            labels[at] = label[: going[i]]
            label[: going[i]] = came_from[at, label[: going[i]]]
        return labels


def train(examples: list[str] = EXAMPLES) -> WordTagger:
    """Fit on texts with marked spans: ``{kind|text}``."""
    plain, marks = [], []
    for example in examples:
        at, text = 0, b""
        for m in re.finditer(r"\{(\w+)\|([^}]*)\}", example):
            text += example[at : m.start()].encode()
            marks.append((sum(map(len, plain)) + len(text), KINDS.index(m[1]) + 1, len(m[2].encode())))
            text += m[2].encode()
            at = m.end()
        plain.append(text + example[at:].encode() + b"\n")
    starts, _, shapes, line = word_shapes(np.frombuffer(b"".join(plain), np.uint8))
    labels = np.zeros(len(starts), np.int64)
    for start, label, size in marks:
        labels[(starts >= start) & (starts < start + size)] = label
    tagger = WordTagger()
    tagger.fit(shapes, line, labels)
    return tagger


#: Bytes of text whose words are decoded together.
BATCH_BYTES = 1 << 22


def tagged_spans(texts: list[bytes], tagger: WordTagger) -> list[list[Span]]:
    """For every UTF-8 text the byte spans that the tagger finds: neighbouring words of one kind.

    Only card and phone numbers go on after white space.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    starts, ends, shapes, line = word_shapes(data)
    labels = tagger.decode(shapes, line)
    found: list[list[Span]] = [[] for _ in texts]
    tagged = np.nonzero(labels)[0]
    if not len(tagged):
        return found
    a, b = tagged[:-1], tagged[1:]
    spaced = np.isin(labels[b], [KINDS.index(k) + 1 for k in ("card", "phone")])
    joined = (b == a + 1) & (labels[a] == labels[b]) & (line[a] == line[b]) & (spaced | (ends[a] == starts[b]))
    first, last = tagged[np.concatenate([[True], ~joined])], tagged[np.concatenate([~joined, [True]])]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owners = np.searchsorted(begins, starts[first], side="right") - 1
    for owner, i, j in zip(owners.tolist(), first.tolist(), last.tolist()):
        begin = begins[owner]
        found[owner].append((int(starts[i] - begin), int(ends[j] - begin), KINDS[labels[i] - 1]))
    return found


def text_spans(texts: list[str], tagger: WordTagger) -> Iterator[list[tuple[int, int, str, bool]]]:
    """All spans of every text, ordered by start and kind, and whether they have the exact form of their kind."""
    data = [t.encode() for t in texts]
    for text, raw, found in zip(texts, data, tagged_spans(data, tagger)):
        exact = pattern_spans(text)
        spans = [(*s, True) for s in exact]
        of_kind = {kind: [(a, b) for a, b, k in exact if k == kind] for kind in KINDS}
        at = end = 0
        for start, stop, kind in found:
            begin = end + len(raw[at:start].decode())
            at, end = stop, begin + len(raw[start:stop].decode())
            before = bisect_right(of_kind[kind], (begin, len(text) + 1))
            if not before or of_kind[kind][before - 1][1] < end:
                spans.append((begin, end, kind, False))
        yield sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def private_spans(text: Column, tagger: WordTagger) -> Column:
    """Spans of a text as an array of ``start, stop, kind, exact``."""
    kind = pa.list_(
        pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string()), ("exact", pa.bool_())])
    )

    @F.arrow_udf("array<struct<start:long,stop:long,kind:string,exact:boolean>>")
    def spans(batch: pa.Array) -> pa.Array:
        out, held, size = [], [], 0
        for text in batch:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= BATCH_BYTES:
                out += text_spans(held, tagger)
                held, size = [], 0
        out += text_spans(held, tagger)
        return pa.array([[{"start": a, "stop": b, "kind": k, "exact": e} for a, b, k, e in s] for s in out], kind)

    return spans(text)


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table.

    The counts and ``base_sha256`` are of spans with an exact form, ``spans`` lists all.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", private_spans(F.col("text"), train()).alias("spans")
    )

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["exact"] & s["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(of_kinds(*PATTERN_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
