"""Removal of benchmark passages from training texts.

Test items are put into a generalised suffix automaton over words.  Training texts
stream through it, and at every word it knows the longest run of words ending there
that also occurs in some item.  Where the run is as long as a window, the last
``WINDOW_WORDS`` words are a hit; a shorter item counts as one window.  A text is
contaminated when hits make up at least ``MIN_SHARE`` of its words.

A word is a run of ASCII letters, digits and non-ASCII characters; case is ignored
for A-Z.  Null texts have no words, and items without words are ignored.  Items with a
null id count like others but aren't listed.  No items leave every text clean.  Long items are cut with an overlap
that loses no window, and the parts are dealt to blocks of about ``BLOCK_WORDS``
words: one automaton each, one pass over the texts each, whose hits are written before
the next block is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import work_dir
from rivulet.sources.tables import read_table

#: Shortest run of words that counts as taken from a longer item.
WINDOW_WORDS = 13

#: Share of a text's words from which on it is contaminated.
MIN_SHARE = 0.05

#: Words of test items in one automaton, which takes up to a kilobyte a word.
BLOCK_WORDS = 100_000

#: Longest part of an item that stays in one piece.
PART_WORDS = 2_000

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if WORD.match(bytes([b])) else 32 for b in range(256))

Item = tuple[int | None, list[bytes]]


def words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return (text or b"").translate(_LOWER_WORDS).split()


class ItemAutomaton:
    """Suffix automaton of all items, built one after the other from the same start.

    ``length[s]`` is the longest run that leads to state ``s`` and ``link[s]`` the
    state of its longest suffix that occurs elsewhere too.  ``windows[s]`` lists the
    windows that end in ``s``, each with its number of words and its items.
    """

    def __init__(self, items: Iterable[Item], window: int = WINDOW_WORDS):
        items = list(items)
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, sequence in items:
            state = 0
            for word in sequence:
                state = self._extended(state, word)
        self.windows = self._window_ends(items, window)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _branch(self, state: int, word: bytes) -> int:
        """The state of exactly the longest run of ``state`` plus ``word``, split off if it shares one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extended(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._branch(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._branch(last, word)
        return new

    def _window_ends(self, items: list[Item], window: int) -> list[tuple[tuple[int, frozenset[int | None]], ...]]:
        own: dict[int, dict[int, set[int | None]]] = {}
        for item, sequence in items:
            size = min(window, len(sequence))
            state = 0
            for place, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if place >= size:
                    end = state
                    while self.length[self.link[end]] >= size:
                        end = self.link[end]
                    own.setdefault(end, {}).setdefault(size, set()).add(item)
        ends: list[tuple[tuple[int, frozenset[int | None]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found = tuple((size, frozenset(ids)) for size, ids in own.get(state, {}).items())
            ends[state] = found + ends[self.link[state]]
        return ends

    def matches(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Spans of hit words, apart and in order, and the items whose windows occur."""
        following, link, length, windows = self.next, self.link, self.length, self.windows
        start = following[0]
        spans: list[tuple[int, int]] = []
        items: set[int | None] = set()
        state = run = 0
        for place, word in enumerate(text, 1):
            target = following[state].get(word) if state else start.get(word)
            while target is None and state:
                state = link[state]
                run = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state, run = target, run + 1
            if windows[state]:
                for size, ids in windows[state]:
                    if size <= run:
                        items |= ids
                        begin = place - size
                        while spans and spans[-1][1] >= begin:
                            begin = min(begin, spans.pop()[0])
                        spans.append((begin, place))
        return spans, items


def _item_parts(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words, size``: every item's normalised words, long ones in overlapping parts."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                sequence = words(text)
                for i in range(0, max(1, len(sequence) - window + 1), PART_WORDS):
                    part = sequence[i : i + PART_WORDS + window - 1]
                    rows.append((item, b" ".join(part), len(part)))
            ids, texts, sizes = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64())]
            yield pa.record_batch(columns, ["item_id", "words", "size"])

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parts, "item_id long, words binary, size long").where("size > 0")


def _matched(docs: DataFrame, block: list[Item], window: int) -> DataFrame:
    """One pass of all texts through the automaton of one block."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(block, window)
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            sizes, spans, items = [], [], []
            for text in batch["text"]:
                sequence = words(text.as_py())
                hits, found = automaton.matches(sequence)
                sizes.append(len(sequence))
                spans.append([{"start": a, "stop": b} for a, b in hits])
                items.append(sorted(found - {None}))
            columns = [pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.int64()))]
            yield pa.record_batch(
                [batch["doc_id"], batch["content"], *columns], ["doc_id", "content", "n_words", "spans", "items"]
            )

    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(
        matched,
        "doc_id long, content long, n_words long, spans array<struct<start:long,stop:long>>, items array<long>",
    )


def _together(passes: list[DataFrame]) -> DataFrame:
    """Put the hits of all further passes beside those of the first; equal rows have equal hits."""
    first, *others = passes
    if not others:
        return first
    hits = [p.where("size(spans) > 0").dropDuplicates(["doc_id", "content"]) for p in others]
    more = (
        reduce(DataFrame.unionByName, hits)
        .groupBy(F.col("doc_id").alias("id"), F.col("content").alias("hash"))
        .agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("hash"))
    return first.join(more, same, "left").select(
        "doc_id",
        "content",
        "n_words",
        F.concat("spans", F.coalesce("more_spans", F.expr("slice(spans, 1, 0)"))).alias("spans"),
        F.array_union("items", F.coalesce("more_items", F.expr("slice(items, 1, 0)"))).alias("items"),
    )


def _covered(spans: Column) -> Column:
    """Number of words in the union of spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
        lambda seen, span: F.struct(
            (seen["total"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["end"]))).alias("total"),
            F.greatest(seen["end"], span["stop"]).alias("end"),
        ),
        lambda seen: seen["total"],
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """What every document shares with the test items.

    Returns ``doc_id, content, n_words, n_hit, spans, items, contaminated``, one row per
    document: the hit words as spans of word numbers, and the ids of the items they
    come from.  ``content``, a hash of the text, tells rows with the same id apart.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "test-items")
    _item_parts(items, window).write.parquet(path)
    parts = spark.read.parquet(path)
    blocks = max(1, -(-(parts.agg(F.sum("size")).first()[0] or 0) // block_words))
    parts = parts.withColumn("block", F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)))
    passes = []
    for b in range(blocks):
        block = [(r.item_id, bytes(r.words).split()) for r in parts.where(parts.block == b).collect()]
        found = _matched(docs, block, window)
        if blocks > 1:  # only one block at a time is held outside the tasks
            found.write.parquet(f"{path}-{b}")
            found = spark.read.parquet(f"{path}-{b}")
        passes.append(found)
    hit = _covered(F.col("spans"))
    return _together(passes).select(
        "doc_id",
        "content",
        "n_words",
        hit.alias("n_hit"),
        "spans",
        "items",
        ((hit > 0) & (F.try_divide(hit, F.col("n_words")) >= min_share)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **limits) -> DataFrame:
    """The documents that aren't contaminated, unchanged and with all their columns."""
    no_id = F.lit(-(2**63))
    gone = (
        find_passages(docs, items, **limits)
        .where("contaminated")
        .select(F.coalesce("doc_id", no_id).alias("id"), "content")
    )
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"),
        F.xxhash64("text").alias("content"),
    )
    return rows.join(gone, ["id", "content"], "left_anti").select("document.*")


def cut_passages(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text without its hit words and what stands between them."""
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data)]
    kept, end = [], 0
    for start, stop in sorted(spans):
        kept.append(data[end : places[start][0]])
        end = max(end, places[stop - 1][1])
    return b"".join([*kept, data[end:]]).decode()


def drop_passages(docs: DataFrame, items: DataFrame, **limits) -> DataFrame:
    """All documents with all their columns, their texts without what they share with the test items."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            out.append(cut_passages(text, [(s["start"], s["stop"]) for s in found]) if found else text)
        return pa.array(out, pa.string())

    no_id = F.lit(-(2**63))
    hits = (
        find_passages(docs, items, **limits)
        .where("size(spans) > 0")
        .select(F.coalesce("doc_id", no_id).alias("id"), "content", "spans")
        .dropDuplicates(["id", "content"])
    )
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"),
        F.xxhash64("text").alias("content"),
    )
    text = cut(F.col("document")["text"], F.col("spans")).alias("text")
    return rows.join(hits, ["id", "content"], "left").select(
        *[text if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        "contaminated",
    )
