"""Which tokens of two tokenizers stand for the same text, and how reliably.

A text is encoded by a byte-level vocabulary and by a piece vocabulary.  Where a token of
both ends at the same byte, the text is cut, and all tokens between two cuts are linked.
A pair of ids counts in as many documents as hold it linked; the pairs with an id's
highest count tell what it usually becomes in the other vocabulary.

Counting pairs is an external sort.  Documents are encoded in segments of about
``SEGMENT_LINKS`` links.  A segment's pair-document records are sorted by pair, and its
pairs, each with its number of documents, are dealt by the last digits of the first id to
buckets: one compressed run per segment and bucket.  The documents stay behind, so a pair
that every document holds is one record per segment.  A bucket's runs are merged by a
heap.  All pairs of a first id come in a row, so when the next id begins, the highest
count is known, and the counts go back into an answer for every run.  Each segment then
adds up the answers of its own records per document.

Null and empty texts have no tokens, nor do texts that a tokenizer doesn't reproduce
byte by byte, such as those holding the mark that stands for a space in pieces.  Rows with
the same id are counted as documents of their own.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from heapq import merge
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm.byte_tokens import ByteTokens, SpacedWords, packed, vocabulary_folder
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

#: Links and documents whose records one task sorts at a time.
SEGMENT_LINKS = 2_000_000

#: Words whose ids are remembered, per vocabulary.
REMEMBERED = 300_000

#: Characters of text that are aligned together.
STEP_CHARS = 1 << 20

#: Tokens of both sides in a group from which on equal ones are counted, not listed.
LARGE_GROUP = 1 << 12

#: Bits of an id, and of a document's place in its segment.
ID_BITS = 16
DOC_BITS = 24

#: Stands for the pieces of a text that they don't give back.
ALTERED = packed([0xFFFFFFFF])

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What every piece stands for."""
    pieces = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return pieces


class Aligner:
    """Encodes texts with both vocabularies and links their tokens."""

    def __init__(self, folder: str):
        self.a = ByteTokens(folder, remembered=REMEMBERED, special=False)
        self.model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.b = SpacedWords(lambda text: self._pieces([text])[0], REMEMBERED)
        self.pieces = _piece_bytes(self.model)
        self.size_a = np.array([len(t) for t in self.a.tokens])
        self.size_b = np.array([len(t) for t in self.pieces])
        # Every id as text, followed by one of three separators.
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(1 << ID_BITS)]

    def _pieces(self, texts: list[str]) -> list[bytes]:
        """Piece ids of every text behind a space; an id that doesn't exist if the pieces don't give it back."""
        found = self.model.encode(texts, num_threads=1)
        pieces = self.pieces
        return [
            packed(ids) if b"".join([pieces[i] for i in ids]) == b" " + text.encode() else ALTERED
            for text, ids in zip(texts, found)
        ]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides; none unless both give back the text behind a space."""
        if text:
            b = np.frombuffer(self.b.after_space(text), "<u4").astype(np.int64)
            if b.max() < len(self.pieces):
                return np.frombuffer(self.a.after_space(text), "<u4").astype(np.int64), b
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[str | None]) -> tuple[pd.DataFrame, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Counts and written groups of every text; text, pair and number of all links between its tokens."""
        given = [t for t in texts if t]
        self.a.learn(given, self.a.plain_words)
        self.b.learn(given, self._pieces)
        sides = [self.tokens(t) for t in texts]
        counts = pd.DataFrame({"n_a": [len(a) for a, _ in sides], "n_b": [len(b) for _, b in sides]})
        a, b = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
        if not len(a):
            return counts.assign(n_groups=0, n_links=0, groups_sha256=""), (a, a, a)
        end_a, end_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        last_a, last_b = end_b[np.searchsorted(end_b, end_a)] == end_a, end_a[np.searchsorted(end_a, end_b)] == end_b
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = in_a.cumsum() - in_a, in_b.cumsum() - in_b
        text = np.repeat(np.arange(len(texts)), counts["n_a"])[first_a]

        large = in_a * in_b > LARGE_GROUP
        links = np.where(large, 0, in_a * in_b)
        group = np.repeat(np.arange(len(links)), links)
        place = np.arange(len(group)) - np.repeat(links.cumsum() - links, links)
        of_a, of_b = a[first_a[group] + place // in_b[group]], b[first_b[group] + place % in_b[group]]
        found = [(text[group], of_a << ID_BITS | of_b, np.ones(len(group), np.int64))]
        for g in np.nonzero(large)[0].tolist():
            ids_a, times_a = np.unique(a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
            ids_b, times_b = np.unique(b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
            pairs = (ids_a[:, None] << ID_BITS | ids_b).ravel()
            found.append((np.full(len(pairs), text[g]), pairs, np.outer(times_a, times_b).ravel()))

        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + first_b[group_a]] = a + (last_a << ID_BITS)
        order[np.arange(len(b)) + (first_a + in_a)[group_b]] = b + (last_b * 2 << ID_BITS)
        begin, hashes = 0, []
        for n in (counts["n_a"] + counts["n_b"]).tolist():
            written = b"".join(map(self.written.__getitem__, order[begin : begin + n].tolist()))
            hashes.append(sha256(written[:-1]).hexdigest() if n else "")
            begin += n
        counts["n_groups"] = np.bincount(text, minlength=len(texts))
        counts["n_links"] = np.bincount(text, in_a * in_b, len(texts)).astype(np.int64)
        counts["groups_sha256"] = hashes
        return counts, tuple(np.concatenate(x) for x in zip(*found))


@cache
def shared_aligner(folder: str) -> Aligner:
    """One aligner per Python worker, so that later tasks know the words of earlier ones."""
    return Aligner(folder)


def _zipped(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype("<u4").tobytes() for c in columns))


def _unzipped(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4").reshape(columns, -1).astype(np.int64)


def _dealt(pairs: np.ndarray, digits: int) -> np.ndarray:
    """Pairs with the last ``digits`` bits of their first id in front, so that sorting deals them to buckets."""
    a, b = pairs >> ID_BITS, pairs & ((1 << ID_BITS) - 1)
    return ((a & ((1 << digits) - 1)) << (ID_BITS - digits) | a >> digits) << ID_BITS | b


SEGMENT_SCHEMA = (
    "segment string, bucket int, run binary, records binary, doc_id array<long>, "
    + ", ".join(f"{c} array<long>" for c in COUNTS)
    + ", groups_sha256 array<string>"
)


def _segment_rows(segment: str, docs: pd.DataFrame, links: list, digits: int) -> pa.RecordBatch:
    """A row with a segment's documents and records, and a row for each of its runs."""
    doc, pair, times = (np.concatenate(x) for x in zip(*links))
    keys = _dealt(pair, digits) << DOC_BITS | doc
    order = np.argsort(keys)
    keys = keys[order]
    first = np.nonzero(np.diff(keys, prepend=-1))[0]
    times = np.add.reduceat(times[order], first) if len(first) else times
    keys = keys[first]
    pair = keys >> DOC_BITS
    begin = np.nonzero(np.diff(pair, prepend=-1))[0]
    size = np.diff(begin, append=len(pair))
    records = _zipped(keys & ((1 << DOC_BITS) - 1), times) if len(keys) else b""
    rows = {"segment": [segment], "bucket": [None], "run": [_zipped(size)], "records": [records]}
    pair = pair[begin]
    bucket = pair >> (2 * ID_BITS - digits)
    cuts = np.nonzero(np.diff(bucket, prepend=-1))[0]
    for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(pair)]):
        for name, value in (("segment", segment), ("bucket", int(bucket[i])), ("run", _zipped(pair[i:j], size[i:j])), ("records", None)):
            rows[name].append(value)
    arrays = {c: [docs[c].to_numpy()] + [None] * len(cuts) for c in ("doc_id", *COUNTS, "groups_sha256")}
    kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string())]
    return pa.record_batch([pa.array(v, k) for v, k in zip((rows | arrays).values(), kinds)], [*rows, *arrays])


def _segments(docs: DataFrame, folder: str, digits: int, segment_links: int) -> DataFrame:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(folder)
        parts, links, number, held, n_docs = [], [], 0, 0, 0
        for batch in batches:
            ids, at, size = batch["doc_id"].to_pylist(), 0, 0
            texts: list[str | None] = []
            for row, text in enumerate(batch["text"], 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size < STEP_CHARS and row < len(ids):
                    continue
                counts, (doc, pair, times) = aligner.align(texts)
                parts.append(counts.assign(doc_id=pd.array(ids[at:row], "Int64")))
                links.append((doc + n_docs, pair, times))
                held, n_docs = held + len(pair) + len(texts), n_docs + len(texts)
                at, size, texts = row, 0, []
                if held >= segment_links:
                    yield _segment_rows(f"{TaskContext.get().partitionId()}-{number}", pd.concat(parts), links, digits)
                    parts, links, number, held, n_docs = [], [], number + 1, 0, 0
        if parts:
            yield _segment_rows(f"{TaskContext.get().partitionId()}-{number}", pd.concat(parts), links, digits)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, SEGMENT_SCHEMA)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[array]:
    """For every pair of every sorted run its count over all runs, doubled, plus 1 if no pair of its first id has more."""

    def read(number: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for i in range(0, len(pairs), 256):
            yield from zip(pairs[i : i + 256].tolist(), repeat(number), counts[i : i + 256].tolist())

    answers = [array("L") for _ in runs]
    side, pair, most = -1, -1, 0
    totals: list[int] = []
    holders: list[tuple[int, int]] = []  # run and place in totals of the present first id's pairs

    def answer() -> None:
        best = max(totals, default=0)
        for number, place in holders:
            answers[number].append(2 * totals[place] + (totals[place] == best))

    for now, number, count in merge(*(read(i, *run) for i, run in enumerate(runs))):
        if now != pair:
            if now >> ID_BITS != side:
                answer()
                side, totals, holders = now >> ID_BITS, [], []
            pair = now
            totals.append(0)
        totals[-1] += count
        holders.append((number, len(totals) - 1))
    answer()
    return answers


def _merged(bucket: pd.DataFrame) -> pd.DataFrame:
    answers = merge_runs([tuple(_unzipped(run, 2)) for run in bucket["run"]])
    return pd.DataFrame(
        {"segment": bucket["segment"], "bucket": bucket["bucket"], "run": [_zipped(np.array(a, np.int64)) for a in answers]}
    )


def _returned(segment: pd.DataFrame) -> pd.DataFrame:
    """Add up the answers to a segment's runs per document."""
    own = segment["records"].notna()
    head = segment[own].iloc[0]
    out = pd.DataFrame({c: head[c] for c in ("doc_id", *COUNTS)})
    best = total = np.zeros(len(out), np.int64)
    if len(head["records"]):
        doc, times = _unzipped(head["records"], 2)
        runs = segment[~own].sort_values("bucket")["run"]
        answers = np.repeat(np.concatenate([_unzipped(r, 1)[0] for r in runs]), _unzipped(head["run"], 1)[0])
        best = np.bincount(doc, times * (answers & 1), len(out)).astype(np.int64)
        total = np.bincount(doc, times * (answers >> 1), len(out)).astype(np.int64)
    return out.assign(n_best=best, count_sum=total, groups_sha256=head["groups_sha256"])


def align_tokens(docs: DataFrame, folder: str | None = None, segment_links: int = SEGMENT_LINKS) -> DataFrame:
    """How the tokens of every document are linked.

    Returns one row per document: ``doc_id``; the tokens of both sides, groups and links
    (``n_a, n_b, n_groups, n_links``); ``n_best``, the links whose pair has its first id's
    highest count; ``count_sum``, the counts of all links together; and
    ``groups_sha256``, a digest of the ids by group.

    Runs per bucket and buckets per run both grow with the root of the number of documents.
    """
    spark = docs.sparkSession
    digits = min(ID_BITS, max(6, round(docs.count() ** 0.5 / 8).bit_length()))
    path = work_dir(spark, "token-pairs")
    _segments(docs, folder or vocabulary_folder(), digits, segment_links).write.parquet(path)
    segments = spark.read.parquet(path)
    runs = segments.where("bucket is not null").select("segment", "bucket", "run").repartition(1 << digits, "bucket")
    answers = runs.groupBy("bucket").applyInPandas(_merged, "segment string, bucket int, run binary")
    schema = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS, "n_best", "count_sum")) + ", groups_sha256 string"
    own = segments.where("bucket is null")
    return own.unionByName(answers, allowMissingColumns=True).groupBy("segment").applyInPandas(_returned, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table."""
    return align_tokens(read_table(spark, data_dir, "documents"))
