"""Packing of documents into training sequences of a fixed number of tokens.

Documents are tokenised where they are read; only piece lengths are shuffled.  A
piece that fills a sequence has it to itself.  The others are dealt at random to
groups of about ``GROUP_PIECES``, so that each group sees the same mix of lengths,
and each group is packed by one task: best fit, longest pieces first, and then a
local search.  The search first exchanges pieces between sequences, one or two for one,
so that one of them becomes full and the other gets its room.  Then it takes the emptiest
sequence and hands its pieces to fuller ones, by moving a piece, or by exchanging it for
one or two shorter pieces.  Every step raises the sum of squared fills, and a sequence
that runs empty is saved.  This goes on until the tokens fit into no fewer sequences or
the search finds nothing more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.byte_tokens import ByteTokens, vocabulary_folder
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

SEQUENCE_TOKENS = 2048

#: The id that ends every document.
SEPARATOR = 0

#: Pieces that one task packs together.
GROUP_PIECES = 30_000

#: The search for better packings ends after this many rounds in a row without success.
ROUNDS = 2

#: Pieces of a bin that each of its pieces is paired with.
PAIRED = 12

#: The search ends after this many sequences in a row that it can't empty.
PATIENCE = 30


def token_pieces(
    docs: DataFrame, folder: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for the pieces of every document.

    A document is its text's ids and a closing separator; null texts are empty.
    Longer ones are cut into full pieces, of which the first may be shorter.  With
    ``keep_ids`` a column ``ids`` holds the tokens themselves.
    """
    folder = folder or vocabulary_folder()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(folder)
        end = SEPARATOR.to_bytes(4, "little")
        for batch in batches:
            rows, tokens_of = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokens.encode(text.as_py() or "") + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % sequence_tokens + 1
                piece = 0
                while start < total:
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part)))
                    if keep_ids:
                        tokens_of.append(np.frombuffer(part, "<i4"))
                    piece, start, stop = piece + 1, stop, stop + sequence_tokens
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] or [pa.array([], k) for k in kinds]
            if keep_ids:
                columns.append(pa.array(tokens_of, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.record_batch(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for every length: longest first, each into the fullest bin that takes it."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i] = b
        with_room[room - length].append(b)
        rooms |= 1 << (room - length)
    return bins


def fill_up(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange pieces between underfull bins so that one of them is full, as long as that works.

    A bin takes one or two pieces of another and gives one or two back that are shorter by
    just its room, so all the room ends up in few bins.  Bins with least room go first.
    """
    bins = bins.copy()
    room = (capacity - np.bincount(bins, lengths)).astype(np.int64).tolist()
    inside: list[list[int]] = [[] for _ in room]
    for piece, b in enumerate(bins.tolist()):
        if room[b]:
            inside[b].append(piece)
    size = lengths.tolist()
    holders: dict[int, dict[int, tuple[int, ...]]] = {}  # length of one or two pieces: bins that hold such, and which

    def choices(b: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        pieces = inside[b]
        for i, p in enumerate(pieces):
            yield size[p], (p,)
            for q in pieces[max(0, i - PAIRED) : i]:
                yield size[p] + size[q], (p, q)

    def listed(b: int, here: bool) -> None:
        for total, chosen in choices(b):
            if here:
                holders.setdefault(total, {}).setdefault(b, chosen)
            elif total in holders:
                holders[total].pop(b, None)

    waiting = sorted((b for b, r in enumerate(room) if 0 < r < capacity), key=room.__getitem__)
    for b in waiting:
        listed(b, True)
    while waiting:
        again = []
        for b in waiting:
            if not 0 < room[b] < capacity:
                continue
            for total, given in choices(b):
                other = next((o for o in holders.get(total + room[b], ()) if o != b), None)
                if other is None:
                    continue
                taken = holders[total + room[b]][other]
                if len(given) + len(taken) > 3:
                    continue
                listed(b, False)
                listed(other, False)
                inside[other] = [p for p in inside[other] if p not in taken] + list(given)
                bins[list(taken)], bins[list(given)] = b, other
                room[other] += room[b]
                room[b] = 0
                listed(other, True)
                again.append(other)
                break
        waiting = sorted(set(again), key=room.__getitem__)
    return bins


def _pairs(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours by length within every bin that has room."""
    order = np.lexsort((lengths, bins))
    order = order[room[bins[order]] > 0]
    a, b = order[:-1], order[1:]
    same = bins[a] == bins[b]
    return a[same], b[same]


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int, patience: int = PATIENCE) -> np.ndarray:
    """Improve a packing by local search until ``patience`` bins in a row can't be emptied."""
    if not len(lengths):
        return bins
    bins = bins.copy()
    room = capacity - np.bincount(bins, lengths).astype(np.int64)
    tried = np.zeros(len(room), bool)
    failures = 0
    while failures < patience:
        waiting = np.where(tried | (room == capacity), -1, room)
        source = int(waiting.argmax())
        if waiting[source] <= 0:
            break
        tried[source] = True
        first, second = _pairs(lengths, bins, room)
        while room[source] < capacity:
            inside = np.nonzero(bins == source)[0]
            for i in inside[np.argsort(-lengths[inside])].tolist():
                size = lengths[i]
                fits = np.where(room >= size, room, capacity + 1)
                fits[source] = capacity + 1
                target = int(fits.argmin())
                back: list[int] = []
                if fits[target] > capacity:
                    one = (lengths < size) & (room[bins] + lengths >= size) & (bins != source)
                    both = lengths[first] + lengths[second]
                    two = (both < size) & (room[bins[first]] + both >= size)
                    two &= (bins[first] == bins[second]) & (bins[first] != source)
                    best_one = int(np.where(one, lengths, capacity + 1).argmin())
                    best_two = int(np.where(two, both, capacity + 1).argmin()) if len(both) else -1
                    if one[best_one] and (best_two < 0 or not two[best_two] or lengths[best_one] <= both[best_two]):
                        back = [best_one]
                    elif best_two >= 0 and two[best_two]:
                        back = [int(first[best_two]), int(second[best_two])]
                    else:
                        continue
                    target = int(bins[back[0]])
                gain = size - lengths[back].sum()
                bins[i], bins[back] = target, source
                room[target] -= gain
                room[source] += gain
                break
            else:
                break
        failures = failures + 1 if room[source] < capacity else 0
    return bins


def packed(lengths: np.ndarray, capacity: int, rounds: int = ROUNDS) -> np.ndarray:
    """A bin for every length: best fit, then local search until ``rounds`` in a row save no bin."""
    bins = best_fit(lengths, capacity)
    least, used, failures = -(-int(lengths.sum()) // capacity), len(np.unique(bins)), 0
    while used > least and failures < rounds:
        bins = empty_bins(lengths, fill_up(lengths, bins, capacity), capacity)
        before, used = used, len(np.unique(bins))
        failures = failures + 1 if used == before else 0
    return bins


def _placed(capacity: int):
    def placed(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins = packed(lengths, capacity)
        out = group.assign(sequence_id=group["shard"].iloc[0] * (1 << 32) + bins).sort_values(["sequence_id", "row"])
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        return out[["row", "sequence_id", "offset"]]

    return placed


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place, to pieces with a ``length``.

    Sequences have no gaps.  No pieces give no sequences.
    """
    spark = pieces.sparkSession
    path = work_dir(spark, "pieces")
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    full = F.col("length") >= sequence_tokens
    short = pieces.where(~full)
    groups = max(1, -(-short.count() // group_pieces))
    places = (
        short.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("shard"))
        .groupBy("shard")
        .applyInPandas(_placed(sequence_tokens), "row long, sequence_id long, offset long")
    )
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    return short.join(places, "row").unionByName(alone).drop("row")


def pack_documents(docs: DataFrame, folder: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(token_pieces(docs, folder, keep_ids=keep_ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing of the whole ``documents`` table."""
    return pack_documents(read_table(spark, data_dir, "documents"))
