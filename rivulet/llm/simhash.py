"""Near-duplicate texts by 64-bit SimHash fingerprints.

A fingerprint is the majority vote of the hashes of all word shingles, so texts
that share most shingles differ in few bits.  Texts whose fingerprints differ in at
most ``radius`` bits are linked, and linked texts form groups.

Equal fingerprints are collapsed first.  The 64 bits are then cut into
``radius + 2`` blocks; two fingerprints within the radius agree in at least two
blocks, so each pair of blocks gives a table of buckets and together they miss no
link.  Inside a bucket, fingerprints are compared bit-sliced: 64 of them stand side by
side in a machine word per bit position, their distances to a query add up in
carry-save counters, and a word is given up once all its 64 distances exceed the
radius.  Buckets above ``BUCKET_ROWS`` are cut into parts, and every pair of parts
is compared by some task.  A task passes on a spanning forest of the links it finds,
never all pairs.

Null texts and texts without words have fingerprint zero and are linked like any
other.  Null ids get their group's smallest id.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42

#: Buckets with more fingerprints than this are compared in parts.
BUCKET_ROWS = 2048

#: Shingles whose hashes are unpacked at once.
VOTES = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text; A-Z are lower-cased, words end at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    n = len(words) - words_per_shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, VOTES):
        part = hashes[i : i + VOTES].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, content, bits`` of every document.

    ``bits`` is the fingerprint as a signed 64-bit number; ``content``, a hash of the
    text, tells rows with the same id apart.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter(
                (fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]), np.uint64, batch.num_rows
            )
            columns = [batch["doc_id"], batch["content"], pa.array(bits.view(np.int64))]
            yield pa.record_batch(columns, ["doc_id", "content", "bits"])

    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text")
    )
    return rows.mapInArrow(hashed, "doc_id long, content long, bits long")


def _block_masks(radius: int) -> list[int]:
    """For each pair of blocks, the bits of both."""
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def close_pairs(bits: np.ndarray, bucket: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)``, ``i < j``, of fingerprints in the same bucket within the radius.

    ``bucket`` must be sorted.  64 consecutive fingerprints share a word; each
    fingerprint is compared with the words that its bucket reaches from there on.
    """
    n = len(bits)
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    last = np.searchsorted(bucket, bucket, side="right") - 1
    first_word, last_word = np.arange(n) // 64, last // 64
    words = np.where(last > np.arange(n), last_word - first_word + 1, 0)
    query = np.repeat(np.arange(n), words)
    word = np.arange(len(query)) - np.repeat(np.cumsum(words) - words, words) + first_word[query]
    # planes[p, w]: bit p of the 64 fingerprints of word w
    padded = np.zeros(-(-n // 64) * 64, "<u8")
    padded[:n] = bits
    lanes = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(lanes.transpose(2, 0, 1)), axis=2, bitorder="little")
    planes = np.ascontiguousarray(planes).view("<u8")[:, :, 0]

    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    own = bits[query]
    over = np.zeros(len(query), np.uint64)
    # The counters, one bit of all distances each, start so high that they overflow beyond the radius.
    size = max(1, radius.bit_length())
    start = (1 << size) - (radius + 1)
    count = [np.full(len(query), full if start >> k & 1 else 0, np.uint64) for k in range(size)]
    for p in range(64):
        carry = planes[p, word] ^ (np.uint64(0) - (own >> np.uint64(p) & np.uint64(1)))
        for k in range(size):
            count[k], carry = count[k] ^ carry, count[k] & carry
        over |= carry
        if p % 4 == 3:
            alive = over != full
            if not alive.all():
                query, word, own, over = query[alive], word[alive], own[alive], over[alive]
                count = [c[alive] for c in count]
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(near)
    i, j = query[row], word[row] * 64 + lane
    keep = (j > i) & (j <= last[i])
    return i[keep], j[keep]


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` items linked by the pairs ``(i, j)``, the smallest item that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, before[i], low)
        np.minimum.at(root, before[j], low)
        root = root[root]
        if (root == before).all():
            return root


def _forest(rows: pa.Table, radius: int) -> pa.RecordBatch:
    """Links of a spanning forest in every bucket of these rows."""
    bits = rows["bits"].to_numpy().view(np.uint64)
    keys = [rows[c].to_numpy() for c in ("mask", "key", "part")]
    change = np.zeros(len(bits), bool)
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    i, j = close_pairs(bits, np.cumsum(change), radius)
    root = spanning_links(i, j, len(bits))
    linked = np.nonzero(root != np.arange(len(bits)))[0]
    signed = bits.view(np.int64)
    return pa.record_batch([pa.array(signed[linked]), pa.array(signed[root[linked]])], ["a", "b"])


def _compared(radius: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; an unfinished last bucket waits for the next batch."""
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            same = np.ones(rows.num_rows, bool)
            for c in ("mask", "key", "part"):
                values = rows[c].to_numpy()
                same &= values == values[-1]
            cut = int(np.argmax(same))
            held = rows.slice(cut)
            if cut:
                yield _forest(rows.slice(0, cut), radius)
        if held is not None:
            yield _forest(held, radius)

    return compared


def close_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) that join all within the radius."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(radius)]
    placed = prints.select("bits", F.explode(F.array(*map(F.lit, masks))).alias("mask")).withColumn(
        "key", F.col("bits").bitwiseAND(F.col("mask"))
    )
    buckets = placed.groupBy("mask", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / bucket_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    rows = (
        placed.join(buckets.withColumn("parts", parts), ["mask", "key"])
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            "bits",
            "mask",
            "key",
            (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).cast("long").alias("part"),
        )
    )
    return (
        rows.repartition("mask", "key", "part")
        .sortWithinPartitions("mask", "key", "part")
        .mapInArrow(_compared(radius), "a long, b long")
    )


def _grouped(docs: DataFrame, words_per_shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all documents, and for every fingerprint the ``root`` of its group."""
    path = work_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, words_per_shingle).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(prints, radius)).withColumnRenamed("node", "bits")
    roots = prints.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    return rows, roots


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``radius`` bits apart.
    """
    rows, roots = _grouped(docs, words_per_shingle, radius)
    lowest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(lowest, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Of rows that agree in id and text, one stays.
    """
    rows, roots = _grouped(docs, words_per_shingle, radius)
    no_id = F.lit(-(2**63))
    stays = (
        rows.join(roots.select("bits", "root"), "bits")
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", no_id).alias("id"), "content")).alias("first"))
        .select("first.id", "first.content")
    )
    named = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"),
        F.xxhash64("text").alias("content"),
    )
    copies = Window.partitionBy("id", "content").orderBy(F.lit(0))
    return (
        named.join(stays, ["id", "content"], "left_semi")
        .withColumn("place", F.row_number().over(copies))
        .where("place = 1")
        .select("document.*")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
