"""Counters: keyed and running counts, replay-safe totals and count histograms.

Running totals use a two-level prefix sum.  Rows are summed per
(key, block) where ``block`` is a coarse, order-preserving bucket (an hour of
event time, a range of txids); a running sum over that small table gives each
block's starting value, and rows are then accumulated only within their own
block.  A hot key (a third of all rows) is thereby spread over as many tasks as
it has blocks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    block: Column,
    value: Column | None = None,
    name: str = "running",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` (default 1 per row) over the rows of the
    same key up to and including this one in ``order``.  ``block`` must be
    non-decreasing in ``order``.  Null keys form their own group.

    Rows are shuffled once, on (key, block); the running value inside a block and
    the block's total come from windows over that partitioning.  Block totals are
    then summed over earlier blocks on a table with one row per (key, block) and
    joined back on the same (key, block) struct, so the large side is not
    shuffled again and its lineage is computed once.
    """
    v = F.lit(1).cast("long") if value is None else value.cast("long")
    gk = F.struct(*[F.col(k) for k in keys], block.alias("_blk")).alias("_gk")
    b = df.select("*", gk, v.alias("_v"))
    w_in = Window.partitionBy("_gk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("_gk")
    x = b.select("*", F.sum("_v").over(w_in).alias("_in"), F.sum("_v").over(w_all).alias("_bs"))
    blocks = x.groupBy("_gk").agg(F.first("_bs").alias("_bs"))
    w_before = (
        Window.partitionBy(*[F.col(f"_gk.{k}") for k in keys])
        .orderBy(F.col("_gk._blk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = blocks.select("_gk", F.coalesce(F.sum("_bs").over(w_before), F.lit(0)).alias("_before"))
    j = x.join(starts, ["_gk"])
    return j.withColumn(name, F.col("_before") + F.col("_in")).drop("_gk", "_v", "_in", "_bs", "_before")


def counts_at(
    occurrences: DataFrame, requests: DataFrame, key: str, ts: str, value: str, block_s: int = 60
) -> DataFrame:
    """Add ``total`` to requests: the sum of ``value`` over the key's occurrences up to the request's time.

    Requests are merged into their key's timeline as rows worth 0, after occurrences of the
    same instant, and the block-wise running total is read off at them.  So no request meets
    all occurrences of its key.
    """
    others = [c for c in requests.columns if c not in (key, ts)]
    timeline = occurrences.select(key, ts, F.col(value).alias("_n"), F.lit(0).alias("_kind")).unionByName(
        requests.select("*", F.lit(0).alias("_n"), F.lit(1).alias("_kind")), allowMissingColumns=True
    )
    block = F.floor(F.unix_micros(ts) / F.lit(block_s * 1_000_000))
    run = running_total(timeline, [key], [F.col(ts), F.col("_kind")], block, F.col("_n"), "total")
    return run.where("_kind = 1").select(key, ts, *others, "total")


def keyed_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key (null is a key); partial counts are merged map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_sum_sum(df: DataFrame, keys: list[str], b: str, c: str, names=("calls", "b", "c")) -> DataFrame:
    """A mergeable (count, sum b, sum c) per key; an empty group is (0, 0, 0)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(names[0]),
        F.coalesce(F.sum(b), F.lit(0)).cast("long").alias(names[1]),
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(names[2]),
    )


def count_with_previous(
    touches: DataFrame, key: str, txid: str = "txid", txid_block: int = 4096
) -> DataFrame:
    """Per (txid, key) touched in a batch: cumulative count after it and before it.

    ``touches`` has one row per occurrence.  Replaying a txid cannot change the
    result because counts are recomputed from the occurrences of each txid, not
    added to a stored total.  ``prev_count`` is null at a key's first batch.
    """
    per_batch = touches.groupBy(txid, key).agg(F.count(F.lit(1)).alias("_n"))
    run = running_total(
        per_batch, [key], [F.col(txid)], F.floor(F.col(txid) / txid_block), F.col("_n"), "count"
    )
    prev = F.col("count") - F.col("_n")
    return run.select(txid, key, "count", F.when(prev > 0, prev).alias("prev_count"))


def bucket_deltas(counts: DataFrame, key: str, size: int = 10, txid: str = "txid") -> DataFrame:
    """Signed moves between count buckets (bucket = count div size).

    A key's first sight adds +1 to its bucket; a bucket change adds +1 to the new
    bucket and -1 to the old one; otherwise there is no row.
    """
    new_b = F.floor(F.col("count") / size)
    old_b = F.floor(F.col("prev_count") / size)
    moves = F.filter(
        F.array(
            F.struct(new_b.alias("bucket"), F.lit(1).alias("delta"),
                     (F.col("prev_count").isNull() | (old_b != new_b)).alias("keep")),
            F.struct(old_b.alias("bucket"), F.lit(-1).alias("delta"),
                     (F.col("prev_count").isNotNull() & (old_b != new_b)).alias("keep")),
        ),
        lambda m: m["keep"],
    )
    out = counts.select(txid, key, F.inline(moves))
    return out.select(txid, key, F.col("bucket").cast("long"), F.col("delta").cast("int"))


def bucket_histogram(deltas: DataFrame, txid: str = "txid", txid_block: int = 4096) -> DataFrame:
    """Keys per bucket after each batch, for every (txid, bucket) that moved.

    An emptied bucket stays with 0.  Over all buckets the values sum to the
    number of distinct keys seen so far.
    """
    per_batch = deltas.groupBy(txid, "bucket").agg(F.sum("delta").alias("_d"))
    run = running_total(
        per_batch, ["bucket"], [F.col(txid)], F.floor(F.col(txid) / txid_block), F.col("_d"), "words"
    )
    return run.select(txid, "bucket", "words")


def approx_distinct(df: DataFrame, keys: list[str], col: str, name: str, lg_k: int = 13) -> DataFrame:
    """Distinct-count estimate per key from a mergeable HLL sketch with 2^lg_k registers."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias(name))


def sketches(df: DataFrame, keys: list[str], col: str, lg_k: int = 13) -> DataFrame:
    """HLL sketches per key, to be stored and merged later with ``merge_sketches``."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))


def merge_sketches(sk: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Estimate over merged sketches (e.g. daily sketches rolled up to weeks)."""
    return sk.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name))
