"""Keyed state tables that survive replays: transactional and opaque.

A state row holds a key, its value (``count``), the txid that last wrote it and,
for opaque state, ``prev_count``: the value before that txid.

* Transactional: a batch whose txid is already stored for a key is skipped, so
  each txid is applied once per key (the first attempt that touched the key).
* Opaque: a replay of the stored txid is recomputed from ``prev_count``, so the
  last attempt of a txid wins, and a key touched only by a failed attempt rolls
  back to its value before that txid.

``apply_batch`` is the per-batch merge ``(state, deltas, txid) -> state`` used by
incremental runs; ``replay_*`` compute the state after all batches in one
aggregate, which is what the per-batch runs must end with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("transactional", "opaque")


def apply_batch(state: DataFrame, deltas: DataFrame, key: str, txid: int, mode: str) -> DataFrame:
    """Merge one attempt's deltas ``(key, delta)`` into the state table.

    Opaque state also carries ``undo_prev`` and ``undo_txid``: the
    ``prev_count`` and ``txid`` from before the stored txid, which is what a
    rollback restores.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    s, d = state.alias("s"), deltas.alias("d")
    j = s.join(d, F.col(f"s.{key}").eqNullSafe(F.col(f"d.{key}")), "full_outer")
    k = F.when(F.col("d.delta").isNotNull(), F.col(f"d.{key}")).otherwise(F.col(f"s.{key}"))
    touched = F.col("d.delta").isNotNull()
    same = F.coalesce(F.col("s.txid") == F.lit(txid), F.lit(False))
    count = F.coalesce(F.col("s.count"), F.lit(0))
    t = F.lit(txid).cast("long")
    if mode == "transactional":
        new_count = F.when(touched & ~same, count + F.col("d.delta")).otherwise(F.col("s.count"))
        new_txid = F.when(touched, t).otherwise(F.col("s.txid"))
        return j.select(k.alias(key), new_count.cast("long").alias("count"), new_txid.alias("txid"))
    base = F.when(same, F.col("s.prev_count")).otherwise(count)
    rolled = same & ~touched
    fresh = touched & ~same
    out = j.select(
        k.alias(key),
        F.when(touched, base + F.col("d.delta")).when(rolled, F.col("s.prev_count"))
        .otherwise(F.col("s.count")).cast("long").alias("count"),
        F.when(touched, base).when(rolled, F.col("s.undo_prev"))
        .otherwise(F.col("s.prev_count")).cast("long").alias("prev_count"),
        F.when(touched, t).when(rolled, F.col("s.undo_txid"))
        .otherwise(F.col("s.txid")).cast("long").alias("txid"),
        F.when(fresh, F.col("s.prev_count")).when(rolled, F.lit(None))
        .otherwise(F.col("s.undo_prev")).cast("long").alias("undo_prev"),
        F.when(fresh, F.col("s.txid")).when(rolled, F.lit(None))
        .otherwise(F.col("s.undo_txid")).cast("long").alias("undo_txid"),
    )
    # A key that only a failed attempt ever touched disappears on rollback.
    return out.where(F.col("txid").isNotNull())


def empty_state(spark, key: str, key_type: str, mode: str) -> DataFrame:
    """An empty state table for ``mode``."""
    cols = f"`{key}` {key_type}, count bigint, txid bigint"
    if mode == "opaque":
        cols = f"`{key}` {key_type}, count bigint, prev_count bigint, txid bigint, undo_prev bigint, undo_txid bigint"
    return spark.createDataFrame([], cols)


def replay_transactional(deltas: DataFrame, key: str) -> DataFrame:
    """State after all batches: per key and txid the first attempt's delta applies."""
    first = deltas.groupBy(key, "txid").agg(F.min(F.struct("attempt", "delta")).alias("_f"))
    return first.groupBy(key).agg(
        F.sum("_f.delta").cast("long").alias("count"), F.max("txid").alias("txid")
    )


def replay_opaque(deltas: DataFrame, key: str, last_attempts: DataFrame) -> DataFrame:
    """State after all batches: per txid only its last attempt counts.

    ``last_attempts`` has (txid, attempt) of each txid's final attempt; keys it
    does not touch keep their state from before that txid.
    """
    final = deltas.join(last_attempts, ["txid", "attempt"], "left_semi")
    last = final.groupBy(key).agg(
        F.sum("delta").cast("long").alias("count"),
        F.max(F.struct("txid", "delta")).alias("_l"),
    )
    return last.select(
        key,
        "count",
        (F.col("count") - F.col("_l.delta")).cast("long").alias("prev_count"),
        F.col("_l.txid").alias("txid"),
    )
