"""State per key for any streaming job, kept as tables in the job's own folder.

Structured Streaming's built-in state serves what a single aggregate can express.  Jobs
that need more (the value before a batch, two states that change together, corrections of
what was emitted) keep their state here: every micro-batch reads what the batches before
it stored, and stores the rows it changes.  All of that happens as DataFrame operations, so
a frequent key is aggregated before it is shuffled and no key is gathered in one place.

A batch writes only to its own folders.  If it is replayed after a crash, it sees the state
from before its first attempt and overwrites what that wrote.  The state lives and dies with
the checkpoint: both are in the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.user import merge_states, ordered_fold

#: After so many batches of changes the whole state is written anew, so that reading it stays cheap.
FOLD_AFTER = 16


def batches_in(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches that were written to a folder, ascending."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(root))
    found = (int(name[6:]) for name in names if name.startswith("batch="))
    return sorted(b for b in found if fs.exists(root.suffix(f"/batch={b}/_SUCCESS")))


def read_batches(spark: SparkSession, path: str, schema: str, after: int = -1, before: int | None = None) -> DataFrame:
    """Rows of all batches of a folder between two numbers, without these, and ``batch``."""
    chosen = [b for b in batches_in(spark, path) if b > after and (before is None or b < before)]
    if not chosen:
        return spark.createDataFrame([], f"{schema}, batch long")
    reader = spark.read.schema(f"{schema}, batch long").option("basePath", path)
    return reader.parquet(*[f"{path}/batch={b}" for b in chosen])


def write_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, in place of those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


class KeyedState:
    """A table with one row per key, changed by every batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], fold_after: int = FOLD_AFTER):
        self.spark, self.path, self.schema, self.keys, self.fold_after = spark, path, schema, keys, fold_after

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, "batch")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
        return newest.select(*self.keys, *[F.col(f"_newest.{c}").alias(c) for c in values])

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The state that a batch finds, or the present one."""
        whole = [b for b in batches_in(self.spark, f"{self.path}/whole") if batch_id is None or b < batch_id]
        last = whole[-1] if whole else -1
        changes = read_batches(self.spark, f"{self.path}/changes", self.schema, last, batch_id)
        if not whole:
            written = [b for b in batches_in(self.spark, f"{self.path}/changes") if batch_id is None or b < batch_id]
            return self._latest(changes) if len(written) > 1 else changes.drop("batch")  # a batch has each key once
        stored = read_batches(self.spark, f"{self.path}/whole", self.schema, last - 1, last + 1)
        return self._latest(stored.unionByName(changes))

    def store(self, batch_id: int, changed: DataFrame) -> DataFrame:
        """Keep the new rows of all keys that a batch changes; returns them as stored."""
        write_rows(changed, f"{self.path}/changes", batch_id)
        stored = read_batches(self.spark, f"{self.path}/changes", self.schema, batch_id - 1, batch_id + 1)
        whole = [b for b in batches_in(self.spark, f"{self.path}/whole") if b < batch_id]
        since = [b for b in batches_in(self.spark, f"{self.path}/changes") if (whole or [-1])[-1] < b <= batch_id]
        if len(since) >= self.fold_after:
            old = self.before(batch_id).withColumn("batch", F.lit(batch_id - 1).cast("long"))
            write_rows(self._latest(old.unionByName(stored)), f"{self.path}/whole", batch_id)
        return stored.drop("batch")

    def replace(self, batch_id: int, rows: DataFrame, wins: str) -> DataFrame:
        """Store those of the rows, one per key, that are new or win against the stored one.

        ``wins`` is an SQL condition in which ``_old`` is the stored row, as in ``day < _old.day``.
        """
        old = self.before(batch_id)
        old = old.select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.struct(*old.columns).alias("_old"))
        found = rows.join(old, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys], "left")
        return self.store(batch_id, found.where(f"_old is null or ({wins})").select(*rows.columns))

    def add(self, batch_id: int, increments: DataFrame, value: str) -> DataFrame:
        """Add ``value`` of one row per key to the state's.

        Returns the rows of these keys as stored, which also have ``previous``, null for new keys.
        """
        old = self.before(batch_id).select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.col(value).alias("_old"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        total = F.col(value) + F.coalesce("_old", F.lit(0))
        joined = increments.join(old, same, "left")
        return self.store(batch_id, joined.select(*self.keys, total.alias(value), F.col("_old").alias("previous")))


def follow(stream: DataFrame, handle: Callable[[DataFrame, int], None], root: str) -> None:
    """Pass everything available in a stream to ``handle`` in micro-batches, then stop.

    A batch is computed once, however often ``handle`` uses it.  Running it again continues
    after the last finished batch.
    """

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(once).option("checkpointLocation", f"{root}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def folded_state(spark: SparkSession, keys: list[T.StructField], state_schema: T.StructType, root: str) -> KeyedState:
    """The states that ``follow_fold`` keeps."""
    fields = [*keys, *state_schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return KeyedState(spark, f"{root}/folded", schema, [k.name for k in keys])


def follow_fold(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    fold: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: T.StructType,
    root: str,
) -> None:
    """Fold a stream's rows per key with a user's own functions, going on from the stored states.

    ``fold`` and ``merge`` are those of ``functions.user.ordered_fold``.  Rows of one batch are
    taken in ``order``, and batches as they arrive.
    """

    def take_in(batch: DataFrame, batch_id: int) -> None:
        state = folded_state(batch.sparkSession, [batch.schema[k] for k in keys], state_schema, root)
        new = ordered_fold(batch, keys, order, block, fold, merge, state_schema)
        touched = batch.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        old = state.before(batch_id).join(touched, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")
        pieces = [df.withColumns({"_blk": F.lit(i).cast("long"), "_piece": F.lit(0).cast("long")}) for i, df in enumerate((old, new))]
        state.store(batch_id, merge_states(pieces[0].unionByName(pieces[1]), keys, merge))

    follow(stream, take_in, root)
