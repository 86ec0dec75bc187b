"""Keyed counts over a stream, kept across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.batches import read_sink, write_batch


def count_stream(stream: DataFrame, keys: list[str], sink: str, checkpoint: str) -> None:
    """Count rows per key until everything available is read.

    Counts live in the query's state store and survive restarts from the
    checkpoint.  Each micro-batch writes the keys whose counts changed (update
    mode) to its own folder, so a replayed batch rewrites the same folder.
    """
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch, batch_id)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_counts(
    spark: SparkSession, sink: str, key_schema: str, keys: list[str], inputs_overlap: bool = True
) -> DataFrame:
    """The latest count per key from the per-batch updates.

    A deployment's counts only grow, so its latest is the largest.  If a new deployment has
    read the same input from the beginning, the one that got furthest counts.  If each has
    read an input of its own (``inputs_overlap=False``), their counts add up.
    """
    updates = read_sink(spark, sink, f"{key_schema}, count long")
    latest = updates.groupBy(*keys, "run").agg(F.max("count").alias("count"))
    return latest.groupBy(*keys).agg((F.max if inputs_overlap else F.sum)("count").alias("count"))
