"""The one-shot join over streamed feeds.

Whether a key joins depends on all its rows: a second row of one feed, however late,
turns a joined key into a reject.  No bounded state can know that in advance.  So the
streams only store the rows that arrive, each batch once, and the join is decided when
its result is read.  It then equals the batch join over the same rows, in whatever
slices and order they came, and has each key once, joined or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins
from rivulet.streaming.batches import read_sink, write_batch


def follow_feed(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Store everything available in a streamed feed, then stop."""
    query = feed.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch, batch_id))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stored_feed(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows of a feed that any deployment has stored.

    A later deployment may have read some rows again and others for the first time, so a
    row is there as often as in the deployment that has it most often.
    """
    rows = read_sink(spark, sink, schema).drop("batch")
    columns = [c for c in rows.columns if c != "run"]
    copies = rows.groupBy(*columns, "run").count().groupBy(*columns).agg(F.max("count").alias("_copies"))
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*columns)


def joined_feeds(
    spark: SparkSession, sinks: dict[str, tuple[str, str]], time_col: str = "ts", timeout_s: float = 30.0
) -> tuple[DataFrame, DataFrame]:
    """Joined keys and the status of all keys (see ``joins.single_join``) from ``name: (sink, schema)``."""
    return joins.single_join({n: stored_feed(spark, *s) for n, s in sinks.items()}, time_col, timeout_s)
