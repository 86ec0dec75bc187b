"""Reports over consumer bookkeeping: lag, fetch statistics, throughput, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.counters import running_total
from rivulet.operators.windows import slot_index, slot_time


def consumer_lag(heads: DataFrame, ranges: DataFrame) -> DataFrame:
    """Earliest, latest and consumed offsets and the lag, per partition and in total.

    ``heads``: (topic, partition, earliest, head_offset) of the log.  ``emitted``
    is the next unread offset (the greatest ``next_offset`` recorded), or the
    earliest offset for a partition the consumer never read.  The total row per
    consumer has a null partition and sums the four columns.
    """
    consumers = ranges.select("consumer", "topic").distinct()
    read = ranges.groupBy("consumer", "topic", "partition").agg(F.max("next_offset").alias("_next"))
    per = (
        consumers.join(heads, ["topic"])
        .join(read, ["consumer", "topic", "partition"], "left")
        .select(
            "consumer", "topic", "partition", "earliest",
            F.col("head_offset").alias("latest"),
            F.coalesce("_next", "earliest").alias("emitted"),
        )
        .withColumn("lag", F.col("latest") - F.col("emitted"))
    )
    totals = per.groupBy("consumer", "topic").agg(
        F.lit(None).cast("int").alias("partition"),
        *[F.sum(c).cast("long").alias(c) for c in ("earliest", "latest", "emitted", "lag")],
    )
    return per.unionByName(totals)


def fetch_stats(metrics: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Per (topic, partition, epoch-aligned bucket): latency max and mean (nulls
    ignored), calls and messages."""
    b = metrics.withColumn("_b", slot_index("fetched_at", bucket_s))
    agg = b.groupBy("topic", "partition", "_b").agg(
        F.max("latency_ms").alias("latency_max"),
        F.avg("latency_ms").alias("latency_mean"),
        F.count(F.lit(1)).alias("calls"),
        F.sum("messages").cast("long").alias("messages"),
    )
    return agg.select(
        "topic", "partition", slot_time("_b", bucket_s).alias("bucket_start"),
        "latency_max", "latency_mean", "calls", "messages",
    )


def throughput(records: DataFrame, ts: str = "timestamp", bucket_s: int = 5, group: str = "topic") -> DataFrame:
    """Cumulative records per second since the group's first record, per bucket."""
    per = records.groupBy(group, slot_index(ts, bucket_s).alias("_b")).agg(
        F.count(F.lit(1)).alias("rows_in_bucket")
    )
    # One row per topic; adaptive execution broadcasts it once its size is known.
    starts = records.groupBy(group).agg(F.min(ts).alias("_start"))
    run = running_total(
        per, [group], [F.col("_b")], F.floor(F.col("_b") / 65536), F.col("rows_in_bucket"), "cumulative"
    )
    j = run.join(starts, [group])
    end_us = (F.col("_b") + 1) * F.lit(bucket_s * 1_000_000)
    elapsed = (end_us - F.unix_micros("_start")) / F.lit(1_000_000.0)
    return j.select(
        group,
        slot_time("_b", bucket_s).alias("bucket_start"),
        "rows_in_bucket",
        "cumulative",
        elapsed.alias("elapsed_s"),
        (F.col("cumulative") / elapsed).alias("rate"),
    )


def coverage(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Interval coverage of ranges per ``keys`` by a sweep over range ends.

    Each range adds +1 at ``start_offset`` and -1 at ``next_offset``; the running
    depth between consecutive positions tells how many ranges cover that stretch.
    Only range ends are processed, never individual offsets.  Returns keys,
    consumed_to, covered (depth >= 1) and reread (depth >= 2).
    """
    r = ranges.where(F.col("next_offset") > F.col("start_offset"))
    ev = r.select(*keys, F.col("start_offset").alias("pos"), F.lit(1).alias("d")).unionByName(
        r.select(*keys, F.col("next_offset").alias("pos"), F.lit(-1).alias("d"))
    )
    pts = ev.groupBy(*keys, "pos").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("pos")
    seg = pts.select(
        *keys, "pos",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("depth"),
        F.lead("pos").over(w).alias("next_pos"),
    ).where(F.col("next_pos").isNotNull())
    length = F.col("next_pos") - F.col("pos")
    return seg.groupBy(*keys).agg(
        F.sum(F.when(F.col("depth") >= 1, length).otherwise(0)).cast("long").alias("covered"),
        F.sum(F.when(F.col("depth") >= 2, length).otherwise(0)).cast("long").alias("reread"),
    )
