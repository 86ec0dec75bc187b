"""Positions in a partitioned log: saved offsets, heads, batch ranges and replays.

A consumer's bookkeeping is a table of half-open offset ranges
``[start_offset, next_offset)`` per (consumer, txid, attempt, topic, partition).
Matching log records to those ranges is a range join; it is done as an equi-join
on fixed-size offset bins, so every record meets only the few ranges that
overlap its bin instead of every range of its partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.counters import running_total
from rivulet.sources.tables import LOG_SCHEMA

RANGE_KEYS = ["consumer", "txid", "topic", "partition"]


def saved_offsets(ranges: DataFrame, consumer: str | None = None) -> DataFrame:
    """Per (consumer, topic, partition), the ``next_offset`` of the latest batch.

    The latest batch is the greatest txid, then the greatest attempt.  One row per
    partition the consumer has ever recorded, so the result is as small as the
    partition count.
    """
    if consumer is not None:
        ranges = ranges.where(F.col("consumer") == consumer)
    latest = F.max(F.struct("txid", "attempt", "next_offset"))
    return (
        ranges.groupBy("consumer", "topic", "partition")
        .agg(latest.alias("_l"))
        .select("consumer", "topic", "partition", F.col("_l.next_offset").alias("saved_offset"))
    )


def head_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): earliest offset and the head (greatest offset + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("head_offset")
    )


def consumer_topic(ranges: DataFrame, consumer: str) -> DataFrame:
    """The topic(s) a consumer reads, from its recorded ranges."""
    return ranges.where(F.col("consumer") == consumer).select("topic").distinct()


def pending_records(records: DataFrame, saved: DataFrame) -> DataFrame:
    """Records at or after their partition's saved offset.

    A partition without a saved offset starts at the head, so it contributes
    nothing: that is an inner join.
    """
    s = saved.select("topic", "partition", "saved_offset")
    return records.join(s, ["topic", "partition"]).where(
        F.col("offset") >= F.col("saved_offset")
    )


def start_offsets(heads: DataFrame, saved: DataFrame, cap: int) -> DataFrame:
    """Start offset per partition, jumping to the head for unusable saved offsets.

    The head is used when there is no saved offset, when it is <= 0, or when the
    consumer is more than ``cap`` records behind.  ``reset`` flags every jump.
    """
    s = saved.select("topic", "partition", "saved_offset")
    j = heads.join(s, ["topic", "partition"], "left")
    saved_o = F.col("saved_offset")
    head = F.col("head_offset")
    start = F.when(
        saved_o.isNull() | (saved_o <= 0) | ((head - saved_o) > F.lit(cap)), head
    ).otherwise(saved_o)
    return j.select(
        "topic",
        "partition",
        saved_o.alias("saved_offset"),
        head.alias("head_offset"),
        start.alias("start_offset"),
        (saved_o.isNull() | (start != saved_o)).alias("reset"),
    )


def effective_ranges(ranges: DataFrame, which: str = "last") -> DataFrame:
    """One range per (consumer, txid, topic, partition): its last or first attempt.

    ``last`` is what a replaying consumer finally committed; ``first`` is what a
    store that never re-applies a txid saw.
    """
    pick = F.max if which == "last" else F.min
    cols = ["attempt", "start_offset", "next_offset", "instance_id"]
    return (
        ranges.groupBy(*RANGE_KEYS)
        .agg(pick(F.struct(*cols)).alias("_r"))
        .select(*RANGE_KEYS, *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def attempt_ranges(ranges: DataFrame) -> DataFrame:
    """What each attempt of each txid covered.

    Attempt ``a`` of txid ``t`` covers, per partition, the range of the greatest
    attempt <= ``a`` recorded for that partition.  The ranges table is consumer
    bookkeeping (rows = batches x partitions), so the self-join stays small.
    """
    attempts = ranges.select("consumer", "txid", F.col("attempt").alias("run")).distinct()
    r = ranges.select(*RANGE_KEYS, "attempt", "start_offset", "next_offset")
    j = attempts.join(r, ["consumer", "txid"]).where(F.col("attempt") <= F.col("run"))
    best = F.max(F.struct("attempt", "start_offset", "next_offset")).alias("_r")
    return (
        j.groupBy("consumer", "txid", "run", "topic", "partition")
        .agg(best)
        .select(
            "consumer",
            "txid",
            F.col("run").alias("attempt"),
            "topic",
            "partition",
            F.col("_r.start_offset").alias("start_offset"),
            F.col("_r.next_offset").alias("next_offset"),
        )
    )


def bin_size_for(ranges: DataFrame, floor: int = 64, cap: int = 1 << 24) -> int:
    """A bin width near the mean range length, as a power of two.

    Then a range spans about two bins and a bin meets about two ranges per
    consumer and attempt, whatever the batch size is.  Only one number, from the
    small bookkeeping table, reaches the driver.
    """
    mean = ranges.where(F.col("next_offset") > F.col("start_offset")).agg(
        F.avg(F.col("next_offset") - F.col("start_offset"))
    ).first()[0]
    if mean is None:
        return floor
    size = floor
    while size < mean and size < cap:
        size *= 2
    return size


def records_in_ranges(records: DataFrame, ranges: DataFrame, bin_size: int | None = None) -> DataFrame:
    """Pair each record with every range of its topic and partition that holds it.

    ``start_offset <= offset < next_offset``; empty ranges match nothing.  Ranges
    are expanded to the offset bins they touch and joined on
    (topic, partition, bin), then the exact bounds are checked.  The bin width
    defaults to ``bin_size_for(ranges)``.
    """
    if bin_size is None:
        bin_size = bin_size_for(ranges)
    rb = (
        ranges.where(F.col("next_offset") > F.col("start_offset"))
        .withColumn(
            "_bin",
            F.explode(
                F.sequence(
                    F.floor(F.col("start_offset") / bin_size),
                    F.floor((F.col("next_offset") - 1) / bin_size),
                )
            ),
        )
    )
    rec = records.withColumn("_bin", F.floor(F.col("offset") / bin_size))
    joined = rec.join(rb, ["topic", "partition", "_bin"])
    return joined.where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("next_offset"))
    ).drop("_bin")


def assign_batches(lines: DataFrame, take: int = 3, block_rows: int = 1 << 16) -> DataFrame:
    """Cut each ordered log partition into consecutive batches of ``take`` rows.

    The k-th row of a partition by offset (k from 1) gets txid ``(k - 1) div take + 1``.
    """
    if take < 1:
        raise ValueError("take must be >= 1")
    numbered = running_total(
        lines, ["partition"], [F.col("offset")], F.floor(F.col("offset") / block_rows), name="_k"
    )
    return numbered.withColumn("txid", F.floor((F.col("_k") - 1) / take) + 1).drop("_k")


#: What a micro-batch reads at most, unless a number of files is asked for.
BATCH_BYTES = 64 << 30


def table_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A parquet table, one file or a folder of them, as a stream with a declared schema.

    Batches are limited by size, so many small files make few batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def first_offsets(log: DataFrame, start: str | dt.datetime | DataFrame) -> DataFrame:
    """Per partition the offset at which a new consumer starts.

    ``latest`` is the offset after the last record.  A time stands for the smallest
    offset of a record logged then or later, or else for the offset after the last record.
    A table of saved offsets (``topic, partition, saved_offset``) is taken as it is; of several
    for a partition, the smallest counts.
    """
    if isinstance(start, DataFrame):
        return start.groupBy("topic", "partition").agg(F.min("saved_offset").alias("first_offset"))
    by_partition, after_all = log.groupBy("topic", "partition"), F.max("offset") + 1
    if start == "latest":
        return by_partition.agg(after_all.alias("first_offset"))
    if not isinstance(start, dt.datetime):
        raise ValueError("start must be 'earliest', 'latest', a time or saved offsets")
    since = F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))
    return by_partition.agg(F.coalesce(F.min(since), after_all).alias("first_offset"))


def read_log_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    start: str | dt.datetime | DataFrame = "earliest",
    progress_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a log dump as a stream, with the declared log schema.

    The query's checkpoint keeps what has been read.  With another ``start`` than
    ``earliest`` (see ``first_offsets``), the first run records the start of every
    partition in ``progress_dir``, and later runs keep to it: nothing is delivered twice
    or skipped.  A partition that appears later is read from its beginning.
    """
    stream = table_stream(spark, path, LOG_SCHEMA, max_files_per_trigger)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    if isinstance(start, str) and start == "earliest":
        return stream
    if progress_dir is None:
        raise ValueError("a start other than 'earliest' needs a progress_dir to remember it")
    starts = f"{progress_dir.rstrip('/')}/first_offsets"
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{starts}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        log = spark.read.schema(LOG_SCHEMA).parquet(path)
        if topic is not None:
            log = log.where(F.col("topic") == topic)
        first_offsets(log, start).write.mode("overwrite").parquet(starts)
    first = spark.read.parquet(starts)
    return (
        stream.join(first, ["topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce("first_offset", F.lit(0)))
        .drop("first_offset")
    )
