"""A log consumer that works in batches of limited size and records what each one read.

Every partition of the log delivers its next records in offset order, as many as fit into
``max_bytes`` and at least one.  The ranges of all finished batches are a table, which
replays, lag reports and later deployments use: a new one, with a checkpoint of its own,
reads the log from the beginning and goes on where the recorded ranges end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import RECORD_ID
from rivulet.streaming.batches import read_sink, run_id, write_batch
from rivulet.streaming.keyed import follow, read_batches, write_rows

RANGES = "txid long, topic string, partition int, start_offset long, next_offset long, records long, bytes long"
SIZES = "topic string, partition int, offset long, bytes long"


def cut_by_size(records: DataFrame, max_bytes: int) -> DataFrame:
    """Cut every partition's records (``topic, partition, offset, bytes, after, txid``) into batches.

    ``after`` and ``txid`` say where the partition's last batch ended and its number, or are
    null.  Returns the columns of ``RANGES`` and ``open``, true for the last batch of a
    partition, which further records may still fit into.  A partition is read once, in
    order, and never held as a whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, txid, start, end, count, size = None, 0, 0, 0, 0, 0

        def batch_row(is_open: bool) -> tuple:
            return (txid, *owner, start, end, count, size, is_open)

        for batch in batches:
            rows = []
            topics, partitions = batch["topic"].to_pylist(), batch["partition"].to_numpy()
            offsets, sizes = batch["offset"].to_numpy(), batch["bytes"].to_numpy()
            total = np.concatenate([[0], np.cumsum(sizes)])
            changes = np.nonzero(np.diff(partitions))[0] + 1
            topic_changes = [i for i in range(1, len(topics)) if topics[i] != topics[i - 1]]
            cuts = sorted({0, *changes.tolist(), *topic_changes, len(topics)})
            for at, stop in zip(cuts, cuts[1:]):
                if owner != (topics[at], int(partitions[at])):
                    if owner:
                        rows.append(batch_row(True))
                    owner, count, size = (topics[at], int(partitions[at])), 0, 0
                    after = batch["after"][at].as_py()
                    start = int(offsets[at]) if after is None else after
                    txid = (batch["txid"][at].as_py() or 0) + 1
                while at < stop:
                    fitting = int(np.searchsorted(total, total[at] + max_bytes - size, side="right")) - 1
                    fitting = min(max(fitting, at if count else at + 1), stop)
                    if fitting > at:
                        count, size = count + fitting - at, size + int(total[fitting] - total[at])
                        at, end = fitting, int(offsets[fitting - 1]) + 1
                    if at < stop:
                        rows.append(batch_row(False))
                        txid, start, count, size = txid + 1, end, 0, 0
            yield _rows(rows)
        if owner:
            yield _rows([batch_row(True)])

    ordered = records.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
    return ordered.mapInArrow(cut, f"{RANGES}, open boolean")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4, pa.bool_()]
    names = [c.split()[0] for c in f"{RANGES}, open boolean".split(", ")]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _last_batches(recorded: DataFrame) -> DataFrame:
    """End and number of every partition's last batch, read from the recorded ranges at once."""
    last = recorded.groupBy("topic", "partition").agg(F.max("next_offset").alias("after"), F.max("txid").alias("txid"))
    return recorded.sparkSession.createDataFrame(last.collect(), "topic string, partition int, after long, txid long")


def _after(last: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct records behind their partition's last batch, with its end and number."""
    found = records.select(*RECORD_ID, "bytes").distinct().join(F.broadcast(last), ["topic", "partition"], "left")
    return found.where("after is null or offset >= after")


def consume(log: DataFrame, ranges: str, root: str, max_bytes: int = 1 << 20) -> None:
    """Read everything available in a log stream and record the finished batches in the table ``ranges``."""

    def read(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
        new = batch.select(*RECORD_ID, size.cast("long").alias("bytes"))
        waiting = read_batches(spark, f"{root}/waiting", SIZES, batch_id - 2, batch_id).drop("batch")
        write_rows(new.unionByName(waiting), f"{root}/arrived", batch_id)
        arrived = read_batches(spark, f"{root}/arrived", SIZES, batch_id - 1, batch_id + 1)
        recorded = read_sink(spark, ranges, RANGES)
        others = recorded.where((F.col("run") != run_id(batch)) | (F.col("batch") < batch_id))
        done = cut_by_size(_after(_last_batches(others), arrived), max_bytes)
        write_batch(done.where("not open").drop("open"), ranges, batch, batch_id)
        last = _last_batches(read_sink(spark, ranges, RANGES))
        write_rows(_after(last, arrived).select(*RECORD_ID, "bytes"), f"{root}/waiting", batch_id)

    follow(log, read, root)


def consumed_batches(spark: SparkSession, ranges: str, root: str, max_bytes: int = 1 << 20) -> DataFrame:
    """The ranges of all batches, with what has arrived since the last finished one as each partition's last batch."""
    finished = read_sink(spark, ranges, RANGES)
    waiting = read_batches(spark, f"{root}/waiting", SIZES)
    newest = waiting.agg(F.max("batch")).first()[0]
    rest = cut_by_size(_after(_last_batches(finished), waiting.where(F.col("batch") == F.lit(newest))), max_bytes)
    return finished.drop("run", "batch").unionByName(rest.drop("open"))
