"""A table of every user's newest app event, kept up to date from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8, with_event_type
from rivulet.operators.dedup import latest_per_key
from rivulet.streaming.keyed import KeyedState, follow

ORDER = ["logged_at", "partition", "offset"]


def _table(spark: SparkSession, root: str) -> KeyedState:
    schema = "key_str string, event string, logged_at timestamp, partition int, offset long"
    return KeyedState(spark, f"{root}/newest", schema, ["key_str"])


def follow_latest(log: DataFrame, root: str) -> None:
    """Read everything available in a log stream and store each user's record if it is newer than the stored one.

    A tombstone is stored like any record: only so can it outlast an older event that
    arrives after it.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        records = batch.where("key is not null").select(
            decode_utf8("key").alias("key_str"),
            decode_utf8("value").alias("event"),
            F.col("timestamp").alias("logged_at"),
            "partition",
            "offset",
        )
        newest = latest_per_key(records, ["key_str"], [F.col(c) for c in ORDER], ["event", *ORDER])
        later = " > ".join(f"struct({', '.join(p + c for c in ORDER)})" for p in ("", "_old."))
        _table(batch.sparkSession, root).replace(batch_id, newest.select("key_str", "event", *ORDER), later)

    follow(log, update, root)


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The newest event of every user that has one; a user whose newest record is a tombstone has none."""
    newest = _table(spark, root).before().where("event is not null")
    return with_event_type(newest, "event").select("key_str", "event", "event_type", "logged_at")
