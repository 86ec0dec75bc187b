"""User activity that is kept current as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8, with_page_view
from rivulet.operators.counters import bucket_deltas
from rivulet.operators.ranking import rankings_over_time
from rivulet.streaming.keyed import KeyedState, follow, read_batches, write_rows

#: Registers of a summary as a power of 2: estimates are within 2 % in most cases.
SKETCH_SIZE = 14


def follow_hourly_users(log: DataFrame, root: str) -> None:
    """Store one mergeable summary of the users (record keys) per batch and hour of log time.

    Every event is read once, and counts in its hour however late it arrives.
    """

    def summarise(batch: DataFrame, batch_id: int) -> None:
        hours = batch.where("key is not null").groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        write_rows(hours.agg(F.hll_sketch_agg("key", SKETCH_SIZE).alias("users")), f"{root}/hours", batch_id)

    follow(log, summarise, root)


def users_in_last(spark: SparkSession, root: str, hours: int) -> DataFrame:
    """``window_end, users``: distinct users of the hours before every full hour, from the stored summaries."""
    stored = read_batches(spark, f"{root}/hours", "hour timestamp, users binary")
    merged = stored.groupBy("hour").agg(F.hll_union_agg("users").alias("users"))
    later = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("later")
    windows = merged.select("users", "hour", later).withColumn("window_end", F.timestamp_seconds(F.unix_seconds("hour") + F.col("later") * 3600))
    return windows.groupBy("window_end").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def _counts(spark: SparkSession, root: str) -> KeyedState:
    return KeyedState(spark, f"{root}/users", "user string, count long, previous long", ["user"])


def _buckets(spark: SparkSession, root: str) -> KeyedState:
    return KeyedState(spark, f"{root}/buckets", "bucket long, users long, previous long", ["bucket"])


def apply_attempt(events: DataFrame, txid: int, root: str, size: int = 10) -> None:
    """Count one attempt of a batch (a row with ``user`` per event) and keep the histogram of counts.

    Both states are stored under the batch's number.  A further attempt starts from what they
    were before the batch and replaces all that the earlier one changed.
    """
    spark = events.sparkSession
    new = events.groupBy("user").agg(F.count("*").alias("count"))
    changed = _counts(spark, root).add(txid, new, "count")
    moves = bucket_deltas(changed.select(F.lit(txid).alias("txid"), "user", "count", F.col("previous").alias("prev_count")), "user", size)
    _buckets(spark, root).add(txid, moves.groupBy("bucket").agg(F.sum("delta").alias("users")), "users")


def histogram_changes(spark: SparkSession, root: str) -> DataFrame:
    """``txid, bucket, users`` for every bucket that a batch changed."""
    changes = read_batches(spark, f"{root}/buckets/changes", "bucket long, users long, previous long")
    return changes.select(F.col("batch").cast("long").alias("txid"), "bucket", "users")


LAST_VIEWS = "userid string, minute long, seen struct<timestamp:timestamp,partition:int,offset:long>, pagename string"


def _last_views(spark: SparkSession, root: str) -> KeyedState:
    return KeyedState(spark, f"{root}/last-views", LAST_VIEWS, ["userid", "minute"])


def follow_last_pages(log: DataFrame, root: str) -> None:
    """Keep each known user's last page view of every minute, in whatever order the views arrive."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = with_page_view(batch.withColumn("event", decode_utf8("value")), "event")
        views = rows.where("readable and userid != 'anonymous'").select(
            "userid",
            F.floor(F.unix_seconds("timestamp") / 60).alias("minute"),
            F.struct("timestamp", "partition", "offset").alias("seen"),
            "pagename",
        )
        last = views.groupBy("userid", "minute").agg(F.max(F.struct("seen", "pagename")).alias("_last"))
        _last_views(batch.sparkSession, root).replace(batch_id, last.select("userid", "minute", "_last.*"), "seen > _old.seen")

    follow(log, keep, root)


def last_page_rankings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For every minute with a view, the pages on which most users were last seen: ``tick_end, rank, pagename, users``."""
    views = _last_views(spark, root).before()
    before = F.lag("pagename").over(Window.partitionBy("userid").orderBy("minute"))
    moves = views.select(F.col("minute").alias("tick"), "pagename", before.alias("_before")).where("not pagename <=> _before")
    changes = moves.select("tick", "pagename", F.lit(1).alias("delta")).unionByName(
        moves.where("_before is not null").select("tick", F.col("_before").alias("pagename"), F.lit(-1).alias("delta"))
    )
    top = rankings_over_time(changes, views.select(F.col("minute").alias("tick")).distinct(), "pagename", n)
    return top.select(F.timestamp_seconds((F.col("tick") + 1) * 60).alias("tick_end"), "rank", "pagename", F.col("count").alias("users"))
