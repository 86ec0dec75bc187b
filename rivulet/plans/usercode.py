"""Jobs that run user-supplied code through the hooks of ``rivulet.functions.user``.

Each job pairs a hook with a small, realistic piece of user code: a word
splitter, a payload check, per-user counters, first-payload-wins and a batch
summary.  Tests compare each with the equivalent built-in expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import user
from rivulet.functions.payload import decode_utf8
from rivulet.plans.common import message_log, topic_records
from rivulet.plans.words import lines
from rivulet.sources import log as logpos
from rivulet.sources.tables import APP_EVENTS, distinct_copies, read_table

HOUR_US = 3600 * 1_000_000


def split_on_spaces(row: dict):
    """User table function: (pos, word) per space-separated token, trailing empties dropped."""
    s = row["sentence"]
    if s is None:
        return
    if s == "":
        yield (0, "")
        return
    stripped = s.rstrip(" ")
    if stripped == "":
        return
    for i, w in enumerate(stripped.split(" ")):
        yield (i, w)


def user_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line followed by one row per token, produced by a Python splitter."""
    src = lines(spark, data_dir, ["source", "ts", "sentence"]).select("line_id", "source", "ts", "sentence")
    fields = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType())])
    return user.table_function(src, split_on_spaces, fields)


def strict_utf8(values: pd.Series) -> pd.Series:
    """User predicate: the payload bytes are present and strictly valid UTF-8."""

    def ok(b) -> bool:
        if b is None:
            return False
        try:
            bytes(b).decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    return values.map(ok)


def user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose payload a user predicate accepts (strictly valid UTF-8)."""
    log = message_log(spark, data_dir)
    return log.where(user.predicate(strict_utf8)(F.col("value")))


def user_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: share events and follow events, summed by a user combiner."""
    shares = distinct_copies(read_table(spark, data_dir, "item_shares"), ["share_id"], ["sharer"]).select(
        F.col("sharer").alias("user"), F.lit(1).alias("s"), F.lit(0).alias("f")
    )
    follows = read_table(spark, data_dir, "follower_edges").distinct().select(
        F.col("user_name").alias("user"), F.lit(0).alias("s"), F.lit(1).alias("f")
    )
    rows = shares.unionByName(follows)
    schema = T.StructType([T.StructField("shares", T.LongType()), T.StructField("followers", T.LongType())])

    def init(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shares": pdf["s"].astype("int64"), "followers": pdf["f"].astype("int64")})

    return user.combine_per_key(rows, ["user"], init, {"shares": "sum", "followers": "sum"}, schema)


def user_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key: the first payload in log order, folded by user code (first wins)."""
    recs = topic_records(spark, data_dir, APP_EVENTS, ["timestamp", "key", "value"]).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    ).select(decode_utf8("key").alias("key_str"), "timestamp", "partition", "offset", "event")
    order = ["timestamp", "partition", "offset"]
    schema = T.StructType([
        T.StructField("first_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("event", T.StringType()),
    ])

    def first_wins(rows: pd.DataFrame) -> pd.DataFrame:
        # Rows of each piece arrive in log order: the first one of each wins.
        first = rows.groupby(["key_str", "_blk", "_piece"], sort=False, dropna=False).head(1)
        return first.rename(columns={"partition": "first_partition", "offset": "first_offset"})

    def earliest(states: pd.DataFrame) -> pd.DataFrame:
        # Piece states of each key arrive in order; the earliest one wins.
        return states.groupby(["key_str"], sort=False, dropna=False).head(1)

    block = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_US))
    return user.ordered_fold(recs, ["key_str"], order, block, first_wins, earliest, schema)


def user_batch_processor(spark: SparkSession, data_dir: str, consumer: str = "api-ingest") -> DataFrame:
    """Per consumer batch: records, tombstones and the time span, from user code
    that sees each (txid, partition) chunk and then the batch's partial results."""
    r = read_table(spark, data_dir, "batch_ranges").where(F.col("consumer") == consumer)
    last = logpos.effective_ranges(r, "last").select("txid", "topic", "partition", "start_offset", "next_offset")
    recs = topic_records(spark, data_dir, APP_EVENTS, ["timestamp", "value"]).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    rows = logpos.records_in_ranges(recs, last).select("txid", "partition", "timestamp", "value")
    partial = T.StructType([
        T.StructField("n", T.LongType()), T.StructField("tomb", T.LongType()),
        T.StructField("lo", T.TimestampType()), T.StructField("hi", T.TimestampType()),
    ])
    out = T.StructType([
        T.StructField("records", T.LongType()), T.StructField("tombstones", T.LongType()),
        T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType()),
    ])

    def process(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "n": [len(pdf)], "tomb": [int(pdf["value"].isna().sum())],
            "lo": [pdf["timestamp"].min()], "hi": [pdf["timestamp"].max()],
        })

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "records": [int(pdf["n"].sum())], "tombstones": [int(pdf["tomb"].sum())],
            "first_ts": [pdf["lo"].min()], "last_ts": [pdf["hi"].max()],
        })

    return user.batch_processor(rows, ["txid"], ["partition"], process, finish, partial, out)
