"""The reach of every item, kept current while shares and follows arrive.

An item reaches a follower on the first day on which both a share of the item and the
follow of its sharer are there.  The stored table has one row per item with its days and the
number of followers first reached on each, not the followers themselves: these would be as
many as all items' reach together.  A micro-batch counts the items anew that it can change,
from the stored shares and follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.graph import newly_reached
from rivulet.streaming.keyed import KeyedState, follow

SHARES = ("shares", "item_url string, sharer string, day date", ["item_url", "sharer"])
FOLLOWS = ("follows", "sharer string, follower string, day date", ["sharer", "follower"])
REACHED = ("reached", "item_url string, days array<struct<day: date, new_reach: bigint>>", ["item_url"])


def _state(spark: SparkSession, root: str, table: tuple[str, str, list[str]]) -> KeyedState:
    name, schema, keys = table
    return KeyedState(spark, f"{root}/{name}", schema, keys)


def follow_reach(events: DataFrame, root: str) -> None:
    """Take in a stream of shares (``item_url, sharer, ts``) and follows (``sharer, follower, ts``), null elsewhere."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.min(F.to_date("ts")).alias("day")
        changed, present = {}, {}
        for table, rows in ((SHARES, "item_url is not null and sharer is not null"), (FOLLOWS, "item_url is null and follower is not null")):
            state = _state(spark, root, table)
            changed[table[0]] = state.replace(batch_id, batch.where(rows).groupBy(*table[2]).agg(day), "day < _old.day")
            present[table[0]] = state.before(batch_id + 1)

        followed = present["shares"].join(changed["follows"].select("sharer"), "sharer", "left_semi")
        touched = changed["shares"].select("item_url").unionByName(followed.select("item_url")).distinct()
        shares = present["shares"].join(touched, "item_url", "left_semi").withColumnRenamed("item_url", "item")
        days = F.array_sort(F.collect_list(F.struct("day", "new_reach"))).alias("days")
        reached = newly_reached(shares, present["follows"]).groupBy(F.col("item").alias("item_url")).agg(days)
        _state(spark, root, REACHED).store(batch_id, reached)

    follow(events, take_in, root)


def reach_by_day(spark: SparkSession, root: str) -> DataFrame:
    """``day, item_url, new_reach, reach``: followers reached for the first time that day, and all up to then."""
    new = _state(spark, root, REACHED).before().select("item_url", F.inline("days"))
    total = F.sum("new_reach").over(Window.partitionBy("item_url").orderBy("day"))
    return new.select("day", "item_url", "new_reach", total.alias("reach"))
