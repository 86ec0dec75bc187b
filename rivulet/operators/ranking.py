"""Rankings: top N by latest value, merged rankings, per-tick top N and top N of a map.

Ties are always broken by the key ascending, so a ranking is exact and does not
depend on arrival order.  A global top N is an ordered limit (planned as a
distributed take-ordered); a top N per group is a row_number filter that Spark
pre-limits inside each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.counters import running_total
from rivulet.operators.dedup import latest_per_key


def _check_n(n: int) -> None:
    if n < 1:
        raise ValueError("N must be >= 1")


def top_n(df: DataFrame, key: str, count: str = "count", n: int = 10, extra: list[str] | None = None) -> DataFrame:
    """The N rows with the largest ``count``, ties by ``key`` ascending, with ``rank`` from 1."""
    _check_n(n)
    extra = extra or []
    top = df.orderBy(F.col(count).desc(), F.col(key).asc()).limit(n)
    # At most n rows are left, so the unpartitioned numbering is tiny.
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count, *extra)


def top_n_of_updates(
    updates: DataFrame, key: str, count: str = "count", seq: str = "tick_end", n: int = 10
) -> DataFrame:
    """Rank keys by their latest update (greatest ``seq``), which replaces earlier ones.

    Rejects N < 1, null keys and negative counts, like a ranking that validates
    every entry it is given.
    """
    _check_n(n)
    latest = latest_per_key(updates, [key], [F.col(seq), F.col(count)], [count, seq])
    checked = latest.withColumn(
        count,
        F.when(F.col(key).isNull(), F.raise_error(F.lit("ranking key must not be null")))
        .when(F.col(count) < 0, F.raise_error(F.lit("ranking count must not be negative")))
        .otherwise(F.col(count)),
    )
    return top_n(checked, key, count, n, [seq])


def merge_rankings(
    rankings: list[DataFrame], key: str, count: str = "count", seq: str = "tick_end", n: int = 10
) -> DataFrame:
    """Merge partial rankings by replacement: per key the entry with the greatest
    ``seq`` (ties to the larger count) wins, counts are never added, zero counts
    are dropped, and the top N of the rest is returned."""
    _check_n(n)
    allr = rankings[0].select(key, count, seq)
    for r in rankings[1:]:
        allr = allr.unionByName(r.select(key, count, seq))
    latest = latest_per_key(allr, [key], [F.col(seq), F.col(count)], [count, seq])
    return top_n(latest.where(F.col(count) > 0), key, count, n, [seq])


def top_n_per_group(df: DataFrame, group: list[str], key: str, count: str = "count", n: int = 5) -> DataFrame:
    """Per group, the N rows with the largest count, ties by key; ``rank`` from 1."""
    _check_n(n)
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def rankings_over_time(changes: DataFrame, ticks: DataFrame, key: str, n: int = 10, block_ticks: int = 64) -> DataFrame:
    """The top N at every tick of ``ticks (tick)`` by a count that ``changes (key, tick, delta)`` move up and down.

    Returns ``tick, rank, key, count``; keys with count 0 are left out.  A count holds until the
    key's next change.  For each block of ticks, only keys are compared that at some tick
    have at least what N keys have at all times, so other keys cost one row per change
    and block.
    """
    _check_n(n)
    moved = changes.groupBy(key, "tick").agg(F.sum("delta").alias("_delta")).where("_delta != 0")
    counts = running_total(moved, [key], [F.col("tick")], F.floor(F.col("tick") / 4096), F.col("_delta"), "count")
    following = F.lead("tick").over(Window.partitionBy(key).orderBy("tick"))
    end = ticks.agg(F.max("tick") + 1).first()[0] or 0
    spans = counts.select(key, F.col("tick").alias("since"), F.coalesce(following, F.lit(end)).alias("until"), "count").where("since < until")

    def block(tick: Column) -> Column:
        return F.floor(tick / block_ticks)

    spans = spans.withColumn("block", F.explode(F.sequence(block(F.col("since")), block(F.col("until") - 1))))
    first = F.min("since") > F.col("block") * block_ticks  # the key appears within the block
    limits = spans.groupBy("block", key).agg(F.max("count").alias("high"), F.when(first, 0).otherwise(F.min("count")).alias("low"))
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.desc("low"), key))
    sure = limits.withColumn("_place", place).where(F.col("_place") == n).select("block", F.col("low").alias("_sure"))
    compared = limits.join(sure, "block", "left").where("high > 0 and high >= coalesce(_sure, 0)").select("block", key)
    times = ticks.select("tick", block(F.col("tick")).alias("block")).distinct()
    held = spans.join(compared, ["block", key]).join(times, "block").where("since <= tick and tick < until and count > 0")
    return top_n_per_group(held.select("tick", key, "count"), ["tick"], key, "count", n).select("tick", "rank", key, "count")


def top_n_of_map(m, n: int):
    """The min(n, size) entries of a map column with the largest values, ties by
    map key ascending, as a map."""
    _check_n(n)
    entries = F.array_sort(
        F.map_entries(m),
        lambda a, b: F.when(a["value"] > b["value"], -1)
        .when(a["value"] < b["value"], 1)
        .when(a["key"] < b["key"], -1)
        .when(a["key"] > b["key"], 1)
        .otherwise(0),
    )
    return F.map_from_entries(F.slice(entries, 1, n))
