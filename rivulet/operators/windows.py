"""Time windows: slot counts, sliding counts with leave-the-window zeros, and the
time since a key's n-th previous mark.

Sliding counts never expand raw rows into every window they belong to: rows are
first counted per (key, slot), and only those slot counts are spread over the
``n`` ticks they contribute to (plus one tick where they leave the window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.counters import running_total


def slot_index(ts: Column | str, slide_s: int, origin_s: int = 0) -> Column:
    """Slot number of a timestamp for slots of ``slide_s`` seconds, aligned to the
    epoch or to ``origin_s`` seconds after it."""
    t = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(t) - F.lit(origin_s * 1_000_000)
    return F.floor(shifted / F.lit(slide_s * 1_000_000)).cast("long")


def slot_time(slot: Column | str, slide_s: int, origin_s: int = 0) -> Column:
    """Start time of a slot."""
    s = F.col(slot) if isinstance(slot, str) else slot
    return F.timestamp_micros(s * F.lit(slide_s * 1_000_000) + F.lit(origin_s * 1_000_000))


def slot_counts(df: DataFrame, key: str, ts: str, slide_s: int = 3) -> DataFrame:
    """Occurrences per (key, slot): columns key, slot (long), count."""
    return (
        df.select(F.col(key), slot_index(ts, slide_s).alias("slot"))
        .groupBy(key, "slot")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def window_slots(window_s: int, slide_s: int) -> int:
    """Slots per window: window div slide, at least 2."""
    n = window_s // slide_s
    if n < 2:
        raise ValueError(f"a window of {window_s}s by {slide_s}s holds {n} slot(s); at least 2 are needed")
    return n


def last_slots(slots: DataFrame, keys: list[str], window_s: int = 9, slide_s: int = 3) -> DataFrame:
    """The slots that a key's newest sliding count can depend on: those of the window that ends with its last slot."""
    newest = F.max("slot").over(Window.partitionBy(*keys))
    recent = slots.withColumn("_newest", newest).where(F.col("slot") > F.col("_newest") - window_slots(window_s, slide_s))
    return recent.drop("_newest")


def sliding_counts(
    slots: DataFrame,
    key: str,
    window_s: int = 9,
    slide_s: int = 3,
    group: list[str] | None = None,
    first_slot: int | None = None,
) -> DataFrame:
    """Count per key over the trailing ``n = window div slide`` slots at every tick.

    Tick ``k`` is the end of slot ``k`` and sums slots ``k-n+1 .. k``.  Rows are
    emitted where the count is positive, plus one row with count 0 at the first
    tick after a key's count falls to zero.  The tick clock starts at the first
    slot with data (``window_length_s`` is shorter while the window fills up)
    and runs on, so a key's last window still drains to its zero row.  With
    ``group`` (e.g. one clock per feed) each group has its own clock.
    ``first_slot`` fixes the clock's start (for incremental runs over part of
    the slots).
    """
    n = window_slots(window_s, slide_s)
    group = group or []
    spread = slots.select(
        *group, key, "count",
        F.posexplode(F.sequence(F.col("slot"), F.col("slot") + n)).alias("pos", "tick"),
    )
    contrib = F.when(F.col("pos") < n, F.col("count")).otherwise(F.lit(0))
    if group:
        # One row per group (feed).  Shuffled by group, all rows would go to as few tasks as there are groups.
        starts = slots.groupBy(*group).agg(F.min("slot").alias("_k0"))
        spread = spread.join(F.broadcast(starts), group)
    else:
        lo = first_slot if first_slot is not None else slots.agg(F.min("slot")).first()[0]
        spread = spread.withColumn("_k0", F.lit(0 if lo is None else lo).cast("long"))
    ticks = spread.groupBy(*group, key, "tick", "_k0").agg(F.sum(contrib).cast("long").alias("count"))
    length = F.least(F.lit(n).cast("long"), F.col("tick") - F.col("_k0") + 1) * slide_s
    return ticks.select(
        *group,
        key,
        slot_time(F.col("tick") + 1, slide_s).alias("tick_end"),
        "count",
        length.cast("long").alias("window_length_s"),
    )


def nth_previous_gap(
    marks: DataFrame,
    key: str,
    order: list[str],
    ts: str,
    n: int = 3,
    start: Column | None = None,
    block_s: int = 60,
) -> DataFrame:
    """Whole seconds since a key's n-th most recent mark, this one included.

    Marks of a key are numbered in ``order`` (block-wise, so a hot key is spread
    out); the (n-1)-th previous mark is found by an equi-join on
    (key, number - (n-1)), which spreads evenly even for a hot key.  With fewer
    earlier marks, the gap is measured from ``start``.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    blk = F.floor(F.unix_micros(F.col(ts)) / F.lit(block_s * 1_000_000))
    numbered = running_total(marks, [key], [F.col(c) for c in order], blk, name="_seq")
    if n == 1:
        return numbered.drop("_seq").withColumn("gap_s", F.lit(0).cast("long"))
    earlier = numbered.select(
        F.col(key).alias("_k"), (F.col("_seq") + (n - 1)).alias("_seq"), F.col(ts).alias("_prev_ts")
    )
    j = numbered.join(
        earlier, (numbered[key].eqNullSafe(earlier["_k"])) & (numbered["_seq"] == earlier["_seq"]), "left"
    ).select(numbered["*"], earlier["_prev_ts"])
    base = F.coalesce(F.col("_prev_ts"), start)
    gap = F.floor((F.unix_micros(F.col(ts)) - F.unix_micros(base)) / F.lit(1_000_000)).cast("long")
    return j.withColumn("gap_s", gap).drop("_seq", "_prev_ts")
