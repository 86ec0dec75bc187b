"""What was last known about a key at a given time, and spells of activity between pauses.

Both cut a key's time into blocks, so that no task has to order all rows of a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(
    rows: DataFrame, history: DataFrame, key: str, at: str, order: list[str], value: str, block_s: int = 3600
) -> DataFrame:
    """Add ``value``: what the key's latest ``history`` row at or before the row's time holds, else null.

    ``at`` is a number of seconds on both sides; ties go to the greatest ``order``.  Rows and
    history form one timeline per key and block of time, and a block starts with what the
    key's earlier blocks ended with.  So no row is paired with all the history of its key.
    """
    mark = F.max(F.struct(at, *order, value)).alias("_mark")
    known = history.groupBy(key, at).agg(mark).withColumn("_asks", F.lit(False))
    timeline = known.unionByName(rows.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    timeline = timeline.withColumn("_part", F.struct(key, F.floor(F.col(at) / block_s).alias("block")))

    blocks = timeline.groupBy("_part").agg(F.max("_mark").alias("_end"))
    earlier = Window.partitionBy(f"_part.{key}").orderBy("_part.block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_part", F.max("_end").over(earlier).alias("_carried"))
    so_far = Window.partitionBy("_part").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("_mark", F.max("_mark").over(so_far)).where("_asks").join(carried, "_part")
    return found.select(*rows.columns, F.coalesce("_mark", "_carried")[value].alias(value))


def spell_blocks(rows: DataFrame, at: str, pause: int) -> DataFrame:
    """Add ``block``: rows of a key in the same block are never more than ``pause`` seconds apart."""
    if pause < 0:
        raise ValueError("pause must be >= 0")
    return rows.withColumn("block", F.floor(F.col(at) / max(pause, 1)))


def spell_starts(blocks: DataFrame, key: str, first: str, last: str, pause: int) -> DataFrame:
    """``key, block, started``: when the spell of activity that each block belongs to began.

    ``blocks`` has a key's ``first`` and ``last`` time per block of ``spell_blocks``.  A spell ends
    where the key pauses for more than ``pause`` seconds.  However many rows a key has, only its
    blocks are put in order.
    """
    ordered = Window.partitionBy(key).orderBy("block")
    before = F.lag(last).over(ordered)
    begins = blocks.withColumn("_begins", F.when(before.isNull() | (F.col(first) - before > pause), F.col(first)))
    return begins.select(key, "block", F.max("_begins").over(ordered).alias("started"))
