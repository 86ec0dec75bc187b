"""The join with reusable keys over streamed feeds.

A late row can change how earlier rows of its key were matched, but only within its
stretch of time without a long pause (see ``operators.groups``).  So every micro-batch
reads back the stored rows of the stretches that its own rows touch, and matches those
stretches anew.  For each key and block of time the batch that matched it last is kept, and
only what that batch wrote counts.  The result is therefore the same in whatever slices and
order the rows arrive, and a batch costs what is new in it and around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.groups import match_groups, stretches, time_block
from rivulet.streaming.keyed import KeyedState, follow, read_batches, write_rows


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _owners(spark: SparkSession, rows: DataFrame, key: list[str], root: str) -> KeyedState:
    return KeyedState(spark, f"{root}/owners", f"{_schema(rows.select(*key))}, block long, owner int", [*key, "block"])


def _touching(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with the same values as some of the others, null equal to null."""
    others = others.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
    return rows.join(others, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_semi")


def follow_groups(rows: DataFrame, key: list[str], feeds: int, root: str, timeout_s: float = 30.0) -> None:
    """Match everything available in a stream of merged feeds (``merged_feeds``), then stop."""
    schema = _schema(rows)

    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_rows(batch.withColumn("block", time_block(timeout_s)), f"{root}/rows", batch_id)
        stored = read_batches(spark, f"{root}/rows", f"{schema}, block long", -1, batch_id + 1)
        new = stored.where(F.col("batch") == batch_id)
        owners = _owners(spark, rows, key, root)
        known = _touching(owners.before(batch_id).select(*key, "block"), new, key)
        new_blocks = new.select(*key, "block").distinct()
        found = stretches(known.union(new_blocks).distinct(), key)
        touched = _touching(found, _touching(found, new_blocks, [*key, "block"]), [*key, "stretch"])
        touched = owners.store(batch_id, touched.select(*key, "block", F.lit(batch_id).alias("owner")))
        again = _touching(stored, touched, [*key, "block"]).drop("block", "batch")
        write_rows(match_groups(again, key, feeds, timeout_s), f"{root}/matched", batch_id)

    follow(rows, match, root)


def matched_groups(spark: SparkSession, rows: DataFrame, key: list[str], root: str, timeout_s: float = 30.0) -> DataFrame:
    """Complete groups (null ``feed``) and rejected rows as of the last batch; ``rows`` gives their columns."""
    found = read_batches(spark, f"{root}/matched", _schema(rows)).withColumn("block", time_block(timeout_s))
    owners = _owners(spark, rows, key, root).before().select(*[F.col(c).alias(f"_{c}") for c in (*key, "block")], "owner")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "block")]
    return found.join(owners, [*same, F.col("batch") == F.col("owner")], "left_semi").drop("block", "batch")
