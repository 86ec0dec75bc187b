"""A join of several feeds whose keys can match again and again.

Rows of all feeds are taken in order of time.  A key has at most one open group; a row opens
one if there is none, and a group that holds a row of every feed is complete and closes.
A row that comes more than the timeout after the open group began rejects that group's rows
and opens the next group.  A row whose feed the group already has is rejected by itself.

A pause longer than the timeout ends every group, so a key's rows fall into stretches that
don't affect each other.  Stretches are found on one row per key and timeout length of time
(a ``block``), and spread a frequent key over many tasks.  Each is read once, in order,
holding no more than the open group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rivulet.operators.joins import common_key


def merged_feeds(feeds: dict[str, DataFrame], output: list[str], time_col: str = "ts") -> tuple[DataFrame, list[str]]:
    """All rows of all feeds with the number of their ``feed``, and the key: the fields that all feeds share.

    Fails when a column of the wished output is in no feed.
    """
    key = common_key(list(feeds.values()), time_col)
    missing = [c for c in output if all(c not in f.columns for f in feeds.values())]
    if missing:
        raise ValueError(f"output columns that no feed has: {missing}")
    values = [c for c in output if c not in key]
    parts = [
        f.select(*key, F.col(time_col).alias("ts"), F.lit(i).alias("feed"), *[c for c in values if c in f.columns])
        for i, f in enumerate(feeds.values())
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*key, "ts", "feed", *values), key


def time_block(timeout_s: float, ts: str = "ts") -> Column:
    """Number of the timeout length of time that holds a row."""
    return F.floor(F.unix_micros(ts) / F.lit(int(timeout_s * 1_000_000))).cast("long")


def stretches(blocks: DataFrame, key: list[str]) -> DataFrame:
    """Add ``stretch`` to distinct ``(key, block)``: the same number for blocks without an empty one between them."""
    place = F.row_number().over(Window.partitionBy(*key).orderBy("block"))
    return blocks.select(*key, "block", (F.col("block") - place).alias("stretch"))


def match_groups(rows: DataFrame, key: list[str], feeds: int, timeout_s: float = 30.0) -> DataFrame:
    """Match rows as ``merged_feeds`` returns them, null keys equal to null.

    Returns a row for every complete group, with ``ts`` the time of its first row and a null
    ``feed``, and every rejected row as it is.
    """
    rows = rows.withColumn("block", time_block(timeout_s))
    found = stretches(rows.select(*key, "block").distinct(), key)
    found = found.select(*[F.col(c).alias(f"_{c}") for c in (*key, "block")], "stretch")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "block")]
    placed = rows.join(found, same).select(*[c for c in rows.columns if c != "block"], "stretch")
    values = [c for c in placed.columns if c not in (*key, "ts", "feed", "stretch")]
    parts = placed.repartition(*key, "stretch").sortWithinPartitions(*key, "stretch", "ts", "feed", *values)
    out = T.StructType([T.StructField(f.name, f.dataType) for f in placed.drop("stretch").schema])
    arrow = to_arrow_schema(out)
    width, limit = len(key), int(timeout_s * 1_000_000)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, group = None, {}

        def rejected() -> list[tuple]:
            return [row for _, row in sorted(group.items())]

        for batch in batches:
            found: list[tuple] = []
            times = batch["ts"].cast(pa.int64()).to_pylist()
            columns = [times if n == "ts" else batch[n].to_pylist() for n in out.names]
            for stretch, *row in zip(batch["stretch"].to_pylist(), *columns):
                ts, feed = row[width : width + 2]
                if owner != (stretch, *row[:width]) or group and ts - opened > limit:
                    found += rejected()
                    owner, group = (stretch, *row[:width]), {}
                if feed in group:
                    found.append(row)
                    continue
                if not group:
                    opened = ts
                group[feed] = row
                if len(group) == feeds:
                    values = [next((v for v in of if v is not None), None) for of in zip(*(r[width + 2 :] for r in group.values()))]
                    found.append([*row[:width], opened, None, *values])
                    group = {}
            yield _batch(found, arrow)
        yield _batch(rejected(), arrow)

    return parts.mapInArrow(matched, out)


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [
        pa.array(c, pa.int64()).cast(f.type) if pa.types.is_timestamp(f.type) else pa.array(c, f.type)
        for c, f in zip(columns, schema)
    ]
    return pa.record_batch(arrays, schema=schema)
