"""Lay a table out as a growing folder of files, the way a log exporter would.

Streams in this package read folders of parquet files; ``stage_slices`` writes
rows into one sub-folder per slice of an ordering column (for a log, offset
ranges), one slice per write, so a file stream picks them up in order and a test
can stop a query between slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_ids(df: DataFrame, col: str, slice_size: int) -> DataFrame:
    return df.withColumn("_slice", F.floor(F.col(col) / slice_size).cast("long"))


def stage_slices(
    df: DataFrame, path: str, col: str, slice_size: int, first: int, last: int, files_per_slice: int = 2
) -> int:
    """Write the rows whose ``col div slice_size`` lies in ``[first, last]``, one
    folder per slice, and return the number of folders written.

    The slice bounds are given by the caller (for example from the known offset
    range), so no rows pass through the driver.
    """
    s = slice_ids(df, col, slice_size)
    n = 0
    for i in range(first, last + 1):
        part = s.where(F.col("_slice") == i).drop("_slice").coalesce(files_per_slice)
        part.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/slice={i:06d}")
        n += 1
    return n
