"""A table kept as numbered versions, each written in one commit.

Every change writes the whole new table to ``<path>/v=<n>`` through Spark's
committer, which creates ``_SUCCESS`` only after every file is in place.
Readers take the highest version with ``_SUCCESS``, so a merge that fails part
way leaves the previous version as the table.  Old versions stay for time
travel and can be removed by retention outside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sinks.tables import upsert


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version, or None for a table never written."""
    versions = committed_versions(spark, path)
    return spark.read.parquet(f"{path}/v={versions[-1]}") if versions else None


def commit(spark: SparkSession, path: str, df: DataFrame) -> int:
    """Write ``df`` as the next version; returns its number."""
    versions = committed_versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 0
    df.write.mode("overwrite").parquet(f"{path}/v={nxt}")
    return nxt


def merge_into(
    spark: SparkSession, path: str, new: DataFrame, keys: list[str], initial: DataFrame | None = None
) -> int:
    """Upsert ``new`` into the table at ``path`` (matching keys replaced, the rest
    inserted) and commit the result as one new version."""
    old = read_current(spark, path)
    if old is None:
        old = initial if initial is not None else new.limit(0)
    return commit(spark, path, upsert(old, new.select(*old.columns), keys))
