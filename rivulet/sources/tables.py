"""Table loading and the fixed schema of a partitioned message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A record of a partitioned log: key and payload bytes at (topic, partition, offset).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]

APP_EVENTS = "app-events"
PAGE_VIEWS = "page-views"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_records(log: DataFrame) -> DataFrame:
    """Collapse whole repeated records (an overlapping export) to one.

    Rows with the same (topic, partition, offset) are whole copies of one
    record, so a plain ``distinct`` over the selected columns is exact.  It runs
    as a hash aggregate keyed on those columns, where ``dropDuplicates`` on the
    id alone would carry the binary payload through a sort-based ``first()``.
    Select the columns a job needs before calling this, so only they are
    shuffled; the id columns must be among them.
    """
    missing = [c for c in RECORD_ID if c not in log.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return log.distinct()


def app_events(log: DataFrame) -> DataFrame:
    """Records of the app-events topic (the filter reaches the parquet scan)."""
    return log.where(log.topic == APP_EVENTS)


def page_views(log: DataFrame) -> DataFrame:
    """Records of the page-views topic."""
    return log.where(log.topic == PAGE_VIEWS)


def distinct_copies(df: DataFrame, id_cols: list[str], columns: list[str] | None = None) -> DataFrame:
    """Collapse rows repeated whole, for tables where rows sharing ``id_cols`` are copies.

    Keeps ``columns`` (default: all) next to the id and runs a hash-aggregated
    ``distinct`` over them, which is exact under that guarantee.
    """
    if columns is not None:
        df = df.select(*id_cols, *[c for c in columns if c not in id_cols])
    return df.distinct()
