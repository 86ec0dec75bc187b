"""Kafka and JDBC endpoints for the same jobs.

The jobs run unchanged on a Kafka topic or a relational table instead of parquet
folders: these helpers build the Spark reader and writer with the options that
carry the log semantics (start positions, per-trigger limits, data-loss policy,
partitioned JDBC reads).  They need the Kafka connector or a JDBC driver on the
classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import LOG_SCHEMA


def starting_offsets_json(saved: DataFrame, default: str = "latest") -> str:
    """Kafka ``startingOffsets`` from saved offsets (topic, partition, saved_offset).

    One row per partition reaches the driver, a size bounded by the partition
    count.  Partitions without a saved offset start at ``default`` (-1 latest,
    -2 earliest), as a first run would.
    """
    fallback = -1 if default == "latest" else -2
    out: dict[str, dict[str, int]] = {}
    for r in saved.select("topic", "partition", "saved_offset").collect():
        out.setdefault(r.topic, {})[str(r.partition)] = int(r.saved_offset) if r.saved_offset is not None else fallback
    return json.dumps(out)


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """A Kafka topic as a stream in the log schema.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON of
    ``starting_offsets_json``; it only applies to a new checkpoint, after which
    progress is resumed per partition from the checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


def read_kafka_range(spark: SparkSession, servers: str, ranges_json: tuple[str, str], topic: str) -> DataFrame:
    """Re-read exactly ``[starting, ending)`` offsets of a topic as a batch (a replay)."""
    starting, ending = ranges_json
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key`` and ``value`` columns to a topic; a failed write fails the job."""
    df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def jdbc_keyed_read(
    spark: SparkSession,
    keys: DataFrame,
    key_cols: list[str],
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Look many keys up in a relational table at once; misses give null values.

    The table is read in parallel slices of ``partition_column`` when given,
    and joined to the keys by name (null-safe).
    """
    if partition_column:
        table_df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=properties or {},
        )
    else:
        table_df = spark.read.jdbc(url, table, properties=properties or {})
    cond = [keys[k].eqNullSafe(table_df[k]) for k in key_cols]
    rest = [c for c in table_df.columns if c not in key_cols]
    return keys.join(table_df, cond, "left").select(keys["*"], *[table_df[c] for c in rest])
