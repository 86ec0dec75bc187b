"""Shared inputs of the jobs: the de-duplicated, decoded log topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8, with_page_view
from rivulet.sources.tables import APP_EVENTS, PAGE_VIEWS, distinct_records, read_table


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log")


def topic_records(
    spark: SparkSession, data_dir: str, topic: str, columns: list[str] | None = None
) -> DataFrame:
    """Distinct records of one topic (whole repeats collapsed), payload decoded as ``event``.

    ``columns`` (default: all) are kept next to the record id; only they are
    de-duplicated and shuffled.
    """
    log = message_log(spark, data_dir).where(F.col("topic") == topic)
    if columns is not None:
        ids = ["topic", "partition", "offset"]
        log = log.select(*ids, *[c for c in columns if c not in ids])
    out = distinct_records(log)
    return out.withColumn("event", decode_utf8("value")) if "value" in out.columns else out


def app_records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct app-events records with a payload."""
    cols = None if columns is None else list(dict.fromkeys(columns + ["value"]))
    return topic_records(spark, data_dir, APP_EVENTS, cols).where(F.col("value").isNotNull())


def app_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded app-events payload texts.

    Whole repeated records carry the same bytes, so the record-level
    de-duplication is unnecessary here: one shuffle on the text does both.
    """
    log = message_log(spark, data_dir)
    return (
        log.where((F.col("topic") == APP_EVENTS) & F.col("value").isNotNull())
        .select(decode_utf8("value").alias("event_object"))
        .distinct()
    )


def page_view_rows(spark: SparkSession, data_dir: str, keep_unreadable: bool = False) -> DataFrame:
    """Decoded page-view records: partition, offset, timestamp, time, userid, pagename."""
    recs = topic_records(spark, data_dir, PAGE_VIEWS, ["timestamp", "value"]).select(
        "partition", "offset", "timestamp", "event"
    )
    rows = with_page_view(recs, "event")
    if keep_unreadable:
        return rows
    return rows.where("readable").drop("readable", "event")
