"""Ingest jobs: decode the message log, extract fields, de-duplicate, load sinks.

Each job here is the batch form over a whole log dump.  The streaming forms in
``rivulet.streaming.ingest`` run the same column functions per micro-batch and
must end with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import (
    computed_once,
    with_api_event,
    with_event_type,
    decode_utf8,
    key_value_map,
    parse_epoch,
    parse_object,
    json_string,
    with_user_id,
)
from rivulet.operators.dedup import anti_join, first_per_key, latest_per_key
from rivulet.plans.common import app_payloads, app_records, message_log, page_view_rows, topic_records
from rivulet.session import work_dir
from rivulet.sinks.tables import export_lines, upsert, write_log
from rivulet.sources.log import effective_ranges, records_in_ranges
from rivulet.sources.tables import APP_EVENTS, distinct_records, read_table

LOG_ORDER = ["timestamp", "partition", "offset"]
API_COLUMNS = ["user_id", "app_session_id", "event_id", "event_type", "event_time"]


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the raw-event load appends: each distinct app-event payload that the
    sink does not hold yet, with its event type."""
    sink = read_table(spark, data_dir, "ingested_events")
    new = anti_join(app_payloads(spark, data_dir), sink, ["event_object"])
    return with_event_type(new, "event_object").select("event_object", "event_type")


def ingest_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct app-event payload once, tagged with the user id read from it."""
    tagged = with_user_id(app_payloads(spark, data_dir), "event_object")
    return tagged.select("userid", F.col("event_object").alias("event"))


def ingest_user_events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user ingest keyed by user: the first app event per user id in log order.

    Events whose user id cannot be read share the key -1, like every other
    user id, so they keep one row as well.
    """
    recs = app_records(spark, data_dir, ["timestamp"]).select("partition", "offset", "timestamp", "event")
    tagged = with_user_id(recs, "event")
    first = first_per_key(tagged, ["userid"], LOG_ORDER, ["event"])
    return first.select("userid", "event")


def api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted API events of all distinct app-events records with a payload."""
    recs = app_records(spark, data_dir, ["timestamp"]).select("partition", "offset", "timestamp", "event")
    ev = with_api_event(recs, "event")
    return ev.select("partition", "offset", "timestamp", *API_COLUMNS, "event")


def ingest_api_events(spark: SparkSession, data_dir: str, keep_unparsed: bool = True) -> DataFrame:
    """First app event per (event_time, event_type) in log order.

    Every event whose extraction failed shares the (null, null) key; with
    ``keep_unparsed=False`` those events are left out instead (see
    ``payload_quarantine`` for where they go).
    """
    ev = api_events(spark, data_dir)
    if not keep_unparsed:
        ev = ev.where(F.col("event_time").isNotNull() | F.col("event_type").isNotNull())
    first = first_per_key(ev, ["event_time", "event_type"], LOG_ORDER, ["event"])
    return first.select("event_time", "event_type", F.col("event").alias("event_object"))


def ingest_api_events_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """First app event per (app_session_id, event_id) in log order, all fields."""
    ev = api_events(spark, data_dir)
    vals = ["user_id", "event_type", "event_time", "event"]
    first = first_per_key(ev, ["app_session_id", "event_id"], LOG_ORDER, vals)
    return first.select(
        "app_session_id", "event_id", "user_id", "event_type", "event_time",
        F.col("event").alias("event_object"),
    )


def ingest_first_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events de-duplicated within each consumer batch only."""
    ranges = effective_ranges(
        read_table(spark, data_dir, "batch_ranges").where(F.col("consumer") == "api-ingest"), "last"
    ).select("txid", "topic", "partition", "start_offset", "next_offset")
    recs = app_records(spark, data_dir, []).select("topic", "partition", "offset", "event")
    inb = records_in_ranges(recs, ranges)
    per_batch = inb.select("txid", F.col("event").alias("event_object")).distinct()
    return with_event_type(per_batch, "event_object").select("txid", "event_object", "event_type")


def latest_sink_rows(sink: DataFrame) -> DataFrame:
    """One row per event_object of the sink: the latest load, ties to the greatest type."""
    return latest_per_key(
        sink, ["event_object"], [F.col("loaded_at"), F.col("event_type")], ["event_type"]
    )


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-event sink table after merging in the newly ingested payloads."""
    new = with_event_type(app_payloads(spark, data_dir), "event_object")
    old = latest_sink_rows(read_table(spark, data_dir, "ingested_events"))
    return upsert(old, new, ["event_object"])


def keyed_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look every distinct app-event payload up in the sink table; null on a miss."""
    keys = app_payloads(spark, data_dir)
    table = latest_sink_rows(read_table(spark, data_dir, "ingested_events")).withColumn(
        "found", F.lit(True)
    )
    j = keys.join(table, ["event_object"], "left")
    return j.select("event_object", F.coalesce("found", F.lit(False)).alias("found"), "event_type")


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log record's payload as text (U+FFFD for invalid bytes)."""
    recs = distinct_records(message_log(spark, data_dir).select("topic", "partition", "offset", "value"))
    return recs.select("topic", "partition", "offset", decode_utf8("value").alias("str"))


def decode_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and payload of each record as a one-entry map, or the plain payload."""
    log = message_log(spark, data_dir).where(F.col("value").isNotNull())
    recs = distinct_records(log.select("topic", "partition", "offset", "key", "value"))
    out = recs.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key_str"), decode_utf8("value").alias("str"),
    )
    return out.withColumn("kv", key_value_map("key_str", "str"))


def extract_user(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = app_records(spark, data_dir, []).select("partition", "offset", "event")
    return with_user_id(recs, "event").select("partition", "offset", "userid", "event")


def extract_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = app_records(spark, data_dir, []).select("partition", "offset", "event")
    return with_event_type(recs, "event").select("partition", "offset", "event_type", "event")


def extract_api_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_events(spark, data_dir).drop("timestamp")


def parse_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded ``/Date(n)/`` text of app events as a timestamp."""
    recs = app_records(spark, data_dir, []).select("partition", "offset", "event")
    parsed = recs.withColumn("_v", parse_object(F.col("event")))
    raw = parsed.select("partition", "offset", computed_once([json_string(F.col("_v"), "$.timestamp").alias("raw")]))
    return raw.where(F.col("raw").isNotNull()).withColumn("event_time", parse_epoch("raw"))


def project_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_events(spark, data_dir).select("partition", "offset", "event_type", "event")


def drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted events with a session, a type and a time."""
    return extract_api_event(spark, data_dir).dropna(
        subset=["app_session_id", "event_type", "event_time"]
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-event records that cannot be fully extracted, with the reason."""
    recs = topic_records(spark, data_dir, APP_EVENTS, ["value"]).select("partition", "offset", "value", "event")
    ev = with_api_event(recs, "event", object_flag="is_object")
    incomplete = (
        (F.col("user_id") == -1) | (F.col("event_id") == -1) | F.col("app_session_id").isNull()
        | F.col("event_type").isNull() | F.col("event_time").isNull()
    )
    reason = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.col("is_object"), "not_json")
        .when(incomplete, "incomplete")
    )
    out = ev.select("partition", "offset", computed_once([reason.alias("reason"), F.col("event").alias("payload")]))
    return out.where(F.col("reason").isNotNull())


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records read, parse failures, and payloads repeated by producers."""
    recs = distinct_records(message_log(spark, data_dir).select("topic", "partition", "offset", "value")).select(
        "topic", "value", decode_utf8("value").alias("event")
    )
    failed = F.col("value").isNull() | parse_object(F.col("event")).isNull()
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(failed).alias("parse_failures"),
        (F.count("value") - F.count_distinct("event")).alias("duplicate_payloads"),
    )


def log_sink_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish (user id, event type) of extracted app events to a log-shaped target."""
    ev = api_events(spark, data_dir).where(F.col("user_id") != -1)
    msgs = ev.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("user_id").cast("string").cast("binary").alias("key"),
        F.col("event_type").cast("binary").alias("value"),
    )
    target = work_dir(spark, "log_sink")
    write_log(msgs, target, "user-event-types")
    written = spark.read.parquet(target)
    return written.select("source_partition", "source_offset", "key", F.col("value").alias("message"))


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-event sink table as escaped pipe-delimited lines, written as text."""
    sink = read_table(spark, data_dir, "ingested_events")
    target = work_dir(spark, "bulk_export")
    export_lines(sink, ["event_object", "event_type"], target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def page_view_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable page-view records as (time, user, page)."""
    return page_view_rows(spark, data_dir).select("partition", "offset", "time", "userid", "pagename")
