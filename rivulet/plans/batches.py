"""Jobs over consumer bookkeeping: start positions, replays, lag, coverage, replay-safe
counters and state tables.

``batch_ranges`` records, per consumer batch (txid) and attempt, the half-open
offset range read from every partition.  Records are matched to ranges with the
binned range join of ``rivulet.sources.log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8, with_event_type
from rivulet.operators import monitoring, state
from rivulet.operators.counters import (
    bucket_deltas,
    bucket_histogram,
    count_sum_sum,
    count_with_previous,
    keyed_count,
    running_total,
)
from rivulet.plans.common import app_records, message_log, page_view_rows
from rivulet.sources import log as logpos
from rivulet.sources.tables import distinct_records, read_table


def ranges(spark: SparkSession, data_dir: str, consumer: str | None = None) -> DataFrame:
    r = read_table(spark, data_dir, "batch_ranges")
    return r if consumer is None else r.where(F.col("consumer") == consumer)


def _consumer_records(spark: SparkSession, data_dir: str, consumer: str) -> DataFrame:
    """Distinct log record ids of the consumer's topic(s)."""
    topics = logpos.consumer_topic(ranges(spark, data_dir), consumer)
    log = message_log(spark, data_dir).join(topics, ["topic"], "left_semi")
    return distinct_records(log.select("topic", "partition", "offset"))


def log_start_position(spark: SparkSession, data_dir: str, consumer: str = "api-ingest") -> DataFrame:
    """Records the consumer still has to read, from its saved offsets."""
    saved = logpos.saved_offsets(ranges(spark, data_dir), consumer)
    log = message_log(spark, data_dir).select("topic", "partition", "offset")
    return distinct_records(logpos.pending_records(log, saved).select("topic", "partition", "offset"))


def log_backlog_cap(
    spark: SparkSession, data_dir: str, consumer: str = "api-ingest", cap: int = 100000
) -> DataFrame:
    """Start offset per partition, jumping to the head when the saved offset is unusable."""
    saved = logpos.saved_offsets(ranges(spark, data_dir), consumer)
    topics = logpos.consumer_topic(ranges(spark, data_dir), consumer)
    log = message_log(spark, data_dir).join(topics, ["topic"], "left_semi")
    heads = logpos.head_offsets(log)
    return logpos.start_offsets(heads, saved, cap)


def log_replay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records of every recorded batch range, each attempt separately."""
    recs = distinct_records(message_log(spark, data_dir).select("topic", "partition", "offset", "value"))
    r = ranges(spark, data_dir).select(
        "consumer", "txid", "attempt", "topic", "partition", "start_offset", "next_offset"
    )
    inr = logpos.records_in_ranges(recs, r)
    return inr.select("consumer", "txid", "attempt", "topic", "partition", "offset", "value")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    heads = logpos.head_offsets(message_log(spark, data_dir))
    out = monitoring.consumer_lag(heads, ranges(spark, data_dir))
    return out.select("consumer", "topic", "partition", "earliest", "latest", "emitted", "lag")


def batch_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer partition: coverage of [0, consumed_to), gaps, re-reads, replays, unread."""
    r = ranges(spark, data_dir)
    keys = ["consumer", "topic", "partition"]
    last = logpos.effective_ranges(r, "last")
    cov = monitoring.coverage(last, keys)
    meta = last.groupBy(*keys).agg(F.max("next_offset").alias("consumed_to"))
    replays = (
        r.groupBy(*keys, "txid").agg(F.count_distinct("attempt").alias("_a"))
        .groupBy(*keys).agg(F.count_if(F.col("_a") > 1).alias("replayed_batches"))
    )
    heads = distinct_records(message_log(spark, data_dir).select("topic", "partition", "offset"))
    per = meta.join(cov, keys, "left").join(replays, keys, "left")
    unread = (
        heads.join(per.select(*keys, "consumed_to"), ["topic", "partition"])
        .where(F.col("offset") >= F.col("consumed_to"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("unread"))
    )
    out = per.join(unread, keys, "left")
    covered = F.coalesce("covered", F.lit(0)).cast("long")
    return out.select(
        *keys,
        "consumed_to",
        covered.alias("covered"),
        (F.col("consumed_to") - covered).cast("long").alias("gaps"),
        F.coalesce("reread", F.lit(0)).cast("long").alias("reread"),
        F.coalesce("replayed_batches", F.lit(0)).cast("long").alias("replayed_batches"),
        F.coalesce("unread", F.lit(0)).cast("long").alias("unread"),
    )


def global_count(spark: SparkSession, data_dir: str, consumer: str = "api-ingest") -> DataFrame:
    """Replay-safe running total of records consumed, each txid applied once.

    A txid whose ranges hold no record has a row too, with 0.
    """
    taken = ranges(spark, data_dir, consumer)
    first = logpos.effective_ranges(taken, "first").select(
        "txid", "topic", "partition", "start_offset", "next_offset"
    )
    recs = _consumer_records(spark, data_dir, consumer).select("topic", "partition", "offset")
    held = logpos.records_in_ranges(recs, first).groupBy("txid").agg(F.count(F.lit(1)).alias("batch_rows"))
    per = taken.select("txid").distinct().join(held, "txid", "left").fillna(0, "batch_rows")
    run = running_total(per, [], [F.col("txid")], F.floor(F.col("txid") / 4096), F.col("batch_rows"), "total")
    return run.select("txid", "batch_rows", "total").orderBy("txid")


def batch_page_views(spark: SparkSession, data_dir: str, consumer: str = "view-counter") -> DataFrame:
    """Page views per user within each consumer batch, with no carried state."""
    last = logpos.effective_ranges(ranges(spark, data_dir, consumer), "last").select(
        "txid", "topic", "partition", "start_offset", "next_offset"
    )
    views = page_view_rows(spark, data_dir).select(F.lit("page-views").alias("topic"), "partition", "offset", "userid")
    inb = logpos.records_in_ranges(views, last)
    return keyed_count(inb, ["txid", "userid"], "views")


def _type_deltas(spark: SparkSession, data_dir: str, consumer: str = "api-ingest") -> DataFrame:
    """Per (txid, attempt, event_type): distinct records the attempt covered."""
    att = logpos.attempt_ranges(ranges(spark, data_dir, consumer))
    recs = with_event_type(app_records(spark, data_dir, []).select("topic", "partition", "offset", "event"), "event")
    recs = recs.drop("event")
    covered = logpos.records_in_ranges(recs, att)
    return covered.groupBy("txid", "attempt", "event_type").agg(F.count(F.lit(1)).alias("delta"))


def state_transactional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type counts in a state that skips a txid it has already stored."""
    return state.replay_transactional(_type_deltas(spark, data_dir), "event_type").select(
        "event_type", "count", "txid"
    )


def state_opaque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type counts in a state that recomputes a replayed txid from its previous value."""
    r = ranges(spark, data_dir, "api-ingest")
    last = r.groupBy("txid").agg(F.max("attempt").alias("attempt"))
    return state.replay_opaque(_type_deltas(spark, data_dir), "event_type", last).select(
        "event_type", "count", "prev_count", "txid"
    )


def user_activity_histogram(
    spark: SparkSession, data_dir: str, consumer: str = "api-ingest", size: int = 10
) -> DataFrame:
    """How many users have sent how many events, for every bucket that a batch changes.

    Only the last attempt of a batch counts.  ``streaming.activity`` keeps the same
    histogram in stored state, one attempt after the other.
    """
    covered = logpos.records_in_ranges(keyed_records(spark, data_dir), logpos.effective_ranges(ranges(spark, data_dir, consumer)))
    moves = bucket_deltas(count_with_previous(covered.select("txid", "user"), "user"), "user", size)
    return bucket_histogram(moves).withColumnRenamed("words", "users")


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with the user in their key."""
    log = message_log(spark, data_dir).where("key is not null").select("topic", "partition", "offset", "key")
    return distinct_records(log).select("topic", "partition", "offset", decode_utf8("key").alias("user"))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative count of app-event records per extracted event type."""
    recs = with_event_type(app_records(spark, data_dir, []).select("event"), "event").select("event_type")
    return keyed_count(recs, ["event_type"])


def fetch_count_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "fetch_metrics")
    return count_sum_sum(m, ["topic", "partition"], "messages", "bytes", ("calls", "messages", "bytes"))


def fetch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.fetch_stats(read_table(spark, data_dir, "fetch_metrics"))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = distinct_records(
        message_log(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    ).select("topic", "timestamp")
    return monitoring.throughput(recs)


def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each replayed batch changed: records its last attempt covered that the
    first did not (added) and the reverse (dropped), per consumer and txid."""
    r = ranges(spark, data_dir)
    replayed = r.groupBy("consumer", "txid").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.min("attempt").alias("_first"), F.max("attempt").alias("_last"),
    ).where(F.col("attempts") > 1)
    att = logpos.attempt_ranges(r.join(replayed.select("consumer", "txid"), ["consumer", "txid"], "left_semi"))
    ids = distinct_records(message_log(spark, data_dir).select("topic", "partition", "offset"))
    cov = logpos.records_in_ranges(ids, att).join(replayed, ["consumer", "txid"])
    in_first = (F.col("attempt") == F.col("_first")).cast("int")
    in_last = (F.col("attempt") == F.col("_last")).cast("int")
    per_record = cov.groupBy("consumer", "txid", "attempts", "topic", "partition", "offset").agg(
        F.max(in_first).alias("f"), F.max(in_last).alias("l")
    )
    out = per_record.groupBy("consumer", "txid", "attempts").agg(
        F.sum("f").cast("long").alias("first_records"),
        F.sum("l").cast("long").alias("last_records"),
        F.count_if((F.col("l") == 1) & (F.col("f") == 0)).alias("added"),
        F.count_if((F.col("f") == 1) & (F.col("l") == 0)).alias("dropped"),
    )
    return out.select("consumer", "txid", F.col("attempts").cast("long").alias("attempts"),
                      "first_records", "last_records", "added", "dropped")


def fetch_stalls(spark: SparkSession, data_dir: str, factor: float = 20.0) -> DataFrame:
    """Fetch calls whose latency is at least ``factor`` times their partition's median.

    The median per (topic, partition) is an approximate percentile, a small
    mergeable sketch per partition; stalls sit far above the threshold, so the
    approximation does not decide which calls are listed.
    """
    m = read_table(spark, data_dir, "fetch_metrics")
    med = m.groupBy("topic", "partition").agg(F.percentile_approx("latency_ms", 0.5, 10000).alias("_median"))
    j = m.join(med, ["topic", "partition"])
    out = j.where(F.col("latency_ms") >= F.col("_median") * factor)
    return out.select("topic", "partition", "fetched_at", "latency_ms", "messages")


def batch_load_audit(spark: SparkSession, data_dir: str, consumer: str = "api-ingest") -> DataFrame:
    """Per consumer batch, how many of its distinct payloads reached the raw-event sink table.

    Batches with missing payloads are the ones to replay.
    """
    taken = ranges(spark, data_dir, consumer)
    last = logpos.effective_ranges(taken, "last").select("txid", "topic", "partition", "start_offset", "next_offset")
    log = message_log(spark, data_dir).where("value is not null")
    records = log.select("topic", "partition", "offset", decode_utf8("value").alias("event_object"))
    held = logpos.records_in_ranges(records, last).select("txid", "event_object").distinct()
    sink = read_table(spark, data_dir, "ingested_events").select("event_object", F.lit(1).alias("found")).distinct()
    counted = (
        held.join(sink, "event_object", "left")
        .groupBy("txid")
        .agg(F.count("*").alias("payloads"), F.count("found").alias("loaded"))
    )
    out = taken.select("txid").distinct().join(counted, "txid", "left").fillna(0, ["payloads", "loaded"])
    return out.withColumn("missing", F.col("payloads") - F.col("loaded"))
