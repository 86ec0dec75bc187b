"""Streaming jobs run end to end over the tables: each reads its table as a stream, writes
its sink, and returns what the sink then holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8, with_event_type
from rivulet.operators import ranking
from rivulet.operators.groups import merged_feeds
from rivulet.operators.joins import reject_reasons
from rivulet.plans import ingest, lookups
from rivulet.plans.common import app_payloads
from rivulet.session import work_dir
from rivulet.sinks import versioned
from rivulet.sources.log import read_log_stream, table_stream
from rivulet.sources.tables import APP_EVENTS, PAGE_VIEWS, read_table, table_path
from rivulet.streaming import ingest as stream_ingest
from rivulet.streaming import activity, consumer, counts, live_words, words
from rivulet.streaming import reach as growing_reach
from rivulet.streaming.batches import read_sink
from rivulet.streaming.groups import follow_groups, matched_groups
from rivulet.streaming.join import follow_feed, joined_feeds
from rivulet.streaming.keyed import follow, read_batches, write_rows
from rivulet.streaming.latest import follow_latest, latest_events
from rivulet.streaming.logread import copy_log_stream, dedup_records, read_delivered
from rivulet.streaming.pageviews import VIEW_SCHEMA, page_view_stream
from rivulet.streaming.requests import REQUEST_SCHEMA

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _delivered(spark: SparkSession, data_dir: str, topic: str, start: str | dt.datetime) -> DataFrame:
    root = work_dir(spark, "log-stream")
    copy_log_stream(spark, table_path(data_dir, "message_log"), f"{root}/records", f"{root}/checkpoint", topic, start)
    return read_delivered(spark, f"{root}/records").select(*LOG_COLUMNS)


def log_stream_read(
    spark: SparkSession, data_dir: str, topic: str = APP_EVENTS, start: str = "earliest"
) -> DataFrame:
    """Every distinct record of ``topic``, as a stream over the log delivers it."""
    return _delivered(spark, data_dir, topic, start)


def log_read_from_time(
    spark: SparkSession,
    data_dir: str,
    topic: str = APP_EVENTS,
    start_time: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """What a new consumer of ``topic`` gets that starts every partition at a chosen time.

    A partition is read from its first offset logged at or after that time, later offsets
    with earlier times included.
    """
    return _delivered(spark, data_dir, topic, start_time)


def _ingested(spark: SparkSession, data_dir: str, job: str, existing: DataFrame | None = None) -> DataFrame:
    root = work_dir(spark, f"ingest-{job}")
    log = table_path(data_dir, "message_log")
    stream_ingest.run_ingest(spark, job, log, f"{root}/sink", f"{root}/checkpoint", existing)
    return stream_ingest.sink_table(spark, job, f"{root}/sink")


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the raw event ingest adds to ``ingested_events``, reading the log as a stream."""
    return _ingested(spark, data_dir, "raw", read_table(spark, data_dir, "ingested_events"))


def ingest_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink of the user event ingest after reading the log as a stream."""
    return _ingested(spark, data_dir, "user")


def ingest_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink of the API event ingest after reading the log as a stream."""
    return _ingested(spark, data_dir, "api")


def ingest_api_events_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink of the API event ingest keyed by session after reading the log as a stream."""
    return _ingested(spark, data_dir, "session")


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's newest app event, kept up to date from the log as a stream.

    Users whose newest record is a tombstone have no row.
    """
    root = work_dir(spark, "latest-events")
    follow_latest(read_log_stream(spark, table_path(data_dir, "message_log"), APP_EVENTS), root)
    return latest_events(spark, root)


def page_view_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page views that the stream over the log stores; unreadable ones go to its quarantine."""
    root = work_dir(spark, "page-views")
    log = table_path(data_dir, "message_log")
    page_view_stream(spark, log, f"{root}/views", f"{root}/quarantine", f"{root}/checkpoint", console=False)
    return read_sink(spark, f"{root}/views", VIEW_SCHEMA).drop("run", "batch")


def _joined(spark: SparkSession, data_dir: str, timeout_s: float) -> tuple[DataFrame, DataFrame]:
    root = work_dir(spark, "joined-feeds")
    schemas = {"gender": "id long, gender string, ts timestamp", "age": "id long, age int, ts timestamp"}
    for name, schema in schemas.items():
        feed = table_stream(spark, table_path(data_dir, f"{name}_feed"), schema)
        follow_feed(feed, f"{root}/{name}", f"{root}/{name}-checkpoint")
    return joined_feeds(spark, {n: (f"{root}/{n}", s) for n, s in schemas.items()}, timeout_s=timeout_s)


def single_join(spark: SparkSession, data_dir: str, timeout_s: float = 30.0) -> DataFrame:
    """Ids with exactly one gender and one age row at most ``timeout_s`` apart, from streamed feeds."""
    return _joined(spark, data_dir, timeout_s)[0].select("id", "gender", "age")


def single_join_rejects(spark: SparkSession, data_dir: str, timeout_s: float = 30.0) -> DataFrame:
    """Ids of the streamed feeds that could not be joined, with the reason."""
    return reject_reasons(_joined(spark, data_dir, timeout_s)[1], ["id"], ["gender", "age"])


CHECKOUT_FEEDS = {
    "checkout": "user_id long, device string, total_cents long, ts timestamp",
    "payment": "user_id long, device string, method string, ts timestamp",
    "receipt": "user_id long, device string, receipt string, ts timestamp",
}


def _checkouts(spark: SparkSession, data_dir: str, timeout_s: float) -> DataFrame:
    feeds = {n: table_stream(spark, table_path(data_dir, f"{n}_feed"), s) for n, s in CHECKOUT_FEEDS.items()}
    rows, key = merged_feeds(feeds, ["user_id", "device", "total_cents", "method", "receipt"])
    root = work_dir(spark, "checkouts")
    follow_groups(rows, key, len(feeds), root, timeout_s)
    return matched_groups(spark, rows, key, root, timeout_s)


def checkout_join(spark: SparkSession, data_dir: str, timeout_s: float = 30.0) -> DataFrame:
    """A row for each time that a checkout, its payment and its receipt met within the timeout, from streamed feeds."""
    done = _checkouts(spark, data_dir, timeout_s).where("feed is null")
    return done.select("user_id", "device", F.col("ts").alias("opened_at"), "total_cents", "method", "receipt")


def checkout_join_rejects(spark: SparkSession, data_dir: str, timeout_s: float = 30.0) -> DataFrame:
    """The rows of the three feeds that are in no complete checkout, with the name of their feed."""
    names = F.array(*[F.lit(n) for n in CHECKOUT_FEEDS])
    return _checkouts(spark, data_dir, timeout_s).where("feed is not null").withColumn("feed", names[F.col("feed")])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, table_path(data_dir, "sentence_log"), words.LINE_SCHEMA)


def running_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word that arrives on the stream of lines, its number of occurrences so far."""
    root = work_dir(spark, "running-counts")
    live_words.follow_word_counts(_lines(spark, data_dir), root)
    return live_words.running_counts(live_words.count_updates(spark, root))


def _requests(spark: SparkSession, data_dir: str, function: str) -> DataFrame:
    requests = table_stream(spark, table_path(data_dir, "lookup_requests"), REQUEST_SCHEMA)
    return requests.where(F.col("function") == function)


def reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reach request, as the requests arrive: distinct users following anyone who shared the item."""
    root = work_dir(spark, "reach-requests")

    def answer(batch: DataFrame, batch_id: int) -> None:
        write_rows(lookups.answered_reach(batch, data_dir), f"{root}/answers", batch_id)

    follow(_requests(spark, data_dir, "reach").dropDuplicates(["request_id"]), answer, root)
    return read_batches(spark, f"{root}/answers", "request_id long, item_url string, reach long").drop("batch")


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every tick each word's count over the last 9 seconds, from the lines as a stream."""
    root = work_dir(spark, "sliding-counts")
    live_words.follow_sliding_counts(_lines(spark, data_dir), root)
    return live_words.sliding_counts(spark, root, ended=True)


def trending_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """At every tick, the top words over the last 9 seconds, from the lines as a stream."""
    sliding = sliding_counts(spark, data_dir).where("count > 0")
    return ranking.top_n_per_group(sliding, ["tick_end"], "word", "count", n).select("tick_end", "rank", "word", "count")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events per event type, counted as they arrive."""
    root = work_dir(spark, "event-types")
    log = dedup_records(read_log_stream(spark, table_path(data_dir, "message_log"), APP_EVENTS)).where("value is not null")
    typed = with_event_type(log.select(decode_utf8("value").alias("event")), "event").select("event_type")
    counts.count_stream(typed, ["event_type"], f"{root}/counts", f"{root}/checkpoint")
    return counts.current_counts(spark, f"{root}/counts", "event_type string", ["event_type"])


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-event sink table after new payloads were merged into it and the result was committed as a new version."""
    table = work_dir(spark, "raw-events")
    new = with_event_type(app_payloads(spark, data_dir), "event_object")
    existing = ingest.latest_sink_rows(read_table(spark, data_dir, "ingested_events"))
    versioned.merge_into(spark, table, new, ["event_object"], existing)
    return versioned.read_current(spark, table)


def live_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count of each requested word at the time of its request, kept right while lines arrive."""
    requests = _requests(spark, data_dir, "words").select("request_id", F.col("requested_at").alias("ts"), "args")
    lines = _lines(spark, data_dir).select("line_id", "ts", "sentence")
    root = work_dir(spark, "live-lookups")
    live_words.follow_lookups(lines.unionByName(requests, allowMissingColumns=True), root)
    return live_words.answers(spark, root)


def consumer_batches(spark: SparkSession, data_dir: str, topic: str = APP_EVENTS, max_bytes: int = 1 << 20) -> DataFrame:
    """The offset ranges of all batches in which a consumer reads a topic from its beginning."""
    root = work_dir(spark, "consumer")
    log = read_log_stream(spark, table_path(data_dir, "message_log"), topic)
    consumer.consume(log, f"{root}/ranges", f"{root}/job", max_bytes)
    return consumer.consumed_batches(spark, f"{root}/ranges", f"{root}/job", max_bytes)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour, about how many users sent app events in the last 24 hours."""
    root = work_dir(spark, "active-users")
    activity.follow_hourly_users(read_log_stream(spark, table_path(data_dir, "message_log"), APP_EVENTS), root)
    return activity.users_in_last(spark, root, 24)


def last_page_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every minute, the pages on which most users were last seen."""
    root = work_dir(spark, "last-pages")
    activity.follow_last_pages(read_log_stream(spark, table_path(data_dir, "message_log"), PAGE_VIEWS), root)
    return activity.last_page_rankings(spark, root, n)


def reach_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each item newly reached each day, kept current while shares and follows arrive."""
    root = work_dir(spark, "reach")
    shares = table_stream(
        spark, table_path(data_dir, "item_shares"), "share_id long, item_url string, sharer string, shared_at timestamp"
    ).select("item_url", "sharer", F.col("shared_at").alias("ts"))
    follows = table_stream(
        spark, table_path(data_dir, "follower_edges"), "user_name string, follower string, followed_at timestamp"
    ).select(F.col("user_name").alias("sharer"), "follower", F.col("followed_at").alias("ts"))
    growing_reach.follow_reach(shares.unionByName(follows, allowMissingColumns=True), root)
    return growing_reach.reach_by_day(spark, root)


def _line_stream(spark: SparkSession, data_dir: str, root: str) -> str:
    words.word_count_stream(spark, table_path(data_dir, "sentence_log"), f"{root}/counts", f"{root}/checkpoint")
    return f"{root}/counts"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all feeds, counted as a stream."""
    return words.current_counts(spark, _line_stream(spark, data_dir, work_dir(spark, "word-count")))
