"""Reports over the decoded log: distinct users, page rankings, event-type trends, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8, with_event_type
from rivulet.operators import counters, ranking, timelines, windows
from rivulet.plans import ingest
from rivulet.plans.common import app_records, page_view_rows, topic_records
from rivulet.sources.tables import APP_EVENTS, read_table

DAY_S = 86400


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day, from mergeable HLL sketches (2^13 registers)."""
    recs = topic_records(spark, data_dir, APP_EVENTS, ["timestamp", "key"]).where(F.col("key").isNotNull())
    users = recs.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / DAY_S).cast("int")).alias("day"),
        decode_utf8("key").alias("user"),
    )
    return counters.approx_distinct(users, ["day"], "user", "users")


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per page ('anonymous' counts as one)."""
    views = page_view_rows(spark, data_dir).select("pagename", "userid")
    return counters.approx_distinct(views, ["pagename"], "userid", "visitors")


def nth_previous_gap(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Seconds since each user's n-th most recent message, this one included."""
    recs = topic_records(spark, data_dir, APP_EVENTS, ["timestamp", "key"]).where(F.col("key").isNotNull()).select(
        decode_utf8("key").alias("key_str"), "partition", "offset", "timestamp"
    )
    # Copies can't change a minimum, so the raw log will do.
    log = read_table(spark, data_dir, "message_log").where((F.col("topic") == APP_EVENTS) & F.col("key").isNotNull())
    start = log.agg(F.min("timestamp")).first()[0]
    gaps = windows.nth_previous_gap(
        recs, "key_str", ["timestamp", "partition", "offset"], "timestamp", n, F.lit(start)
    )
    return gaps.select("key_str", "partition", "offset", "gap_s")


def _trending(rows: DataFrame, key: str, n: int = 10, window_s: int = 300, slide_s: int = 60) -> DataFrame:
    slots = windows.slot_counts(rows, key, "timestamp", slide_s)
    sliding = windows.sliding_counts(slots, key, window_s, slide_s).where(F.col("count") > 0)
    top = ranking.top_n_per_group(sliding, ["tick_end"], key, "count", n)
    return top.select("tick_end", "rank", key, "count")


def trending_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute, the top 10 event types over the last five minutes."""
    recs = with_event_type(app_records(spark, data_dir, ["timestamp"]).select("timestamp", "event"), "event")
    return _trending(recs.where(F.col("event_type").isNotNull()), "event_type")


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute, the top 10 pages by views over the last five minutes."""
    views = page_view_rows(spark, data_dir).select("timestamp", "pagename")
    return _trending(views, "pagename")


def top_pages_per_user(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per user, a map of their N most viewed pages and the number of pages viewed."""
    views = page_view_rows(spark, data_dir).select("userid", "pagename")
    per = views.groupBy("userid", "pagename").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("userid").orderBy(F.col("views").desc(), F.col("pagename").asc())
    ranked = per.withColumn("_r", F.row_number().over(w))
    agg = ranked.groupBy("userid").agg(
        F.count(F.lit(1)).alias("pages"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("_r") <= n, F.struct("pagename", "views")))
        ).alias("top_pages"),
    )
    return agg.select("userid", "pages", "top_pages")


def event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far app events' own time trails the log time, per hour of log time.

    Counts records with a readable event time, those more than a minute, an
    hour and a day behind the log timestamp, those ahead of it, and the largest
    lag in whole seconds: the figures a stream's watermark delay is chosen from.
    """
    from rivulet.plans.ingest import api_events

    ev = api_events(spark, data_dir).select("timestamp", "event_time")
    hour = windows.slot_index("timestamp", 3600)
    lag = F.unix_seconds("timestamp") - F.unix_seconds("event_time")
    agg = ev.groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_time").alias("with_time"),
        F.count_if(lag > 60).alias("late_1m"),
        F.count_if(lag > 3600).alias("late_1h"),
        F.count_if(lag > 86400).alias("late_1d"),
        F.count_if(lag < 0).alias("ahead"),
        F.max(lag).cast("long").alias("max_lag_s"),
    )
    return agg.select(
        windows.slot_time("_h", 3600).alias("hour_start"),
        "records", "with_time", "late_1m", "late_1h", "late_1d", "ahead", "max_lag_s",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app session: its events, users, first and last event time, and events per type.

    An event that was sent several times counts once.
    """
    events = ingest.ingest_api_events_by_session(spark, data_dir).where("app_session_id is not null")
    whole = events.groupBy("app_session_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
    )
    per_type = events.groupBy("app_session_id", "event_type").agg(F.count("*").alias("n"))
    named = F.when(F.col("event_type").isNotNull(), F.struct("event_type", "n"))
    types = per_type.groupBy("app_session_id").agg(F.map_from_entries(F.collect_list(named)).alias("types"))
    return whole.join(types, "app_session_id")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on each day, how many had a record on each later day.

    ``days_later`` 0 is the size of the group.
    """
    days = (
        read_table(spark, data_dir, "message_log")
        .where((F.col("topic") == APP_EVENTS) & F.col("key").isNotNull())
        .select(
            decode_utf8("key").alias("user"),
            F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / DAY_S).cast("int")).alias("day"),
        )
        .distinct()
    )
    first = days.groupBy("user").agg(F.min("day").alias("first_day"))
    return (
        days.join(first, "user")
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("users"))
    )


def page_visits(spark: SparkSession, data_dir: str, pause: int = 1800) -> DataFrame:
    """Every named user's visits: page views with no more than ``pause`` seconds between them.

    ``pages`` counts different pages, ``views`` all of them.
    """
    views = timelines.spell_blocks(page_view_rows(spark, data_dir).where("userid != 'anonymous'"), "time", pause)
    place = F.struct("time", "partition", "offset")
    pages = views.groupBy("userid", "block", "pagename").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("views")
    )
    blocks = pages.groupBy("userid", "block").agg(F.min("first.time").alias("first"), F.max("last.time").alias("last"))
    visits = pages.join(timelines.spell_starts(blocks, "userid", "first", "last", pause), ["userid", "block"])
    return visits.groupBy("userid", "started").agg(
        F.max("last.time").alias("ended"),
        F.min_by("pagename", "first").alias("entry_page"),
        F.max_by("pagename", "last").alias("exit_page"),
        F.sum("views").alias("views"),
        F.count_distinct("pagename").alias("pages"),
    )


def events_by_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events by type and by the page that their user had viewed last, null if none.

    An event that was sent several times counts once.
    """
    events = ingest.ingest_api_events_by_session(spark, data_dir).where("event_time is not null")
    events = events.select(F.col("user_id").cast("string").alias("userid"), F.unix_seconds("event_time").alias("time"), "event_type")
    views = page_view_rows(spark, data_dir).where("userid != 'anonymous'")
    placed = timelines.last_known(events, views, "userid", "time", ["partition", "offset"], "pagename")
    per_user = placed.groupBy("pagename", "event_type", "userid").agg(F.count("*").alias("events"))
    return per_user.groupBy("pagename", "event_type").agg(F.sum("events").alias("events"), F.count("*").alias("users"))
