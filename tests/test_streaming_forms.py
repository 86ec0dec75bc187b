"""Streaming and incremental forms end where the batch jobs do."""

from pyspark.sql import functions as F
from rivulet.operators.joins import reject_reasons
from rivulet.plans import batches, ingest, joins, words
from rivulet.plans.common import message_log
from rivulet.sources.tables import read_table
from rivulet.streaming.counts import count_stream
from rivulet.streaming.counts import current_counts as counts_of
from rivulet.streaming.join import follow_feed, joined_feeds, stored_feed
from rivulet.streaming.words import current_counts, word_count_stream
from slices import stage_slices


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_word_count_stream_survives_restart(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "sentence_log")
    top = lines.agg(F.max("offset")).first()[0]
    size = top // 4 + 1
    path, sink, ckpt = f"{scratch}/lines", f"{scratch}/counts", f"{scratch}/ckpt"
    stage_slices(lines, path, "offset", size, 0, 1, files_per_slice=1)
    word_count_stream(spark, path, sink, ckpt)
    stage_slices(lines, path, "offset", size, 2, 3, files_per_slice=1)
    word_count_stream(spark, path, sink, ckpt)
    assert _same(current_counts(spark, sink), words.word_count(spark, small_dir))


def test_deployments_add_what_the_others_lack(spark, scratch):
    """The second deployment starts with a new checkpoint and finds only the newest rows."""
    schema = "id long, v string, ts timestamp"
    for part, (ids, checkpoint) in enumerate([([1, 1, 2, 3, 4], "first"), ([4, 5, 6], "second")]):
        rows = spark.createDataFrame([(i, "x", None) for i in ids], schema)
        rows.write.parquet(f"{scratch}/in-{part}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in-{part}")
        follow_feed(stream, f"{scratch}/feed", f"{scratch}/{checkpoint}")
        count_stream(stream, ["v"], f"{scratch}/counts", f"{scratch}/{checkpoint}-counts")
    assert sorted(r.id for r in stored_feed(spark, f"{scratch}/feed", schema).collect()) == [1, 1, 2, 3, 4, 5, 6]
    totals = [counts_of(spark, f"{scratch}/counts", "v string", ["v"], overlap).first()["count"] for overlap in (True, False)]
    assert totals == [5, 8]


def test_single_join_stream_equals_batch(spark, odd_dir, scratch):
    """Both feeds arrive in slices with restarts between, and are read again by a second deployment."""
    schemas = {"gender": "id long, gender string, ts timestamp", "age": "id long, age int, ts timestamp"}
    sinks = {name: (f"{scratch}/{name}/sink", schema) for name, schema in schemas.items()}
    for part in range(3):
        for name, schema in schemas.items():
            feed = read_table(spark, odd_dir, f"{name}_feed")
            feed.where(F.pmod(F.hash("ts"), F.lit(3)) == part).write.parquet(f"{scratch}/{name}/in/part={part}")
            stream = spark.readStream.schema(schema).parquet(f"{scratch}/{name}/in").select(*feed.columns)
            follow_feed(stream, sinks[name][0], f"{scratch}/{name}/checkpoint")
            if part == 1:
                follow_feed(stream, sinks[name][0], f"{scratch}/{name}/second-checkpoint")
    joined, status = joined_feeds(spark, sinks)
    rejects = reject_reasons(status, ["id"], ["gender", "age"])
    assert joined.count() and rejects.count()
    assert _same(joined.select("id", "gender", "age"), joins.single_join(spark, odd_dir))
    assert _same(rejects, joins.single_join_rejects(spark, odd_dir))


def test_sliding_counts_stream_emits_complete_ticks(spark, small_dir, scratch):
    import datetime as dt

    from rivulet.functions.text import tokens
    from rivulet.streaming.windows import emitted, sliding_count_stream

    lines = read_table(spark, small_dir, "sentence_log")
    schema = lines.schema
    top = lines.agg(F.max("offset")).first()[0]
    path = f"{scratch}/lines"
    stage_slices(lines, path, "offset", top // 2 + 1, 0, 1, files_per_slice=2)

    def run():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
        occ = src.dropDuplicates(["line_id"]).select("ts", F.explode(tokens("sentence")).alias("word"))
        sliding_count_stream(spark, occ, "word", "ts", f"{scratch}/out", f"{scratch}/ckpt", lateness="1 day")

    run()
    # A line far later closes every real window (made up for the test).
    late = dt.datetime(2100, 1, 1)
    spark.createDataFrame([(-1, "x", 0, -1, late, "zzsentinel")], schema).write.parquet(f"{path}/slice=late")
    spark.createDataFrame([(-2, "x", 0, -2, late + dt.timedelta(days=2), "zzsentinel")], schema).write.parquet(f"{path}/slice=later")
    run()
    ticks = emitted(spark, f"{scratch}/out", "ticks").where(F.col("word") != "zzsentinel")
    assert ticks.groupBy("word", "tick_end").count().where("count > 1").count() == 0
    assert _same(ticks, words.sliding_counts(spark, small_dir))
    top = emitted(spark, f"{scratch}/out", "top").where(F.col("word") != "zzsentinel")
    assert _same(top, words.trending_words(spark, small_dir))


def test_event_type_counts_stream(spark, small_dir, scratch):
    from rivulet.functions.payload import decode_utf8, with_event_type
    from rivulet.sources.log import read_log_stream
    from rivulet.streaming.counts import current_counts

    log = message_log(spark, small_dir)
    top = log.agg(F.max("offset")).first()[0]
    path = f"{scratch}/log"
    stage_slices(log, path, "offset", top // 4 + 1, 0, 3, files_per_slice=1)

    def run():
        s = read_log_stream(spark, path, "app-events", max_files_per_trigger=1)
        s = s.dropDuplicates(["topic", "partition", "offset"]).where(F.col("value").isNotNull())
        typed = with_event_type(s.withColumn("event", decode_utf8("value")), "event").select("event_type")
        count_stream(typed, ["event_type"], f"{scratch}/counts", f"{scratch}/ckpt")

    run()
    got = current_counts(spark, f"{scratch}/counts", "event_type string", ["event_type"])
    assert _same(got, batches.event_type_counts(spark, small_dir))


def test_versioned_upsert_commits_once(spark, small_dir, scratch):
    from rivulet.functions.payload import with_event_type
    from rivulet.plans.common import app_payloads
    from rivulet.sinks import versioned

    table = f"{scratch}/sink"
    initial = ingest.latest_sink_rows(read_table(spark, small_dir, "ingested_events"))
    new = with_event_type(app_payloads(spark, small_dir), "event_object")
    versioned.merge_into(spark, table, new, ["event_object"], initial)
    first = versioned.read_current(spark, table)
    assert _same(first, ingest.sink_upsert(spark, small_dir))
    versioned.merge_into(spark, table, new, ["event_object"])
    assert _same(versioned.read_current(spark, table), first)
    broken = new.withColumn("event_type", F.raise_error(F.lit("write fails")).cast("string"))
    try:
        versioned.merge_into(spark, table, broken, ["event_object"])
    except Exception:
        pass
    assert versioned.committed_versions(spark, table) == [0, 1]
    assert _same(versioned.read_current(spark, table), first)
