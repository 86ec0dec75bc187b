"""Laws the jobs must keep whatever the data, partitioning or replays."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import counters
from rivulet.plans import ingest, words
from rivulet.plans.common import message_log
from rivulet.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job", ["word_count", "ingest_api_events", "reach", "sliding_counts", "batch_coverage_audit"])
def test_results_ignore_partitioning(spark, odd_dir, job):
    from rivulet.plans.catalog import JOBS

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = JOBS[job](spark, odd_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = JOBS[job](spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_raw_ingest_rerun_appends_nothing(spark, small_dir, scratch):
    appended = ingest.ingest_raw_events(spark, small_dir)
    sink = read_table(spark, small_dir, "ingested_events").select("event_object", "event_type")
    sink.unionByName(appended).write.parquet(f"{scratch}/ingested_events.parquet")
    # The second run sees its own output in the sink table.
    for name in ("message_log",):
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    assert ingest.ingest_raw_events(spark, scratch).count() == 0


def test_bucket_histogram_sums_to_words_seen(spark, small_dir):
    cwp = words.count_with_previous(spark, small_dir)
    deltas = counters.bucket_deltas(cwp, "word", 10)
    # Whole state after each txid: running sum of deltas per bucket, summed over buckets.
    per = deltas.groupBy("txid").agg(F.sum("delta").alias("d"))
    run = counters.running_total(per, [], [F.col("txid")], F.lit(0), F.col("d"), "words_in_buckets")
    seen = cwp.where(F.col("prev_count").isNull()).groupBy("txid").agg(F.count(F.lit(1)).alias("new"))
    seen = counters.running_total(seen, [], [F.col("txid")], F.lit(0), F.col("new"), "distinct_words")
    j = run.join(seen, ["txid"])
    assert j.where(F.col("words_in_buckets") != F.col("distinct_words")).count() == 0
    assert j.count() == per.count()
