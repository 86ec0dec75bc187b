"""Streams with their own state per key: the result is the same in any slices, in any order and with restarts."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.cascades import chain_roots
from rivulet.operators.groups import match_groups, merged_feeds
from rivulet.operators.ranking import rankings_over_time
from rivulet.plans import streams, words
from rivulet.sources.log import attempt_ranges, records_in_ranges
from rivulet.sources.tables import read_table
from rivulet.streaming import consumer, live_words, reach
from rivulet.streaming.groups import follow_groups, matched_groups
from rivulet.streaming.keyed import KeyedState
from rivulet.streaming.words import LINE_SCHEMA


def in_slices(spark, table, path, schema, slices, run):
    """Deliver a table in slices of mixed-up rows, with a new start of the stream for each."""
    for part in range(slices):
        table.where(F.pmod(F.xxhash64(*table.columns), F.lit(slices)) == part).write.parquet(f"{path}/part={part}")
        run(spark.readStream.schema(schema).parquet(path).select(*table.columns))


def test_state_keeps_the_newest_row_per_key(spark, scratch):
    state = KeyedState(spark, scratch, "k string, n long, previous long", ["k"], fold_after=2)
    for batch, rows in enumerate([[("a", 1), (None, 2)], [("a", 5)], [("b", 1)], [(None, 3), ("b", 1)]]):
        for _ in range(2):  # the second time as after a crash
            changed = state.add(batch, spark.createDataFrame(rows, "k string, n long"), "n")
    assert sorted(map(tuple, changed.collect()), key=str) == [("b", 2, 1), (None, 5, 2)]
    assert {r.k: r.n for r in state.before().collect()} == {"a": 6, None: 5, "b": 2}
    assert {r.k: r.n for r in state.before(2).collect()} == {"a": 6, None: 2}


def test_long_runs_of_one_word_are_expanded_whole(spark):
    updates = spark.createDataFrame([("a", 9000, 3), ("b", 4096, None), ("c", 1, None)], "word string, count long, previous long")
    found = {r.word: (r.n, r.low, r.high) for r in live_words.running_counts(updates).groupBy("word").agg(
        F.count_distinct("count").alias("n"), F.min("count").alias("low"), F.max("count").alias("high")).collect()}
    assert found == {"a": (8997, 4, 9000), "b": (4096, 1, 4096), "c": (1, 1, 1)}


def groups_by_hand(feeds, timeout_s):
    rows = defaultdict(list)
    for feed, table in enumerate(feeds):
        for user, device, value, ts in table:
            rows[user, device].append((ts, feed, value is not None, 0 if value is None else value))
    joined, rejected = [], []
    for key, found in rows.items():
        group = {}
        for row in sorted(found):
            if group and row[0] - min(group.values())[0] > dt.timedelta(seconds=timeout_s):
                rejected += [(*key, r[1], r[0]) for r in group.values()]
                group = {}
            if row[1] in group:
                rejected.append((*key, row[1], row[0]))
                continue
            group[row[1]] = row
            if len(group) == len(feeds):
                values = [group[f][3] if group[f][2] else None for f in range(len(feeds))]
                joined.append((*key, min(group.values())[0], *values))
                group = {}
        rejected += [(*key, r[1], r[0]) for r in group.values()]
    return sorted(joined, key=str), sorted(rejected, key=str)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_keys_match_again_and_again(spark, folder, request, scratch):
    data = request.getfixturevalue(folder)
    feeds = {n: read_table(spark, data, f"{n}_feed") for n in streams.CHECKOUT_FEEDS}
    columns = ["user_id", "device", "total_cents", "method", "receipt"]
    values = dict(zip(feeds, columns[2:]))
    tables = [[tuple(r) for r in f.select("user_id", "device", values[n], "ts").collect()] for n, f in feeds.items()]
    want = groups_by_hand(tables, 30)

    def split(found):
        done = found.where("feed is null").select("user_id", "device", "ts", *columns[2:]).collect()
        lost = found.where("feed is not null").select("user_id", "device", "feed", "ts").collect()
        return sorted(map(tuple, done), key=str), sorted(map(tuple, lost), key=str)

    rows, key = merged_feeds(feeds, columns)
    assert key == ["user_id", "device"]
    assert split(match_groups(rows, key, 3)) == want
    in_slices(spark, rows, f"{scratch}/in", rows.schema, 3, lambda s: follow_groups(s, key, 3, f"{scratch}/job"))
    assert split(matched_groups(spark, rows, key, f"{scratch}/job")) == want


def test_output_columns_must_exist(spark, small_dir):
    feeds = {n: read_table(spark, small_dir, f"{n}_feed") for n in streams.CHECKOUT_FEEDS}
    with pytest.raises(ValueError, match="colour"):
        merged_feeds(feeds, ["user_id", "colour"])


def sizes_by_hand(records, max_bytes):
    """``(txid, partition, start, next, records, bytes)`` of every batch, record by record."""
    rows = []
    for partition in sorted({p for p, _, _ in records}):
        found = sorted({(o, n) for p, o, n in records if p == partition})
        start, txid, count, size = found[0][0], 1, 0, 0
        for offset, n in found:
            if count and size + n > max_bytes:
                rows.append((txid, partition, start, end, count, size))
                txid, start, count, size = txid + 1, end, 0, 0
            count, size, end = count + 1, size + n, offset + 1
        rows.append((txid, partition, start, end, count, size))
    return sorted(rows)


@pytest.mark.parametrize("max_bytes", [1, 2000, 1 << 20])
def test_batches_of_limited_size(spark, small_dir, scratch, max_bytes):
    """The log arrives in offset order with stops between; after the second part a new deployment takes over."""
    log = read_table(spark, small_dir, "message_log").where("topic = 'app-events' and offset != 40")
    records = [(r.partition, r.offset, len(r.key or b"") + len(r.value or b"")) for r in log.collect()]
    for part, (low, high) in enumerate([(0, 60), (60, 61), (61, 10**9)]):
        log.where(F.col("offset").between(low, high - 1)).write.parquet(f"{scratch}/log/part={part}")
        stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/log").select(*log.columns)
        job = f"{scratch}/{'first' if part < 2 else 'second'}"
        consumer.consume(stream, f"{scratch}/ranges", job, max_bytes)
    found = consumer.consumed_batches(spark, f"{scratch}/ranges", job, max_bytes).drop("topic")
    assert sorted(map(tuple, found.collect())) == sizes_by_hand(records, max_bytes)


def test_rankings_over_time_compare_enough_keys(spark):
    rng = random.Random(5)
    counts, changes = defaultdict(int), []
    want = []
    for tick in range(300):
        for _ in range(rng.randint(0, 4)):
            key = f"k{int(rng.paretovariate(0.7)) % 40}"
            delta = rng.choice([1, 2, -1]) if counts[key] else 1
            counts[key] += delta
            changes.append((key, tick, delta))
        if tick % 3 == 0:
            best = sorted((-n, k) for k, n in counts.items() if n > 0)[:4]
            want += [(tick, rank, k, -n) for rank, (n, k) in enumerate(best, 1)]
    found = rankings_over_time(
        spark.createDataFrame(changes, "k string, tick long, delta int"), spark.range(0, 300, 3).withColumnRenamed("id", "tick"), "k", 4, 16
    )
    assert sorted(map(tuple, found.collect())) == want


def test_chains_of_thousands_of_links(spark):
    links = spark.createDataFrame([(i, i - 1 if i % 3000 else None) for i in range(6000)], "id long, source long")
    found = chain_roots(links)
    assert found.where("root != id - id % 3000 or depth != id % 3000").count() == 0 and found.count() == 6000


def test_ticks_of_one_batch_are_read_without_a_shuffle(spark, scratch):
    rows = [(i, "a", 0, i, dt.datetime(2026, 3, 2, 12, 0, i), "x y x") for i in range(20)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{scratch}/in")
    live_words.follow_sliding_counts(spark.readStream.schema(LINE_SCHEMA).parquet(f"{scratch}/in"), f"{scratch}/job")
    ticks = live_words.sliding_counts(spark, f"{scratch}/job")
    assert "Exchange" not in ticks._jdf.queryExecution().executedPlan().toString()
    assert {r.word: r["count"] for r in ticks.where("tick_end = '2026-03-02 12:00:15'").collect()} == {"x": 18, "y": 9}
