"""Small hand-built inputs with known answers: sliding-window and n-th-mark
sequences, ranking cases, payload variants, batched words, reach, the join and
replayed state."""

import datetime as dt
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rivulet.functions.payload import (
    api_event_columns,
    decode_utf8,
    json_int,
    json_string,
    page_view_columns,
    parse_epoch,
    parse_object,
    with_api_event,
    with_user_id,
)
from rivulet.functions.text import append_suffix, delimited_line, tokens
from rivulet.operators import counters, joins, ranking, state, windows
from rivulet.plans import batches
from rivulet.plans.words import request_totals
from rivulet.sources.log import assign_batches

EPOCH = dt.datetime(1970, 1, 1)


def _slots(spark, per_slot):
    rows = [("x", i, c) for i, c in enumerate(per_slot) if c]
    return spark.createDataFrame(rows, "key string, slot long, count long")


@pytest.mark.parametrize(
    "n, per_slot, expected",
    [
        (2, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 2, 0, 1, 1, 0, None]),
        (3, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 2, 1, 1, 1, 0]),
        (4, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 3, 1, 1, 1]),
        (5, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 6, 3, 1, 1]),
        (5, [3, 11, 5, 13, 7, 17, 0, 3, 50, 600, 7000], [3, 14, 19, 32, 39, 53, 42, 40, 77, 670, 7653]),
    ],
)
def test_sliding_counts_golden(spark, n, per_slot, expected):
    out = windows.sliding_counts(_slots(spark, per_slot), "key", window_s=n, slide_s=1).collect()
    by_tick = {int((r.tick_end - EPOCH).total_seconds()) - 1: r["count"] for r in out}
    got = [by_tick.get(k) for k in range(len(expected))]
    assert got == expected


def test_sliding_counts_window_length_and_zero_once(spark):
    out = windows.sliding_counts(_slots(spark, [1, 0, 0, 0, 0, 0]), "key", 3, 1).collect()
    assert [(r["count"], r.window_length_s) for r in sorted(out, key=lambda r: r.tick_end)] == [
        (1, 1), (1, 2), (1, 3), (0, 3)
    ]


def test_sliding_counts_needs_two_slots(spark):
    with pytest.raises(ValueError):
        windows.sliding_counts(_slots(spark, [1]), "key", window_s=10, slide_s=6)


def test_slot_counts_per_key(spark):
    ts = dt.datetime(2026, 3, 2, 0, 0, 1)
    df = spark.createDataFrame([("foo", ts)] * 3 + [("bar", ts)] * 2, "w string, ts timestamp")
    got = {r.w: r["count"] for r in windows.slot_counts(df, "w", "ts", 3).collect()}
    assert got == {"foo": 3, "bar": 2}
    assert got.get("unseen", 0) == 0


@pytest.mark.parametrize(
    "n, steps, expected",
    [
        (1, [1, 2, 3, 4, 5, 6, 7], [0, 0, 0, 0, 0, 0, 0]),
        (2, [0, 4], [0, 4]),
        (3, [1, 2, 3, 4, 5, 6, 7], [1, 3, 5, 7, 9, 11, 13]),
        (4, [2, 2, 2, 2, 2, 2, 2], [2, 4, 6, 6, 6, 6, 6]),
        (6, [1, 2, 3, 4, 5, 6, 7], [1, 3, 6, 10, 15, 20, 25]),
    ],
)
def test_nth_previous_gap_golden(spark, n, steps, expected):
    t, rows = 0, []
    for i, s in enumerate(steps):
        t += s
        rows.append(("k", i, EPOCH + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "key string, seq long, ts timestamp")
    out = windows.nth_previous_gap(df, "key", ["ts", "seq"], "ts", n, F.lit(EPOCH).cast("timestamp"))
    got = [r.gap_s for r in sorted(out.collect(), key=lambda r: r.seq)]
    assert got == expected


def _updates(spark, pairs):
    rows = [(k, c, i) for i, (k, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, "key string, count long, seq long")


COUNTS = {k: i + 1 for i, k in enumerate("ABCDEFGH")}


def test_rankings_order_cap_replace_and_tie(spark):
    order = ranking.top_n_of_updates(_updates(spark, [(k, COUNTS[k]) for k in "GBFACDEH"]), "key", "count", "seq", 8)
    assert [r.key for r in order.orderBy("rank").collect()] == list("HGFEDCBA")
    cap = ranking.top_n_of_updates(_updates(spark, [(k, COUNTS[k]) for k in "ABCD"]), "key", "count", "seq", 2)
    assert [r.key for r in cap.orderBy("rank").collect()] == ["D", "C"]
    rep = ranking.top_n_of_updates(_updates(spark, [("A", 1), ("A", 2), ("A", 3)]), "key", "count", "seq", 5)
    assert [(r.key, r["count"]) for r in rep.collect()] == [("A", 3)]
    tie = ranking.top_n_of_updates(_updates(spark, [("B", 2), ("A", 2)]), "key", "count", "seq", 1)
    assert [r.key for r in tie.collect()] == ["A"]


def test_rankings_merge_and_prune(spark):
    a = _updates(spark, [("A", 1), ("C", 3)])
    b = _updates(spark, [("B", 2), ("D", 4)])
    merged = ranking.merge_rankings([a, b], "key", "count", "seq", 4)
    assert [r.key for r in merged.orderBy("rank").collect()] == list("DCBA")
    pruned = ranking.merge_rankings([_updates(spark, [("A", 1), ("Z", 0), ("B", 2)])], "key", "count", "seq", 4)
    assert [r.key for r in pruned.orderBy("rank").collect()] == ["B", "A"]


def test_rankings_reject_bad_input(spark):
    with pytest.raises(ValueError):
        ranking.top_n_of_updates(_updates(spark, [("A", 1)]), "key", "count", "seq", 0)
    with pytest.raises(Exception):
        ranking.top_n_of_updates(_updates(spark, [(None, 1)]), "key", "count", "seq", 3).collect()
    with pytest.raises(Exception):
        ranking.top_n_of_updates(_updates(spark, [("A", -1)]), "key", "count", "seq", 3).collect()


def test_top_n_of_map(spark):
    df = spark.createDataFrame([({"a": 1, "b": 3, "c": 3, "d": 2},)], "m map<string,bigint>")
    got = df.select(ranking.top_n_of_map(F.col("m"), 3).alias("t")).first().t
    assert got == {"b": 3, "c": 3, "d": 2}
    small = df.select(ranking.top_n_of_map(F.col("m"), 9).alias("t")).first().t
    assert len(small) == 4


BASE = '{"userId":7,"appSessionId":"s1","eventId":3,"eventType":"view","timestamp":"/Date(1411000000)/"}'
T0 = dt.datetime(2014, 9, 18, 0, 26, 40)


@pytest.mark.parametrize(
    "payload, expected",
    [
        (BASE, (7, "s1", 3, "view", T0)),
        (BASE.replace('"userId":7', '"userId":"7"'), (7, "s1", 3, "view", T0)),
        (BASE.replace('"userId":7', '"userId":7.9'), (7, "s1", 3, "view", T0)),
        (BASE.replace("1411000000)", "1411000000-0700)"), (7, "s1", 3, "view", T0)),
        (BASE.replace("/Date(1411000000)/", "/Date(-5)/"), (7, "s1", 3, "view", None)),
        (BASE.replace("/Date(1411000000)/", "x"), (7, "s1", 3, "view", None)),
        (BASE.replace('"view"', "5"), (7, "s1", 3, None, None)),
        (BASE.replace('"appSessionId":"s1",', ""), (7, None, -1, None, None)),
        (BASE.replace('"userId":7', '"userId":true'), (-1, None, -1, None, None)),
        (BASE.replace('"userId"', '"userid"'), (-1, None, -1, None, None)),
        ("not json", (-1, None, -1, None, None)),
        ("", (-1, None, -1, None, None)),
        ("[7, 3]", (-1, None, -1, None, None)),
        (BASE + " trailing", (-1, None, -1, None, None)),
        (BASE.replace('"userId":7', '"userId":3000000000'), (-1, None, -1, None, None)),
    ],
)
def test_api_event_cascade(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "s string")
    r = df.select(*api_event_columns("s")).first()
    assert tuple(r) == expected


def test_epoch_bounds(spark):
    df = spark.createDataFrame([("/Date(253402300799)/",), ("/Date(253402300800)/",), ("/Date(99999999999999999999)/",)], "s string")
    got = [r.t for r in df.select(parse_epoch("s").alias("t")).collect()]
    assert got[0] == dt.datetime(9999, 12, 31, 23, 59, 59) and got[1] is None and got[2] is None


def test_an_event_is_read_without_copies_and_its_time_looked_for_once(spark):
    events = with_api_event(spark.createDataFrame([("{}",)], "event string"), "event")
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1
    assert "$[0], VariantType" not in plan


@pytest.mark.parametrize(
    "value, number, text",
    [
        ("12", 12, None),
        ("-1.5", -1, None),
        ("1e3", 1000, None),
        ("2147483648", None, None),
        ('"+7"', 7, "+7"),
        ('"1.5"', None, "1.5"),
        ('""', None, ""),
        ("true", None, None),
        ("null", None, None),
        ("[1]", None, None),
        ('{"b": 1}', None, None),
    ],
)
def test_fields_by_kind_of_json_value(spark, value, number, text):
    parsed = spark.createDataFrame([(f'{{"a": {value}}}',)], "t string").withColumn("v", parse_object("t"))
    assert parsed.select(json_int(F.col("v"), "$.a"), json_string(F.col("v"), "$.a")).first() == (number, text)


def test_page_views(spark):
    df = spark.createDataFrame(
        [('{"time":5,"userid":9,"pagename":"inbox"}',), ('{"time":5,"pagename":"inbox"}',), ('{"userid":9,"pagename":"inbox"}',)],
        "s string",
    )
    got = [tuple(r) for r in df.select(*page_view_columns("s")).collect()]
    assert got[0] == (5, "9", "inbox", True)
    assert got[1] == (5, "anonymous", "inbox", True)
    assert got[2][3] is False


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytes.fromhex("C2486F6C61"),)], "b binary")
    assert df.select(decode_utf8("b").alias("s")).first().s == "�Hola"


@pytest.mark.parametrize(
    "text, drop_trailing, keep, collapse",
    [
        ("a  b ", ["a", "", "b"], ["a", "", "b", ""], ["a", "b"]),
        (" a", ["", "a"], ["", "a"], ["a"]),
        ("  ", [], ["", "", ""], []),
        ("", [""], [""], []),
        ("x\ty", ["x\ty"], ["x\ty"], ["x", "y"]),
    ],
)
def test_tokenise_modes(spark, text, drop_trailing, keep, collapse):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(
        tokens("s").alias("d"), tokens("s", "keep").alias("k"), tokens("s", "collapse").alias("c")
    ).first()
    assert (r.d, r.k, r.c) == (drop_trailing, keep, collapse)


def test_tokenise_null_gives_nothing(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(F.explode(tokens("s"))).count() == 0


# Made-up lines of harbour and weather talk.
SENTENCES = [
    "rain over the harbour and rain over the hills",
    "a tug pulls two barges past the old pier",
    "fog",
    "two gulls follow the tug",
]


def test_word_counts_and_request_totals(spark):
    lines = spark.createDataFrame([(s,) for s in SENTENCES], "sentence string")
    occ = lines.select(F.explode(tokens("sentence")).alias("word"))
    want = Counter(w for s in SENTENCES for w in s.split(" "))
    counts = counters.keyed_count(occ, ["word"])
    assert {r.word: r["count"] for r in counts.collect()} == want
    requests = {1: "rain snow the tug", 2: "two two", 3: "snow", 4: None}
    req = spark.createDataFrame(list(requests.items()), "request_id long, args string")
    totals = {r.request_id: r.total for r in request_totals(req, counts).collect()}
    assert totals == {i: sum(want[w] for w in (args or "").split()) for i, args in requests.items()}


def test_suffixes(spark):
    df = spark.createDataFrame([("hello",), (None,)], "s string")
    r = df.select(append_suffix("s", "!").alias("a"), append_suffix(append_suffix("s", "!!!"), "!!!").alias("b")).collect()
    assert (r[0].a, r[0].b, r[1].a) == ("hello!", "hello!!!!!!", None)


def test_bulk_line_escaping(spark):
    df = spark.createDataFrame([("a|b\\c\nd\re", None), ("", "x")], "o string, t string")
    got = [r.l for r in df.select(delimited_line(["o", "t"]).alias("l")).collect()]
    assert got == ["a\\|b\\\\c\\nd\\re|\\N", "|x"]


# Made-up words in three log partitions, cut into batches of four words per partition.
BATCH_WORDS = {
    0: "oak elm oak fir oak elm yew ash oak",
    1: "fir fir elm",
    2: "ash oak oak oak oak oak yew elm",
}
TAKE = 4


def _batches():
    """Word counts of every batch, in order."""
    out = {}
    for text in BATCH_WORDS.values():
        for i, word in enumerate(text.split()):
            out.setdefault(i // TAKE + 1, Counter())[word] += 1
    return sorted(out.items())


def _batched(spark):
    rows = [(p, o, w) for p, text in BATCH_WORDS.items() for o, w in enumerate(text.split())]
    return assign_batches(spark.createDataFrame(rows, "partition int, offset long, word string"), TAKE)


def test_batched_words_counts_and_totals(spark):
    b = _batched(spark)
    totals = b.groupBy("txid").count()
    run = counters.running_total(totals, [], [F.col("txid")], F.lit(0), F.col("count"), "total")
    sizes = [sum(words.values()) for _, words in _batches()]
    assert [r.total for r in run.orderBy("txid").collect()] == list(accumulate(sizes))
    want, seen = {}, Counter()
    for txid, words in _batches():
        for word, n in words.items():
            want[txid, word] = (seen[word] + n, seen[word] or None)
        seen += words
    cwp = counters.count_with_previous(b, "word")
    assert {(r.txid, r.word): (r["count"], r.prev_count) for r in cwp.collect()} == want


@pytest.mark.parametrize("size", [10, 3])
def test_bucket_histogram_sizes(spark, size):
    cwp = counters.count_with_previous(_batched(spark), "word")
    found = counters.bucket_histogram(counters.bucket_deltas(cwp, "word", size)).collect()
    seen, held = Counter(), {}
    for txid, words in _batches():
        seen += words
        held[txid] = Counter(n // size for n in seen.values())
    assert found and all(r.words == held[r.txid][r.bucket] for r in found)
    # Every bucket that a word enters or leaves in a batch is reported.
    assert {b for b in held[1]} == {r.bucket for r in found if r.txid == 1}


def test_newest_counts_need_only_the_last_slots(spark):
    slots = _slots(spark, [3, 0, 2, 5, 0, 0, 1, 4, 2]).unionByName(spark.createDataFrame([("y", 2, 7)], "key string, slot long, count long"))
    last = windows.last_slots(slots, ["key"])
    assert sorted(map(tuple, last.collect())) == [("x", 6, 1), ("x", 7, 4), ("x", 8, 2), ("y", 2, 7)]

    def ranked(rows):
        return ranking.top_n_of_updates(windows.sliding_counts(rows, "key"), "key").collect()

    assert ranked(last) == ranked(slots)


def test_counts_per_feed_are_not_gathered_by_feed(spark):
    rows = spark.range(0, 40_000, 1, 8).selectExpr("id % 3 as feed", "string(id % 2000) as key", "id div 2000 as slot", "1L as count")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were too large
    try:
        plan = windows.sliding_counts(rows, "key", group=["feed"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_single_join_and_rejects(spark):
    noon = dt.datetime(2026, 3, 2, 12)

    def at(seconds):
        return noon + dt.timedelta(seconds=seconds)

    # Made-up people: 21 and 22 join, each other one shows a reason not to.
    gender = [(21, "female", at(0)), (22, None, at(40)), (30, "male", at(0)), (31, "female", at(0)), (31, "male", at(1)), (33, "male", at(0))]
    age = [(21, 34, at(30)), (22, 61, at(12)), (31, 19, at(2)), (32, 45, at(0)), (33, 27, at(31))]
    g = spark.createDataFrame(gender, "id long, gender string, ts timestamp")
    a = spark.createDataFrame(age, "id long, age int, ts timestamp")
    joined, status = joins.single_join({"gender": g, "age": a}, "ts", 30)
    assert sorted((tuple(r) for r in joined.collect())) == [(21, "female", 34), (22, None, 61)]
    rej = {r.id: r.reason for r in joins.reject_reasons(status, ["id"], ["gender", "age"]).collect()}
    assert rej == {30: "missing_age", 31: "duplicate_gender", 32: "missing_gender", 33: "timeout"}


def test_state_replay_case(spark):
    d = spark.createDataFrame([("k", 1, 1, 3), ("k", 2, 1, 2), ("k", 2, 2, 4)], "key string, txid long, attempt int, delta long")
    tr = state.replay_transactional(d, "key").first()
    assert (tr["count"], tr.txid) == (5, 2)
    last = spark.createDataFrame([(1, 1), (2, 2)], "txid long, attempt int")
    op = state.replay_opaque(d, "key", last).first()
    assert (op["count"], op.prev_count, op.txid) == (7, 3, 2)


def test_state_incremental_matches_replay(spark):
    steps = [(1, [("k", 3), ("j", 1)]), (2, [("k", 2), ("j", 5)]), (2, [("k", 4)]), (3, [("j", 1)])]
    for mode in state.MODES:
        s = state.empty_state(spark, "key", "string", mode)
        for txid, rows in steps:
            s = state.apply_batch(s, spark.createDataFrame(rows, "key string, delta long"), "key", txid, mode)
            s = spark.createDataFrame(s.collect(), s.schema)
        got = {r.key: (r["count"], r.txid) for r in s.collect()}
        if mode == "transactional":
            assert got == {"k": (5, 2), "j": (7, 3)}
        else:
            # The replay of txid 2 no longer touches j, so j rolls back to txid 1.
            assert got == {"k": (7, 2), "j": (2, 3)}
            assert {r.key: r.prev_count for r in s.collect()} == {"k": 3, "j": 1}


def test_starting_offsets_json(spark):
    import json

    from rivulet.sources.connectors import starting_offsets_json

    saved = spark.createDataFrame([("t", 0, 42), ("t", 1, None)], "topic string, partition int, saved_offset long")
    assert json.loads(starting_offsets_json(saved)) == {"t": {"0": 42, "1": -1}}
    assert json.loads(starting_offsets_json(saved, "earliest")) == {"t": {"0": 42, "1": -2}}


def test_epoch_units_and_slot_origin(spark):
    df = spark.createDataFrame([("/Date(1411000000123)/", "/Date(1411000000)/")], "ms string, s string")
    r = df.select(parse_epoch("ms", "ms").alias("a"), parse_epoch("s").alias("b"), parse_epoch("ms").alias("c")).first()
    assert r.a == dt.datetime(2014, 9, 18, 0, 26, 40, 123000) and r.b == T0 and r.c is None
    ts = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 4),)], "t timestamp")
    got = ts.select(windows.slot_index("t", 3).alias("a"), windows.slot_index("t", 3, 2).alias("b")).first()
    assert (got.a, got.b) == (1, 0)


def test_hot_key_over_many_blocks_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    # Made-up marks: key "hot" holds a third of the rows, spread over many hours.
    for i in range(900):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        rows.append((key, i, EPOCH + dt.timedelta(seconds=rnd.randrange(0, 40 * 3600))))
    df = spark.createDataFrame(rows, "key string, seq long, ts timestamp")
    out = windows.nth_previous_gap(df, "key", ["ts", "seq"], "ts", 3, F.lit(EPOCH).cast("timestamp"), block_s=3600)
    got = {r.seq: r.gap_s for r in out.collect()}
    run = counters.running_total(df, ["key"], [F.col("ts"), F.col("seq")], F.floor(F.unix_seconds("ts") / 3600), None, "n")
    got_n = {r.seq: r.n for r in run.collect()}
    by_key = {}
    for k, s, t in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_key.setdefault(k, []).append((s, t))
    for marks in by_key.values():
        for i, (s, t) in enumerate(marks):
            prev = marks[i - 2][1] if i >= 2 else EPOCH
            assert got[s] == int((t - prev).total_seconds())
            assert got_n[s] == i + 1


@pytest.mark.parametrize(
    "text, user",
    [
        ('{"userId":1}', 1),
        (' {"a":[1,{"b":2}],"userId":3}\n', 3),
        ('{"userId":"+7"}', 7),
        # Corrupted on purpose: more than one JSON object, or less.
        ('{"userId":1}}', -1),
        ('{"userId":1} {"userId":2}', -1),
        ('{"userId":1},{"userId":2}', -1),
        ('{"userId":1}] {"a":2}', -1),
        ('{"userId":1},5] {}', -1),
        ('{"userId":1', -1),
        ('[{"userId":1}]', -1),
        ('{"userId":"7\\n"}', -1),
    ],
)
def test_only_one_whole_json_object_is_read(spark, text, user):
    row = spark.createDataFrame([(text,)], "t string")
    assert with_user_id(row, "t").first().userid == user


def test_batches_without_records_keep_their_row(spark, scratch):
    log = spark.createDataFrame([("app-events", 0, o) for o in range(6)], "topic string, partition int, offset long")
    log.withColumns({"key": F.lit(None).cast("binary"), "value": F.lit(None).cast("binary"), "timestamp": F.lit(EPOCH)}).write.parquet(f"{scratch}/message_log.parquet")
    # The replay of batch 2 is shorter than its first attempt; batch 3 is empty.
    taken = [(1, 1, 0, 3), (2, 1, 3, 6), (2, 2, 3, 5), (3, 1, 6, 6)]
    spark.createDataFrame(
        [("api-ingest", t, a, "i", "app-events", 0, s, n, EPOCH) for t, a, s, n in taken],
        "consumer string, txid long, attempt int, instance_id string, topic string, partition int, "
        "start_offset long, next_offset long, emitted_at timestamp",
    ).write.parquet(f"{scratch}/batch_ranges.parquet")
    assert [tuple(r) for r in batches.global_count(spark, scratch).collect()] == [(1, 3, 3), (2, 3, 6), (3, 0, 6)]
    audit = batches.batch_coverage_audit(spark, scratch).first()
    assert (audit.consumed_to, audit.covered, audit.gaps, audit.replayed_batches) == (6, 5, 1, 1)
