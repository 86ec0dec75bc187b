"""Last known values, visits and seeds against plain Python over small random rows."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import timelines


def test_last_known_matches_plain_search(spark):
    rng = random.Random(5)
    history = [(rng.choice("ab"), rng.randint(-40, 40), i, f"v{i}") for i in range(60)]
    rows = [(rng.choice("abc"), rng.randint(-50, 90), i) for i in range(80)]
    got = timelines.last_known(
        spark.createDataFrame(rows, "user string, at long, id int"),
        spark.createDataFrame(history + history[:9], "user string, at long, n int, value string"),
        "user", "at", ["n"], "value", block_s=7,
    )

    def expected(user, at):
        seen = [h[1:] for h in history if h[0] == user and h[1] <= at]
        return max(seen)[2] if seen else None

    assert sorted(got.collect()) == sorted((u, at, i, expected(u, at)) for u, at, i in rows)


@pytest.mark.parametrize("pause", [0, 1, 5])
def test_spells_end_at_longer_pauses_only(spark, pause):
    times = [-11, -6, -5, 0, 5, 5, 6, 12, 13, 15, 21]
    rows = timelines.spell_blocks(spark.createDataFrame([("u", t) for t in times], "user string, at long"), "at", pause)
    blocks = rows.groupBy("user", "block").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    starts = timelines.spell_starts(blocks, "user", "first", "last", pause)
    got = [r["started"] for r in rows.join(starts, ["user", "block"]).orderBy("at").collect()]
    expected = [times[0]]
    for before, at in zip(times, times[1:]):
        expected.append(at if at - before > pause else expected[-1])
    assert got == expected


def test_negative_pause_is_an_error(spark):
    with pytest.raises(ValueError):
        timelines.spell_blocks(spark.range(1), "id", -1)


def test_visits_and_placed_events_keep_every_row(spark, odd_dir):
    from rivulet.plans import ingest, reports

    views = ingest.page_view_ingest(spark, odd_dir).where("userid != 'anonymous'").count()
    assert reports.page_visits(spark, odd_dir, pause=60).agg(F.sum("views")).first()[0] == views
    events = ingest.ingest_api_events_by_session(spark, odd_dir).where("event_time is not null").count()
    assert reports.events_by_last_page(spark, odd_dir).agg(F.sum("events")).first()[0] == events
