"""User-code jobs equal their built-in counterparts; sketches stay within 5 %."""

from pyspark.sql import functions as F

from rivulet.functions.payload import decode_utf8
from rivulet.plans import reports, usercode, words
from rivulet.plans.common import message_log, page_view_rows, topic_records
from rivulet.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_function_equals_tokenise(spark, small_dir):
    udtf = usercode.user_table_function(spark, small_dir).select("line_id", "pos", "word")
    assert _same(udtf, words.tokenise(spark, small_dir))


def test_filter_equals_builtin(spark, odd_dir):
    got = usercode.user_filter(spark, odd_dir)
    log = message_log(spark, odd_dir)
    want = log.where(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
    assert _same(got, want)


def test_combiner_equals_group_counts(spark, odd_dir):
    got = usercode.user_combiner(spark, odd_dir)
    shares = read_table(spark, odd_dir, "item_shares").dropDuplicates(["share_id"]).groupBy(
        F.col("sharer").alias("user")).agg(F.count(F.lit(1)).alias("shares"))
    follows = read_table(spark, odd_dir, "follower_edges").dropDuplicates().groupBy(
        F.col("user_name").alias("user")).agg(F.count(F.lit(1)).alias("followers"))
    want = shares.join(follows, shares.user.eqNullSafe(follows.user), "full_outer").select(
        F.coalesce(shares.user, follows.user).alias("user"),
        F.coalesce("shares", F.lit(0)).alias("shares"), F.coalesce("followers", F.lit(0)).alias("followers"))
    assert _same(got, want)


def test_batch_processor_counts(spark, mid_dir):
    got = usercode.user_batch_processor(spark, mid_dir)
    assert got.count() > 0
    assert got.where(F.col("records") < F.col("tombstones")).count() == 0


def test_sketches_within_five_percent(spark, mid_dir):
    est = reports.approx_daily_users(spark, mid_dir)
    recs = topic_records(spark, mid_dir, "app-events").where(F.col("key").isNotNull())
    exact = recs.groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct(decode_utf8("key")).alias("exact"))
    for r in est.join(exact, "day").collect():
        assert abs(r.users - r.exact) <= 0.05 * r.exact
    pv = reports.approx_page_visitors(spark, mid_dir)
    ex = page_view_rows(spark, mid_dir).groupBy("pagename").agg(F.count_distinct("userid").alias("exact"))
    rows = pv.join(ex, ["pagename"]).collect()
    assert rows and all(abs(r.visitors - r.exact) <= 0.05 * r.exact for r in rows)


def test_lateral_udtf_equals_table_function(spark, small_dir):
    from rivulet.functions import user

    src = words.lines(spark, small_dir, ["sentence"]).select("line_id", "sentence")
    got = user.lateral_table_function(
        src, lambda s: usercode.split_on_spaces({"sentence": s}), "pos int, word string", ["sentence"]
    )
    assert _same(got.select("line_id", "pos", "word"), words.tokenise(spark, small_dir))
