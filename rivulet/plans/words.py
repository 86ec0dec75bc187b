"""Word jobs over the text feeds: tokens, counts, batches, windows and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import tokens
from rivulet.operators import counters, ranking, windows
from rivulet.operators.dedup import latest_per_key
from rivulet.sources.log import assign_batches as cut_batches
from rivulet.sources.tables import distinct_copies, read_table

#: Rows of a word are numbered in blocks of so many seconds, so that a frequent word is spread over many tasks.
BLOCK_S = 60


def lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Lines of all feeds; whole repeated rows (same line_id) collapse to one.

    ``columns`` (default: all) are kept next to line_id.
    """
    return distinct_copies(read_table(spark, data_dir, "sentence_log"), ["line_id"], columns)


def occurrences(df: DataFrame, empty: str = "drop_trailing") -> DataFrame:
    """One row per token: the line's columns plus ``pos`` (from 0) and ``word``."""
    keep = [c for c in df.columns if c != "sentence"]
    return df.select(*keep, F.posexplode(tokens("sentence", empty)).alias("pos", "word"))


def _block(ts: str = "ts"):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(BLOCK_S * 1_000_000))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    occ = occurrences(lines(spark, data_dir, ["sentence"]))
    return counters.keyed_count(occ, ["word"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all feeds together."""
    return word_counts(spark, data_dir)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every occurrence, the count of that word so far (by ts, line_id, pos)."""
    occ = occurrences(lines(spark, data_dir, ["ts", "sentence"]))
    run = counters.running_total(
        occ, ["word"], [F.col("ts"), F.col("line_id"), F.col("pos")], _block(), name="count"
    )
    return run.select("line_id", "pos", "word", "count")


def tokenise(spark: SparkSession, data_dir: str, empty: str = "drop_trailing") -> DataFrame:
    occ = occurrences(lines(spark, data_dir, ["sentence"]), empty)
    return occ.select("line_id", "pos", "word")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feeds of the log as one stream, whatever they are called, every row kept."""
    return read_table(spark, data_dir, "sentence_log").select("source", "line_id", "ts", "sentence")


def assign_batches(spark: SparkSession, data_dir: str, take: int = 3) -> DataFrame:
    lns = lines(spark, data_dir, ["partition", "offset"])
    return cut_batches(lns, take).select("partition", "offset", "line_id", "txid")


def _batched_occurrences(spark: SparkSession, data_dir: str, take: int = 3) -> DataFrame:
    lns = lines(spark, data_dir, ["partition", "offset", "sentence"])
    return occurrences(cut_batches(lns, take)).select("txid", "word")


def count_with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (txid, word) of a batch: cumulative count after the batch and before it."""
    return counters.count_with_previous(_batched_occurrences(spark, data_dir), "word")


def bucket_deltas(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return counters.bucket_deltas(count_with_previous(spark, data_dir), "word", size)


def bucket_histogram(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return counters.bucket_histogram(bucket_deltas(spark, data_dir, size))


def word_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "lookup_requests").where(F.col("function") == "words")
    return distinct_copies(req, ["request_id"])


def request_totals(req: DataFrame, counts: DataFrame) -> DataFrame:
    """Per request (request_id, args): the sum of the stored counts of its tokens.

    A repeated token adds each time, an unknown one adds 0, and a request
    without tokens (null args) totals 0.
    """
    toks = req.select("request_id", F.explode(tokens("args")).alias("word"))
    summed = (
        toks.join(counts.select("word", "count"), ["word"], "left")
        .groupBy("request_id")
        .agg(F.sum(F.coalesce(F.col("count"), F.lit(0))).alias("total"))
    )
    out = req.select("request_id").join(summed, ["request_id"], "left")
    return out.select("request_id", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"))


def term_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per words request, the sum of the stored counts of its tokens."""
    return request_totals(word_requests(spark, data_dir), word_counts(spark, data_dir))


def live_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested token's count over lines with ts <= the request time."""
    asked = word_requests(spark, data_dir).select(
        "request_id", F.col("requested_at").alias("ts"), F.posexplode(tokens("args")).alias("pos", "word")
    )
    occ = occurrences(lines(spark, data_dir, ["ts", "sentence"]))
    per_instant = occ.groupBy("word", "ts").agg(F.count(F.lit(1)).alias("n"))
    found = counters.counts_at(per_instant, asked, "word", "ts", "n", BLOCK_S)
    return found.select("request_id", "pos", "word", F.expr("nullif(total, 0)").alias("count"))


def word_slots(spark: SparkSession, data_dir: str, slide_s: int = 3, by_feed: bool = False) -> DataFrame:
    occ = occurrences(lines(spark, data_dir, ["source", "ts", "sentence"]))
    if not by_feed:
        return windows.slot_counts(occ, "word", "ts", slide_s)
    return (
        occ.select("source", "word", windows.slot_index("ts", slide_s).alias("slot"))
        .groupBy("source", "word", "slot")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def slot_counts(spark: SparkSession, data_dir: str, slide_s: int = 3) -> DataFrame:
    sl = word_slots(spark, data_dir, slide_s)
    return sl.select("word", windows.slot_time("slot", slide_s).alias("slot_start"), "count")


def sliding_counts(spark: SparkSession, data_dir: str, window_s: int = 9, slide_s: int = 3) -> DataFrame:
    return windows.sliding_counts(word_slots(spark, data_dir, slide_s), "word", window_s, slide_s)


def top_n_updates(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Words ranked by their latest sliding count (a newer count replaces older ones).

    Later ticks than the end of the last slot with data only set words to 0 and are left out.
    """
    slots = word_slots(spark, data_dir)
    last = slots.agg(windows.slot_time(F.max("slot") + 1, 3))
    sliding = windows.sliding_counts(windows.last_slots(slots, ["word"]), "word").where(F.col("tick_end") <= last.scalar())
    return ranking.top_n_of_updates(sliding, "word", "count", "tick_end", n).select(
        "rank", "word", "count", "tick_end"
    )


def merge_rankings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per-feed rankings of latest sliding counts, merged by replacement.

    Every feed's ticks end with its own last slot with data.
    """
    slots = word_slots(spark, data_dir, 3, by_feed=True)
    last = slots.groupBy("source").agg(windows.slot_time(F.max("slot") + 1, 3).alias("last_tick"))
    sliding = windows.sliding_counts(windows.last_slots(slots, ["source", "word"]), "word", 9, 3, ["source"])
    sliding = sliding.join(F.broadcast(last), "source").where(F.col("tick_end") <= F.col("last_tick")).drop("last_tick")
    latest = latest_per_key(sliding, ["source", "word"], [F.col("tick_end"), F.col("count")], ["count", "tick_end"])
    partial = ranking.top_n_per_group(latest, ["source"], "word", "count", 10)
    return ranking.merge_rankings([partial], "word", "count", "tick_end", n).select(
        "rank", "word", "count", "tick_end"
    )


def trending_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """At every tick, the top words over a 9 s window sliding by 3 s."""
    sliding = sliding_counts(spark, data_dir).where(F.col("count") > 0)
    top = ranking.top_n_per_group(sliding, ["tick_end"], "word", "count", n)
    return top.select("tick_end", "rank", "word", "count")
