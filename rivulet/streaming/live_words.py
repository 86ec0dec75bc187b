"""Word counts that other jobs and requests can use while lines still arrive.

All jobs read text lines as a stream.  A line that is there twice (same ``line_id``) counts
once, also when the copy arrives in a later batch.  Lines may arrive in any order and in
batches of any size; the final results are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import tokens
from rivulet.operators.counters import counts_at
from rivulet.operators.windows import slot_index, slot_time, window_slots
from rivulet.streaming.keyed import KeyedState, follow, read_batches, write_rows

#: Numbers of one word that one row expands to, so that a frequent word is spread over many tasks.
RUN_LENGTH = 4096

COUNT_SCHEMA = "word string, count long, previous long"


def _word_state(spark: SparkSession, root: str) -> KeyedState:
    return KeyedState(spark, f"{root}/counts", COUNT_SCHEMA, ["word"])


def _words(lines: DataFrame) -> DataFrame:
    return lines.select("ts", F.explode(tokens("sentence")).alias("word"))


def follow_word_counts(lines: DataFrame, root: str) -> None:
    """Keep the count of every word, and its count before the last batch that had it."""

    def count(batch: DataFrame, batch_id: int) -> None:
        new = _words(batch).groupBy("word").agg(F.count("*").alias("count"))
        _word_state(batch.sparkSession, root).add(batch_id, new, "count")

    follow(lines.dropDuplicates(["line_id"]), count, root)


def count_updates(spark: SparkSession, root: str) -> DataFrame:
    """``batch, word, count, previous``: the words that each batch had, with their new and old counts."""
    return read_batches(spark, f"{root}/counts/changes", COUNT_SCHEMA)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """``word, count`` as of the last batch."""
    return _word_state(spark, root).before().select("word", "count")


def running_counts(updates: DataFrame) -> DataFrame:
    """A row for every occurrence of a word with the number of its occurrences so far."""
    first = F.coalesce("previous", F.lit(0)) + 1
    runs = updates.select("word", "count", F.explode(F.sequence(first, F.col("count"), F.lit(RUN_LENGTH))).alias("first"))
    last = F.least(F.col("count"), F.col("first") + (RUN_LENGTH - 1))
    return runs.repartition("word", "first").select("word", F.explode(F.sequence("first", last)).alias("count"))


REQUEST_SCHEMA = "request_id long, pos int, word string, ts timestamp"
OCCURRENCE_SCHEMA = "word string, ts timestamp, n long"
ANSWER_SCHEMA = "request_id long, pos int, word string, count long, previous long"


def follow_lookups(events: DataFrame, root: str) -> None:
    """Answer word requests from counts that grow in the same stream.

    ``events`` holds lines (``line_id, ts, sentence``) and requests (``request_id, ts, args``),
    each with null in the columns of the other.  A request is answered in the batch that
    brings it, from all lines up to its time that have arrived.  When further lines from
    before that time arrive, its answer is corrected.
    """
    occurrences, requests = f"{root}/occurrences", f"{root}/requests"

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_words = _words(batch.where("line_id is not null")).groupBy("word", "ts").agg(F.count("*").alias("n"))
        write_rows(new_words, occurrences, batch_id)
        asked = batch.where("request_id is not null").select("request_id", "ts", F.posexplode(tokens("args")).alias("pos", "word"))
        write_rows(asked.select("request_id", "pos", "word", "ts"), requests, batch_id)

        def stored(path: str, schema: str, *, now: bool) -> DataFrame:
            return read_batches(spark, path, schema, *((batch_id - 1, batch_id + 1) if now else (-1, batch_id))).drop("batch")

        asked = stored(requests, REQUEST_SCHEMA, now=True)
        earlier = stored(occurrences, OCCURRENCE_SCHEMA, now=False).join(asked.select("word").distinct(), "word", "left_semi")
        arrived = stored(occurrences, OCCURRENCE_SCHEMA, now=True)
        every = stored(requests, REQUEST_SCHEMA, now=False).unionByName(asked)
        every = every.join(arrived.select("word").distinct(), "word", "left_semi")
        grown = counts_at(arrived, every, "word", "ts", "n").where("total > 0")
        found = counts_at(earlier, asked, "word", "ts", "n").unionByName(grown)
        increments = found.groupBy("request_id", "pos", "word").agg(F.sum("total").alias("count"))
        KeyedState(spark, f"{root}/answers", ANSWER_SCHEMA, ["request_id", "pos", "word"]).add(batch_id, increments, "count")

    follow(events.dropDuplicates(["line_id", "request_id"]), answer, root)


def answers(spark: SparkSession, root: str) -> DataFrame:
    """``request_id, pos, word, count`` of all requests as of the last batch; null where a word hasn't occurred."""
    state = KeyedState(spark, f"{root}/answers", ANSWER_SCHEMA, ["request_id", "pos", "word"])
    return state.before().select("request_id", "pos", "word", F.expr("nullif(count, 0)").alias("count"))


SLOT_SCHEMA = "word string, slot long, count long, previous long"
TICK_SCHEMA = "word string, tick long, count long"
CLOCK_SCHEMA = "first_slot long, clock long"


def follow_sliding_counts(lines: DataFrame, root: str, window_s: int = 9, slide_s: int = 3) -> None:
    """Keep the counts of every word over the trailing window at every tick.

    Time goes on with the newest line, also one without words: a tick is emitted as soon as a
    line from after its slot has arrived.  A line counts in the slot of its time however
    late it is; ticks that it changes are emitted again, and the newest row counts.
    """
    n = window_slots(window_s, slide_s)

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_batches(spark, f"{root}/clock", CLOCK_SCHEMA, -1, batch_id).agg(F.min("first_slot"), F.max("clock")).first()
        new = _words(batch).groupBy("word", slot_index("ts", slide_s).alias("slot")).agg(F.count("*").alias("count"))
        slots = KeyedState(spark, f"{root}/slots", SLOT_SCHEMA, ["word", "slot"])
        changed = slots.add(batch_id, new, "count")
        low, high = changed.agg(F.min("slot"), F.max("slot")).first()
        newest = batch.agg(F.max(slot_index("ts", slide_s))).first()[0]
        before = seen[1] if seen[1] is not None else low
        clock = max((c for c in (newest, seen[1]) if c is not None), default=None)
        write_rows(spark.createDataFrame([(low, clock)], CLOCK_SCHEMA), f"{root}/clock", batch_id)
        if clock is None or before is None:
            return
        # Ticks that a new line changes, and those that the clock has passed since the last batch.
        present = slots.before(batch_id + 1).where(F.col("slot") >= (min(low, before) if low is not None else before) - 2 * n)

        tick, passed = F.col("tick"), (F.col("slot") + n >= before) & (F.col("tick") >= before)
        inside = F.when(tick < F.col("slot") + n, F.col("count")).otherwise(0)

        def spread(rows: DataFrame, count: Column, emit: Column) -> DataFrame:
            ticks = rows.select("word", "slot", "count", F.explode(F.sequence("slot", F.col("slot") + n)).alias("tick"))
            return ticks.where(tick < clock).select("word", "tick", count.alias("count"), emit.alias("emit"))

        earlier = spread(changed, F.lit(0).cast("long"), F.lit(True)).where(tick < before)
        counted = spread(present, inside, passed).unionByName(earlier)
        ticks = counted.groupBy("word", "tick").agg(F.sum("count").alias("count"), F.max("emit").alias("emit"))
        ticks = ticks.where("emit").drop("emit")
        KeyedState(spark, f"{root}/ticks", TICK_SCHEMA, ["word", "tick"]).store(batch_id, ticks)

    follow(lines.dropDuplicates(["line_id"]), count, root)


def sliding_counts(
    spark: SparkSession, root: str, window_s: int = 9, slide_s: int = 3, ended: bool = False
) -> DataFrame:
    """``word, tick_end, count, window_length_s`` of all ticks that are over.

    If the lines have ``ended``, those are all ticks until the last word has left the window.
    """
    n = window_slots(window_s, slide_s)
    first, clock = read_batches(spark, f"{root}/clock", CLOCK_SCHEMA).agg(F.min("first_slot"), F.max("clock")).first()
    first = first or 0
    ticks = KeyedState(spark, f"{root}/ticks", TICK_SCHEMA, ["word", "tick"]).before()
    if ended and clock is not None:
        slots = KeyedState(spark, f"{root}/slots", SLOT_SCHEMA, ["word", "slot"]).before().where(F.col("slot") >= clock - n)
        inside = F.when(F.col("tick") < F.col("slot") + n, F.col("count")).otherwise(0)
        last = slots.select("*", F.explode(F.sequence("slot", F.col("slot") + n)).alias("tick")).where(F.col("tick") >= clock)
        ticks = ticks.unionByName(last.groupBy("word", "tick").agg(F.sum(inside).alias("count")))
    filled = F.least(F.lit(n), F.col("tick") - first + 1)
    return ticks.select(
        "word", slot_time(F.col("tick") + 1, slide_s).alias("tick_end"), "count", (filled * slide_s).cast("long").alias("window_length_s")
    )
