"""Sliding counts and trending keys over a stream, emitting only complete ticks.

Slot counts come from a watermarked tumbling-window aggregate in append mode:
a slot is emitted once the watermark has passed its end, so the aggregation
state never holds more than the allowed lateness.  Each micro-batch stores its
finished slots, then computes the ticks that became complete (up to the latest
finished slot) from the slots of the last window only, and ranks them.  Ticks
are therefore emitted once, in order, and a replayed batch rewrites its own
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import ranking
from rivulet.operators.windows import slot_index, sliding_counts, window_slots
from rivulet.streaming.batches import run_id


def emitted(spark: SparkSession, out: str, what: str) -> DataFrame:
    """All ``ticks`` or ``top`` rows; what several deployments emitted alike is there once."""
    return spark.read.parquet(f"{out}/run=*/{what}").drop("batch").distinct()


def sliding_count_stream(
    spark: SparkSession,
    events: DataFrame,
    key: str,
    ts: str,
    out: str,
    checkpoint: str,
    lateness: str,
    window_s: int = 9,
    slide_s: int = 3,
    top_n: int | None = 5,
) -> None:
    """Run sliding counts (and, with ``top_n``, per-tick rankings) over ``events``.

    ``lateness`` is how far behind the newest event one may come and still count.

    ``out`` receives ``ticks`` (key, tick_end, count, window_length_s) and ``top``
    (tick_end, rank, key, count), see ``emitted``.  Each micro-batch reads only its own
    slots, those of the last window, and how far the ticks have got.
    """
    n = window_slots(window_s, slide_s)
    slot_counts = (
        events.withWatermark(ts, lateness)
        .groupBy(F.window(ts, f"{slide_s} seconds").alias("w"), key)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, slot_index(F.col("w.start"), slide_s).alias("slot"), "count")
    )
    slot_schema = f"`{key}` {dict(events.dtypes)[key]}, slot long, count long"

    def emit(batch: DataFrame, batch_id: int) -> None:
        own = f"{out}/run={run_id(batch)}"

        def written(rows: DataFrame, what: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{own}/{what}/batch={batch_id}")
            return spark.read.schema(rows.schema).parquet(f"{own}/{what}/batch={batch_id}")

        first, last, window = None, None, spark.createDataFrame([], slot_schema)
        if batch_id:
            first, last = spark.read.parquet(f"{own}/reached/batch={batch_id - 1}").first()
            window = spark.read.schema(slot_schema).parquet(f"{own}/window/batch={batch_id - 1}")
        slots = written(batch, "slots")
        low, high = slots.agg(F.min("slot"), F.max("slot")).first()
        if high is not None:
            first = low if first is None else first
            window = window.unionByName(slots)
            ticks = sliding_counts(window, key, window_s, slide_s, first_slot=first)
            tick = F.floor(F.unix_seconds("tick_end") / slide_s) - 1
            reached = first - 1 if last is None else last
            ticks = written(ticks.where((tick > F.lit(reached)) & (tick <= F.lit(high))), "ticks")
            if top_n:
                top = ranking.top_n_per_group(ticks.where(F.col("count") > 0), ["tick_end"], key, "count", top_n)
                written(top.select("tick_end", "rank", key, "count"), "top")
            last = high
            window = window.where(F.col("slot") > F.lit(last - n))
        written(window, "window")
        written(spark.createDataFrame([(first, last)], "first_slot long, last_tick long"), "reached")

    q = (
        slot_counts.writeStream.outputMode("append")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
