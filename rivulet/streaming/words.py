"""Streaming word count over text feeds, kept across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import tokens
from rivulet.sources.log import table_stream
from rivulet.streaming import counts
from rivulet.streaming.counts import count_stream

LINE_SCHEMA = "line_id long, source string, partition int, offset long, ts timestamp, sentence string"


def word_count_stream(
    spark: SparkSession, lines_path: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Count words of a table of text lines as a stream, until everything is read.

    Whole repeated lines (same line_id) count once; counts survive restarts and
    each micro-batch writes the words whose counts changed.
    """
    lines = table_stream(spark, lines_path, LINE_SCHEMA, max_files_per_trigger)
    words = lines.dropDuplicates(["line_id"]).select(F.explode(tokens("sentence")).alias("word"))
    count_stream(words, ["word"], sink, checkpoint)


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every word from the per-batch updates."""
    return counts.current_counts(spark, sink, "word string", ["word"])
