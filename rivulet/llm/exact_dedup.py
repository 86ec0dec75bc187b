"""Exact de-duplication of texts, with frequent texts settled before the shuffle.

Two texts are equal when they are identical after deleting spaces, tabs and line
breaks.  A few texts (licence pages, error pages) can make up much of a crawl, and
a plain shuffle on the text's digest would send all their copies to one task.  So
a Misra-Gries pass (``freqItems``) first names every digest that may hold more than
a given share of the rows.  Their winners are counted exactly and broadcast: at
most ``1 / share`` rows, whatever the input's size.  Copies of these texts are
settled where they are read; all other digests go through one ordinary shuffle.

Null texts count as empty.  A null ``doc_id`` sorts after all others.  Of rows
that agree in text and ``doc_id``, exactly one stays.  Empty tables give empty
results, and other columns of the input are never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import work_dir
from rivulet.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Texts with more than this share of all rows are settled by broadcast.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as lowercase hex digits."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _digests(docs: DataFrame) -> DataFrame:
    """Digest, rank and row number of every text, written once: texts are read and hashed a single time.

    The smallest ``rank`` of a group is the row that stays: the longest original
    text, then the smallest id, then the first row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        text_digest(F.col("text")).alias("digest"),
        F.struct(
            (-F.char_length(text)).alias("shorter"),
            F.col("doc_id").isNull().alias("unnamed"),
            F.col("doc_id").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("rank"),
    )
    path = work_dir(docs.sparkSession, "text-digests")
    rows.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _frequent(digests: DataFrame, share: float) -> DataFrame:
    """Size and best rank of every digest that has more than ``share`` of the rows."""
    candidates = digests.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min("rank").alias("best"))
    )


def mark_copies(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """For every document the one that stays in its place.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    """
    digests = _digests(docs)
    settled = digests.join(F.broadcast(_frequent(digests, share)), "digest", "left")
    group = Window.partitionBy("digest")
    rest = (
        settled.where(F.col("best").isNull())
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("best", F.min("rank").over(group))
    )
    return (
        settled.where(F.col("best").isNotNull())
        .unionByName(rest)
        .select(
            F.col("rank.doc_id").alias("doc_id"),
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("rank.row") == F.col("best.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """The documents that stay, with all their columns.

    Copies of frequent texts go before the shuffle; the remaining rows are
    shuffled once, each task sending at most one row per digest.
    """
    frequent = _frequent(_digests(docs), share)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("document"),
        text_digest(F.col("text")).alias("digest"),
        F.char_length(text).alias("length"),
        F.col("doc_id").alias("id"),
    )
    best = frequent.select(
        "digest", (-F.col("best.shorter")).alias("best_length"), F.col("best.doc_id").alias("best_id")
    )
    stays = F.col("best_length").isNull() | (
        (F.col("length") == F.col("best_length")) & F.col("id").eqNullSafe(F.col("best_id"))
    )
    first = Window.partitionBy("digest").orderBy(F.desc("length"), F.asc_nulls_last("id"))
    return (
        rows.join(F.broadcast(best), "digest", "left")
        .where(stays)
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
        .select("document.*")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups over the whole ``documents`` table."""
    return mark_copies(read_table(spark, data_dir, "documents"))
