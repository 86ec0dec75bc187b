"""Training examples from conversations, one per assistant turn.

Every assistant turn becomes its own example: all turns before it as context, then the
reply, and only the reply is trained on.  Turns after the last reply form a last example
without a reply, so every turn of every conversation can be read back.

The template writes a turn as ``### role: text</turn>`` and a line break.  In texts, a
backslash goes before every ``#``, before the slash of ``</turn>`` and before every
backslash, so no text can open or close a turn; ``unescaped`` restores it.  Role names are
URL-encoded, which leaves ordinary names as they are.

Turns are ordered by number; repeated numbers by role and text.  Null roles and texts
count as empty, and rows with a null ``conv_id`` form one conversation.  No conversations
give no examples.  A conversation is gathered in one task, as its examples hold all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>"
REPLIES = "assistant"


def escaped(text: Column) -> Column:
    """Text that can't be mistaken for a mark of the template."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("#"), F.lit("\\#"))
    return F.replace(text, F.lit(TURN_END), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#/])", "$1")


def expand_replies(conversations: DataFrame, trained: str = REPLIES) -> DataFrame:
    """``conv_id, turns, text, loss_start, loss_stop``: one row per example.

    ``turns`` counts the turns in the example.  The loss mask covers the code points from
    ``loss_start`` up to ``loss_stop`` of ``text``; both are null without a reply.
    """
    head = F.concat(F.lit("### "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(": "))
    body = F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        body.alias("original"),
        head.alias("head"),
        escaped(body).alias("body"),
    )
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("all"))
    numbers = F.sequence(F.lit(1), F.size("all"))
    ends = F.filter(numbers, lambda n: (F.element_at("all", n)["role"] == trained) | (n == F.size("all")))
    example = whole.select("conv_id", "all", F.explode(ends).alias("turns"))
    last = F.element_at("all", F.col("turns"))
    context = F.array_join(
        F.transform(
            F.slice("all", 1, F.col("turns") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))
        ),
        "",
    )
    example = example.select(
        "conv_id",
        "turns",
        F.concat(context, last["head"]).alias("prompt"),
        last["body"].alias("reply"),
        (last["role"] == trained).alias("trained"),
    )
    start = F.char_length("prompt")
    return example.select(
        "conv_id",
        "turns",
        F.concat("prompt", "reply", F.lit(TURN_END + "\n")).alias("text"),
        F.when(F.col("trained"), start).alias("loss_start"),
        F.when(F.col("trained"), start + F.char_length("reply")).alias("loss_stop"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of ``role, text``."""
    turns = F.split(text, TURN_END + "\n")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(5)), ": ", 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, ": ") + 2)).alias("text"),
        ),
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its examples.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the turns as role and text on lines of their own, all text under the loss mask, and
    the length of all examples together.
    """
    reply = unescaped(F.expr("substr(text, loss_start + 1, loss_stop - loss_start)"))
    read = examples.select("conv_id", "turns", "text", F.coalesce(reply, F.lit("")).alias("reply"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "turns").alias("text"),
        F.array_sort(F.collect_list(F.struct("turns", "reply"))).alias("replies"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    whole = whole.select(
        "conv_id",
        read_turns(F.col("text")).alias("turns"),
        F.array_join("replies.reply", "").alias("loss"),
        "formatted_chars",
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
