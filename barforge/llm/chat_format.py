"""Chat formatting with Spark expressions: one training text per conversation, with a loss mask.

A formatted conversation is a series of blocks, one per run of turns with the
same role::

    <|turn|>assistant<|says|>first text<|also|>second text<|end|>

Control strings start with ``<|``.  In roles and texts, ``<``, any
backslashes and ``|`` get one more backslash, which keeps control strings
out of them and can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, ALSO, END = "<|turn|>", "<|says|>", "<|also|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id, formatted, mask`` for each conversation of ``(conv_id, turn, role, text)``.

    ``mask`` cuts ``formatted`` into consecutive pieces ``(chars, loss)``;
    the loss covers the texts of role ``learn`` and nothing else.  Turns are
    ordered by ``turn``, then role and text; NULL sorts first, and NULL roles
    and texts count as empty.  Repeated rows stay, as turns of their own.
    Rows with a NULL ``conv_id`` form one conversation.
    """
    clean = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    talks = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def pieces(said: Column, i: Column) -> Column:
        role = said["role"]
        before = F.get(F.col("said"), i - 1)["role"]
        after = F.get(F.col("said"), i + 1)["role"]
        opening = F.when(before.eqNullSafe(role), F.lit(ALSO)).otherwise(F.concat(F.lit(TURN), escape(role), F.lit(SAYS)))
        closing = F.when(after.eqNullSafe(role), F.lit("")).otherwise(F.lit(END))
        return F.array(*[
            F.struct(text.alias("text"), loss.alias("loss"))
            for text, loss in ((opening, F.lit(False)), (escape(said["text"]), role == learn), (closing, F.lit(False)))
        ])

    return (
        talks.withColumn("pieces", F.flatten(F.transform("said", pieces)))
        .select(
            "conv_id",
            F.array_join("pieces.text", "").alias("formatted"),
            F.transform("pieces", lambda x: F.struct(F.char_length(x["text"]).alias("chars"), x["loss"].alias("loss"))).alias("mask"),
        )
    )


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``, in order."""
    blocks = F.slice(F.split(F.col(formatted), r"<\|turn\|>"), 2, 2_000_000_000)

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|says\|>")
        texts = F.split(F.get(parts, F.lit(1)), r"<\|also\|>")
        return F.transform(texts, lambda text: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: str, mask: str) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(state: Column, piece: Column) -> Column:
        text = unescape(F.substring(F.col(formatted), state["at"], piece["chars"]))
        return F.struct(
            (state["at"] + piece["chars"]).alias("at"),
            F.when(piece["loss"], F.array_append(state["texts"], text)).otherwise(state["texts"]).alias("texts"),
        )

    return F.aggregate(F.col(mask), start, step, lambda state: F.array_join(state["texts"], ""))
