"""Chat formatting with DataFrame expressions.

A conversation becomes one string of blocks, one block for each run of
adjacent turns of the same role::

    <|start|>user<|text|>first text<|next|>second text<|end|>

``segments`` holds the same string in pieces with a flag that says whether
the piece counts for the training loss (the texts of assistant turns do).

Strings that the template or common chat models read as control strings are
escaped inside roles and texts by one backslash after their first character,
after any that stand there already: ``</s>`` becomes ``<\\/s>`` and ``<\\/s>``
becomes ``<\\\\/s>``. So every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: What may follow the first character of a control string: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_REST = r"(\||/?s>|/?INST\]|</?SYS>)"
_ESCAPE = r"([<\[])(\\*)" + _REST
_UNESCAPE = r"([<\[])\\(\\*)" + _REST


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescaped` gives it back."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of text and loss flag) and ``formatted``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are sorted by turn, then role and text, so ties and repeated rows
    have a fixed order and all are kept. Null roles and texts count as empty,
    a null turn sorts first, and rows without conv_id form one conversation.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.get("said", i - 1)
        head = F.concat(F.lit(START), escaped(turn["role"]), F.lit(TEXT))
        lead = F.when(i == 0, head).when(before["role"] == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), head))
        return F.array(
            F.struct(lead.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == loss_role).alias("loss")),
        )

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("said", pieces)), end)
    return sorted_turns.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments")["text"], "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (array of role and text) that a formatted conversation holds."""
    blocks = F.split(formatted, r"<\|end\|>")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = unescaped(F.substring_index(F.substring_index(block, TEXT, 1), START, -1))
        return F.transform(
            F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>"),
            lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return lengths and digests of what was read.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` covers the unescaped text under the loss flag.
    """
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
        ).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
