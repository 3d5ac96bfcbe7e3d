"""Chat transcripts as single training texts with a loss mask, in Spark expressions only.

A block holds adjacent turns of one role:

    <|im_start|>ROLE
    TEXT<|im_sep|>TEXT<|im_end|>

Texts can't imitate the marks: a backslash is doubled and ``<|`` becomes ``<\\|``, which
``read_turns`` undoes. In a role, a line break is escaped as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(turn: Column, before: Column) -> Column:
    """The marks that lead to a turn, then its text. A null turn closes the last block."""
    header = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    marks = (
        F.when(turn.isNull(), F.lit(END)).when(before.isNull(), header)
        .when(before["role"] == turn["role"], F.lit(SEPARATOR)).otherwise(F.concat(F.lit(END), header))
    )
    return F.array(
        F.struct(marks.alias("text"), F.lit(False).alias("trained")),
        F.struct(F.coalesce(escape(turn["text"]), F.lit("")).alias("text"),
                 F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")),
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted) of every conversation in (conv_id, turn, role, text) rows.

    ``segments`` are the pieces of ``formatted`` in order, each with ``trained``: whether the
    loss counts there. It counts on the assistant's texts, not on marks. Turns are in order of
    turn, role, text; a null turn number comes first. Null roles and texts are empty ones, repeated
    rows are repeated turns, and an empty table gives no rows. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    nothing = F.array(F.lit(None).cast(dict(chats.dtypes)["turns"][len("array<"):-1]))
    segments = F.flatten(F.zip_with("turns", F.concat(nothing, F.col("turns")), _segments))
    return chats.select("conv_id", segments.alias("segments")).select(
        "conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat: an array of (role, text), as they were before formatting."""
    block = r"(?s)^<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n(.*)$"
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_extract(b, block, 2), r"<\|im_sep\|>", -1),
        lambda text: F.struct(unescape(F.regexp_extract(b, block, 1)).alias("role"), unescape(text).alias("text")))))


def trained_text(segments: Column) -> Column:
    """All text that the loss counts on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of ``format_chats`` gets back from each chat: turns and trained text, as digests."""
    turns = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                         read_turns(F.col("formatted")).alias("turns"),
                         trained_text(F.col("segments")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
