"""Rebuilding chat conversations from event logs and formatting them for training.

A log holds one row per event, in order of a sequence number within its conversation:

* ``message`` (or a null kind) opens a message with a role and its first text;
* ``delta`` appends its text to the open message;
* ``edit`` replaces the open message's text so far;
* ``regenerate`` discards it and starts over with its own text, which may be empty.

Everything is built from DataFrame functions: one shuffle by conversation, then windows and
aggregates over that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.batches import quoted

#: Marks of the chat format: a turn is START role MESSAGE text END.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What common chat formats take for control strings begins like this: ``<|``, ``<s>``, ``</s>``,
#: ``[INST]`` or ``[/INST]``. A backslash after the bracket makes it plain text; where some are
#: there already, one more is added.
CONTROL, ESCAPED = r"([<\[])(\\*)(\||/?s>|/?INST\])", r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left; ``unescape`` gives back the text."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def fold_events(
    events: DataFrame, conversation: str = "conv_id", sequence: str = "turn", kind: str | None = None,
    role: str = "role", text: str = "text",
) -> DataFrame:
    """The final messages of each conversation: ``conversation``, ``position`` (from 1), ``role``, ``text``.

    ``kind`` names the column of event kinds; without it each row is a message of its own. Null
    texts and roles count as empty. Events of equal sequence number are taken in order of kind,
    role and text; repeated rows count as often as they occur. Events before a conversation's
    first message form a message with the role of the first of them.
    """
    what = F.coalesce(F.col(quoted(kind)), F.lit("message")) if kind else F.lit("message")
    log = events.select(
        F.col(quoted(conversation)).alias("conversation"), F.col(quoted(sequence)).alias("sequence"), what.alias("kind"),
        F.coalesce(F.col(quoted(role)), F.lit("")).alias("role"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"),
    )
    # A message sorts before the deltas that share its sequence number.
    order = [F.col("sequence"), F.col("kind") != "message", F.col("kind"), F.col("role"), F.col("text")]
    so_far = Window.partitionBy("conversation").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = log.select(
        "*", F.row_number().over(Window.partitionBy("conversation").orderBy(*order)).alias("event"),
        F.greatest(F.count_if(F.col("kind") == "message").over(so_far), F.lit(1)).alias("position"),
    )
    if not kind:
        return placed.select("conversation", F.col("position").cast("long").alias("position"), "role", "text")
    piece = F.struct("event", "role", "text")
    restart = F.max(F.when(F.col("kind").isin("message", "edit", "regenerate"), F.col("event")))
    messages = placed.groupBy("conversation", "position").agg(F.sort_array(F.collect_list(piece)).alias("pieces"), restart.alias("restart"))
    kept = F.filter("pieces", lambda x: F.col("restart").isNull() | (x.event >= F.col("restart")))
    return messages.select(
        "conversation", F.col("position").cast("long").alias("position"), F.col("pieces")[0].role.alias("role"),
        F.array_join(F.transform(kept, lambda x: x.text), "").alias("text"),
    )


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation``, ``formatted`` text and its ``segments``.

    The segments are the formatted text cut into consecutive pieces, each with ``in_loss``: true
    for the texts of ``trained_role``, false for marks, roles and other texts. A tokenizer can
    encode them one by one to get the loss mask in tokens.
    """
    trained = F.col("role") == trained_role
    turn = F.struct(
        "position", F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("head"),
        escape(F.col("text")).alias("body"), trained.alias("in_loss"),
    )
    turns = messages.groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        F.struct(x["head"].alias("text"), F.lit(False).alias("in_loss")),
        F.struct(x["body"].alias("text"), x["in_loss"].alias("in_loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
    )))
    chats = turns.select("conversation", segments.alias("segments"))
    return chats.select("conversation", F.array_join(F.transform("segments", lambda x: x.text), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of structs of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(x, MESSAGE, -1)).alias("text"),
    ))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x.in_loss), lambda x: unescape(x.text)), "")
