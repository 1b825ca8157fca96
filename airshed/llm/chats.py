r"""Rebuild conversations from their event logs and format them for training.

A log holds messages, streamed deltas, edits and regenerations.  An edit or a regeneration at
a turn discards what that turn and all later ones held before.  What remains is joined in
order into the final messages.

A message is rendered as ``<|role|>text<|end|>`` and a line feed.  Inside roles and texts,
``\`` and ``|`` get a ``\`` before them, so a marker never occurs in a text and reading back
gives the exact original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.columns import let

END = "<|end|>\n"


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, turn, kind, role, text) into messages (conv_id, turn, role, text).

    ``kind`` is ``message``, ``delta``, ``edit`` or ``regenerate``; the last two start their turn
    anew and drop later turns.  Texts of a turn are joined by ``seq``.  A null text is empty, and
    a turn's role is the first one stated, or empty.  Events with equal ``seq`` are taken in order
    of their turn and text.
    """
    order = ["seq", "turn", "text"]
    later = Window.partitionBy("conv_id").orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    reset = F.min(F.when(F.col("kind").isin("edit", "regenerate"), F.col("turn"))).over(later)
    kept = events.withColumn("reset", reset).where("reset IS NULL OR turn < reset")
    parts = F.sort_array(F.collect_list(F.struct(*order, "role")))
    return kept.groupBy("conv_id", "turn").agg(parts.alias("parts")).select(
        "conv_id", "turn",
        F.coalesce(F.get(F.filter("parts.role", lambda role: role.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
        F.array_join("parts.text", "").alias("text"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\|])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(messages: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``segments`` cuts the formatted text into pieces (``text``, ``loss``); ``loss`` marks what the
    model is trained on, which is the text of the ``trained`` roles and nothing else.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    render = lambda m: F.array(
        part(F.concat(F.lit("<|"), escape(m["role"]), F.lit("|>")), F.lit(False)), part(escape(m["text"]), m["role"].isin(*trained)), part(F.lit(END), F.lit(False))
    )
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        messages.groupBy("conv_id").agg(turns.alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", render)).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation."""
    header = r"(?s)^<\|((?:[^|\\]|\\.)*+)\|>(.*)$"
    read = lambda turn: F.struct(unescape(F.regexp_extract(turn, header, 1)).alias("role"), unescape(F.regexp_extract(turn, header, 2)).alias("text"))
    return let(F.split(formatted, r"<\|end\|>\n"), lambda turns: F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), read))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def logged_messages(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as an event log; every row is a message of its own."""
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select("conv_id", at.alias("seq"), "role", "text").select("conv_id", "seq", F.col("seq").alias("turn"), F.lit("message").alias("kind"), "role", "text")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the output, what each one holds."""
    formatted = format_chats(final_messages(logged_messages(conversations)))
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
