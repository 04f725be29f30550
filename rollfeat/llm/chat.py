"""Chat formatting: one training string per conversation, with a loss mask over the assistant's texts.

A block of turns by one role starts with ``<|role|>``; further turns of the same role follow behind
``<|>``. Texts and roles cannot imitate these marks: a backslash is written as ``\\b`` and a bar as
``\\p``, in roles also ``<`` as ``\\l`` and ``>`` as ``\\g``, so no ``<|`` occurs outside a mark, and
all can be undone.

The mask is a list of spans, as start and length in bytes of the string's UTF-8 form, one for each
assistant turn. A conversation is one string in the end, so its turns meet in one row by nature. Marks
and places are found while the turns are still rows, so the time grows with a conversation's length and
not with its square; all work is done with Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_ESCAPES = {"\\": "\\b", "|": "\\p", "<": "\\l", ">": "\\g"}


def escape(text: Column, characters: str = "\\|") -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(_ESCAPES[character]))
    return text


def unescape(text: Column) -> Column:
    for character, written in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns are ordered by their number, a null one first, then by role and text, so that repeated
    numbers give one result. A null role or text counts as empty; turns without a conversation id
    form one conversation. Other columns are ignored.
    """
    empty = F.lit("")
    rows = turns.select(F.col(f"`{conversation}`").alias("id"), F.col(f"`{turn}`").alias("turn"),
                        escape(F.coalesce(F.col(f"`{role}`"), empty), "\\|<>").alias("role"),
                        escape(F.coalesce(F.col(f"`{text}`"), empty)).alias("text"))
    ordered = Window.partitionBy("id").orderBy("turn", "role", "text")
    same = F.lag("role").over(ordered) == F.col("role")
    marked = rows.select("id", "turn", "role", "text", F.when(same, "<|>").otherwise(F.concat(F.lit("<|"), "role", F.lit("|>"))).alias("mark"))
    # The end of each turn in the string gives their order as well, since no mark is empty.
    end = F.sum(F.octet_length("mark") + F.octet_length("text")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    placed = marked.select("id", F.struct(end.cast("int").alias("end"), F.concat("mark", "text").alias("piece"),
                                          F.octet_length("text").alias("length"), (F.col("role") == ASSISTANT).alias("loss")).alias("part"))
    chats = placed.groupBy("id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p.loss), lambda p: F.struct((p.end - p.length).alias("start"), p.length.alias("length")))
    return chats.select(F.col("id").alias(conversation), F.array_join(F.transform("parts", lambda p: p.piece), "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def turns(block: Column) -> Column:
        bar = F.locate("|>", block)
        texts = F.split(F.substring(block, bar + 2, F.length(block)), r"<\|>")
        # The role is read once, as the one element of an array, and not anew for each text.
        return F.transform(F.array(unescape(F.left(block, bar - 1))), lambda role: F.transform(
            texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))))
    # Nothing stands before the first block's mark.
    blocks = F.slice(F.split(formatted, r"<\|(?!>)"), 2, F.length(formatted))
    return F.flatten(F.flatten(F.transform(blocks, turns)))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, with escapes undone."""
    # The string is encoded once, as the one element of an array, and not anew for each span.
    masked = F.transform(F.array(F.encode(formatted, "UTF-8")), lambda encoded: F.array_join(F.transform(
        loss_spans, lambda s: F.substring(encoded, s.start + 1, s.length).cast("string")), ""))
    return unescape(F.get(masked, F.lit(0)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted string: digests of all turns and of the text under the mask."""
    chats = format_conversations(turns)
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
