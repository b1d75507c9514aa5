"""Chat formatting: conversations become marked-up training text with a loss mask.

``<s>`` and ``</s>`` enclose a message, which starts with its role, and
``[INST]`` and ``[/INST]`` enclose each turn in it::

    <s>user[INST]Hello[/INST][INST]Are you there?[/INST]</s><s>assistant[INST]Yes.[/INST]</s>

Neighbouring turns of one role share a message. A mark that stands inside a
role or a text gets a backslash, and one that has backslashes already gets one
more, so every text can be read back exactly.

Turns are collected in blocks of ``block`` turn numbers, sorted and merged by
array functions, and each block becomes a row of its own. A very long
conversation is thus never held by one task. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A mark, with any backslashes that stand before its name: <s> </s> [INST] [/INST]
MARK = r"([<\[]/?)(\\*)(s>|INST\])"
ESCAPED_MARK = r"([<\[]/?)\\(\\*)(s>|INST\])"
UNNUMBERED = -(1 << 62)


def escape(text: Column) -> Column:
    """Mask the template's marks inside a text."""
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text as it was before :func:`escape`."""
    return F.regexp_replace(text, ESCAPED_MARK, "$1$2$3")


def format_chats(turns: DataFrame, trained: str = "assistant", block: int = 256) -> DataFrame:
    """Format conversations: ``conv_id``, ``part``, ``single`` and ``segments``.

    The segments of a conversation, joined in order of ``part``, are its
    formatted text; ``single`` tells that there is only one part. Segments with
    ``loss`` set hold the texts of the role ``trained``, on which a model is to
    be trained; marks never carry loss.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``;
    other columns are ignored. Turns are ordered by number, then role, then text.
    Those without a number come first, null roles and texts read as empty, and
    repeated rows are turns of their own. Rows without a ``conv_id`` form one
    conversation.
    """
    # Wrapped in a struct, null ids are equal to each other, so that joins reuse the grouping's partitions.
    numbered = turns.select(
        F.struct("conv_id").alias("chat"), F.coalesce(F.floor(F.col("turn") / block), F.lit(UNNUMBERED)).alias("part"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    collected = numbered.groupBy("chat", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    blocks = collected.select("chat", "part", _messages("turns").alias("messages"))
    joined = blocks.join(_neighbour_roles(numbered), ["chat", "part"], "left")
    return joined.select("chat.conv_id", "part", F.col("several").isNull().alias("single"), _segments(trained).alias("segments"))


def _messages(turns: str) -> Column:
    """Merge neighbouring turns of one role: an array of ``role`` and ``texts``."""
    def merge(done: Column, turn: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        opened = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(opened))
        )

    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    return F.aggregate(turns, none, merge)


def _neighbour_roles(numbered: DataFrame) -> DataFrame:
    """For each block of a conversation that has several: the last role before it and the first one after it."""
    place = F.struct("turn", "role")
    ends = numbered.groupBy("chat", "part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    order = Window.partitionBy("chat").orderBy("part")
    return ends.select(
        "chat", "part", F.lag("last.role").over(order).alias("role_before"), F.lead("first.role").over(order).alias("role_after")
    ).where("role_before IS NOT NULL OR role_after IS NOT NULL").withColumn("several", F.lit(True))


def _segments(trained: str) -> Column:
    """The marked-up text of a block. A message that a neighbouring block shares is opened and closed once."""
    def segment(text: Column, loss: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))

    def message(item: Column, place: Column) -> Column:
        opens = (place > 0) | F.col("role_before").isNull() | (F.col("role_before") != item["role"])
        closes = (place < F.size("messages") - 1) | F.col("role_after").isNull() | (F.col("role_after") != item["role"])
        turns = F.flatten(F.transform(
            item["texts"],
            lambda text: F.array(segment(F.lit("[INST]")), segment(escape(text), item["role"] == trained), segment(F.lit("[/INST]"))),
        ))
        return F.concat(
            F.array(segment(F.when(opens, F.concat(F.lit("<s>"), escape(item["role"]))).otherwise(""))),
            turns,
            F.array(segment(F.when(closes, "</s>").otherwise(""))),
        )

    return F.flatten(F.transform("messages", message))


def whole_chats(parts: DataFrame) -> DataFrame:
    """Join the parts of each conversation: ``conv_id`` and ``segments``, one row each.

    Conversations of a single part, which is nearly all, are passed on without a shuffle.
    """
    joined = (
        parts.where("NOT single").groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "segments"))).alias("parts"))
        .select("conv_id", F.flatten("parts.segments").alias("segments"))
    )
    return parts.where("single").select("conv_id", "segments").unionByName(joined)


def formatted_text(segments: Column) -> Column:
    """The formatted text of a conversation or part."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """The turns in a conversation's formatted text: an array of ``role`` and ``text``."""
    def message(item: Column) -> Column:
        return F.transform(
            F.array(F.split(item, r"\[INST\]")),
            lambda cut: F.transform(
                F.slice(cut, 2, F.size(cut) - 1),
                lambda turn: F.struct(
                    unescape(F.substring(cut[0], 4, 1 << 30)).alias("role"),
                    unescape(F.left(turn, F.length(turn) - 7)).alias("text"),
                ),
            ),
        )[0]

    return F.flatten(F.transform(F.filter(F.split(text, "</s>"), lambda item: item != ""), message))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
