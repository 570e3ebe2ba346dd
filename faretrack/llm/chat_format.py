"""Format conversations as training text with marked turns and a loss mask.

A message opens with a marker, its role and a second marker, and ends with a third.
Adjacent turns of one role share a message, with a marker between their texts. Texts and
roles are escaped, so a marker written by a user stays text, and everything can be read
back. All of it is Spark expressions over the sorted turns of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE, TEXT, NEXT_TEXT, END = "<|im_start|>", "<|im_text|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text without ``<|``: backslashes are doubled, then one goes into each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id: segments and formatted.

    ``segments`` cut the output into markers and texts, in order; ``in_loss`` is true for
    the texts of ``learned_role``, the only ones a model learns to write. ``formatted`` is
    their concatenation. Turns go by ``turn``, ties by role, then text; nulls come first. A
    null text or role counts as empty, repeated rows are turns of their own, and turns
    without a conv_id form one conversation. A conversation becomes one string, so it has
    to fit into a task, as the output does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # The role of the turn before each turn; the first has none.
    talks = talks.withColumn("roles_before", F.concat(
        F.array(F.lit(None).cast("string")), F.transform("turns", lambda t: t["role"])))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get("roles_before", i)
        opening = F.concat(F.when(before.isNotNull(), END).otherwise(""), F.lit(MESSAGE), escaped(t["role"]), F.lit(TEXT))
        marker = F.when(before == t["role"], NEXT_TEXT).otherwise(opening)
        return F.array(segment(marker, F.lit(False)), segment(escaped(t["text"]), t["role"] == learned_role))

    segments = F.concat(F.flatten(F.transform("turns", pieces)), F.array(segment(F.lit(END), F.lit(False))))
    return talks.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, TEXT, 1)
        texts = F.split(F.substring(message, F.length(role) + len(TEXT) + 1, F.length(message)), _literal(NEXT_TEXT))
        name = unescaped(F.substring(role, F.lit(len(MESSAGE) + 1), F.length(role)))
        return F.transform(texts, lambda text: F.struct(name.alias("role"), unescaped(text).alias("text")))

    messages = F.split(formatted, _literal(END))
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns_of))


def _literal(marker: str) -> str:
    return marker.replace("|", "\\|")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text, both read back from the output."""
    talks = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    learned = F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescaped(s["text"]))
    talks = talks.withColumn("learned", F.array_join(learned, ""))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
