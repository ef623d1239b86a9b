r"""Format conversations whose messages have typed parts, with a mask of the text to learn from.

A message is a list of parts: text, image, audio or document. Text is written as
it is, except that control strings in it are escaped; any other part becomes a
placeholder, and its reference and the number of tokens it expands to are listed
in order beside the text.

    <|role|>user<|text|>What is this? <|image|><|end|>

Every control string has bars, which escaped text never has without a backslash before
them: a backslash is doubled and ``|`` becomes ``\|``. So no control string can be put
together from the ends of neighbouring parts either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")
LEARNED = "assistant"

#: A part as ``messages`` expects it: ``text`` for text parts, ``ref`` and ``tokens`` for the others.
PART = "struct<kind:string,text:string,ref:string,tokens:int>"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("|"), F.lit("\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(0).alias("tokens")))


def written(part: Column) -> Column:
    """A part as it stands in the formatted text; a part of unknown kind is written as its text."""
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    return F.when(part["kind"].isin(*ATTACHMENTS), placeholder).otherwise(escaped(part["text"]))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation, from rows ``conv_id, turn, role, parts``.

    Returns ``formatted``, ``mask`` (for each turn, ``start`` and ``length`` in
    characters of the text to learn from, counted within the turn; the length is 0
    if the role is not assistant), ``attachments`` (kind, ref and tokens in order
    of their placeholders) and ``attachment_tokens``.

    Turns are ordered by number, null first; repeated numbers by role and text.
    Null roles and texts are empty, and so is a message without parts. Rows
    without a ``conv_id`` form one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENTS)),
                           lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                              F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform(parts, written), "").alias("content"), attached.alias("attached"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opening = lambda t: F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT))
    whole = F.transform("turns", lambda t: F.concat(opening(t), t["content"], F.lit(END)))
    learned = lambda t: F.when(t["role"] == LEARNED, F.char_length(t["content"])).otherwise(0)
    mask = F.transform("turns", lambda t: F.struct(F.char_length(opening(t)).alias("start"),
                                                   learned(t).alias("length")))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return turns.select("conv_id", F.array_join(whole, "").alias("formatted"), mask.alias("mask"),
                        attachments.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text``, unescaped."""
    def read(turn: Column) -> Column:
        sides = F.split(turn, r"<\|text\|>", 2)
        return F.struct(unescaped(F.substr(sides[0], F.lit(len(ROLE) + 1))).alias("role"),
                        unescaped(sides[1]).alias("text"))

    return F.transform(written_turns(formatted), read)


def written_turns(formatted: Column) -> Column:
    """The turns as they are written, without the string that ends them."""
    return F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")


def read_learned(formatted: Column, mask: Column) -> Column:
    """All text under the mask, unescaped and joined in order."""
    under = F.zip_with(written_turns(formatted), mask, lambda t, m: unescaped(F.substr(t, m["start"] + 1, m["length"])))
    return F.array_join(under, "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a training job needs to verify a formatted conversation, read back from its text:
    the number of turns and a digest of them, and the amount and a digest of the learned text."""
    told = F.array_join(F.transform(read_turns(F.col("formatted")),
                                    lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = read_learned(F.col("formatted"), F.col("mask"))
    return formatted.select(
        "conv_id", F.size(written_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
