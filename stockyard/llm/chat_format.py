"""Multi-party chats rendered from the perspective of every participant.

For each speaker of a conversation the whole dialogue is written out once with
that speaker as the assistant and all others as named users. The spans to train on
are those of the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
TURNS_PER_PART = 64


def _plain(words: Column) -> Column:
    """``words`` in which no control mark begins: a space parts its first two characters."""
    return F.replace(words, F.lit("<|"), F.lit("< |"))


def _segment(turn: Column, speaker: Column) -> list[Column]:
    """Header and body of one rendered turn."""
    name = F.translate(_plain(F.coalesce(turn["role"], F.lit("unknown"))), "\r\n", "  ")
    header = (
        F.when(turn["role"] == SYSTEM, F.lit(SYSTEM))
        .when(turn["role"] == speaker, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    body = F.concat(_plain(F.coalesce(turn["text"], F.lit(""))), F.lit(END))
    return [F.concat(F.lit(START), header, F.lit("\n")), body]


def perspectives(conversations: DataFrame, *, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part of ``turns_per_part`` turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``;
    other columns are ignored. Returns ``conv_id``, ``perspective``, ``part``,
    ``text`` and ``trained``, an array of (start, end) character offsets that cover
    the perspective's own words with their end marks. The parts of a long
    conversation, joined in order, give the whole dialogue.

    Every named speaker but 'system' is a participant; a conversation without one
    has no perspective. Turns without a role come from a user named 'unknown',
    NULL texts are empty, turns without a number come first. Exact repeats of a
    turn count once; different texts under one number stay, in text order. Control
    marks inside a text or a speaker's name are written with a space, so nobody can
    speak in another's name.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    turns = (
        conversations.select("conv_id", "turn", "role", "text", part)
        .distinct()
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )
    speakers = (
        conversations.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("perspective")).distinct()
    )
    same = F.col("t.conv_id").eqNullSafe(F.col("s.conv_id"))
    seen = turns.alias("t").join(speakers.alias("s"), same).select("t.*", "s.perspective")
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(*_segment(t, F.col("perspective"))).alias("text"),
            F.char_length(_segment(t, F.col("perspective"))[0]).alias("header"),
            F.coalesce(t["role"] == F.col("perspective"), F.lit(False)).alias("own"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.char_length(piece["text"])
        span = F.struct((done["at"] + piece["header"]).alias("start"), end.alias("end"))
        spans = F.when(piece["own"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return (
        seen.withColumn("pieces", pieces)
        .withColumn("trained", F.aggregate("pieces", start, step)["spans"])
        .withColumn("text", F.concat(F.array_join(F.col("pieces")["text"], "\n"), F.lit("\n")))
        .select("conv_id", "perspective", "part", "text", "trained")
    )
