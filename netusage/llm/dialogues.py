"""Render a dialogue once from each participant's side, for chat training.

In each rendering one speaker is the assistant and all others are named users.
Only the assistant's words are to be learned; their places are given as a mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.sources.tables import read_table

#: Turns rendered in one row; longer dialogues continue in further rows.
PART_TURNS = 1000
#: Speaker whose turns are instructions to all, never a side of the dialogue.
SYSTEM = "system"
UNNAMED = "unknown"

_START, _END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _piece(turn: Column, side: Column) -> Column:
    own = turn["speaker"] == side
    name = F.regexp_replace(_plain(turn["speaker"]), r"\s+", "_")
    role = F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
    head, body = F.concat(F.lit(_START), role, F.lit("\n")), F.concat(_plain(turn["text"]), F.lit(_END))
    return F.struct(head.alias("head"), body.alias("body"), own.alias("own"))


def _mask(pieces: Column) -> Column:
    """Start and end, in characters, of each of the assistant's turns with its end marker."""

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(pieces, begin, add, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each dialogue, participant and part of ``part_turns`` turn numbers.

    ``turns`` has ``conv_id``, ``turn``, ``speaker`` and ``text``.  Returns ``conv_id``,
    ``perspective`` (the speaker who is the assistant), ``part``, ``n_turns``,
    ``rendered`` and ``mask``, the spans of ``rendered`` to learn from.  A part in which
    the participant is silent has an empty mask.

    Turns stand in order of number, then speaker and text; those without a number come
    in part -1.  Repeated rows count once.  A missing speaker is ``unknown``, a missing text
    is empty.  Turns without ``conv_id`` belong to no dialogue and are left out.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("speaker", F.lit(UNNAMED)).alias("speaker"), "text").distinct()
    sides = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part")
    parts = said.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    pieces = F.transform("turns", lambda t: _piece(t, F.col("perspective")))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return parts.join(sides, "conv_id").withColumn("pieces", pieces).select(
        "conv_id", "perspective", "part", F.size("turns").alias("n_turns"), text.alias("rendered"), _mask(F.col("pieces")).alias("mask")
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations").withColumnRenamed("role", "speaker"))
