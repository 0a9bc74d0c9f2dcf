"""Training examples from conversations, once from the view of every participant.

For each speaker of a dialogue the same turns are rendered with that speaker as the
assistant and all others as named users; a mask marks the text to be learned. System
turns are part of every view's prompt and take no part themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.llm.shingles import read_table

TURNS_PER_EXAMPLE = 512
CONTEXT_TURNS = 16               # turn numbers before a stretch that its examples repeat


def _message(turn: Column, view: Column) -> Column:
    """struct<head, body>: what introduces a turn, and its text with the closing mark."""
    head = (F.when(turn["speaker"] == "system", "<|system|>\n")
            .when(turn["speaker"] == view, "<|assistant|>\n")
            .otherwise(F.concat(F.lit("<|user:"), turn["speaker"], F.lit("|>\n"))))
    return F.struct(head.alias("head"), F.concat(turn["text"], F.lit("<|end|>\n")).alias("body"),
                    ((turn["speaker"] == view) & ~turn["repeated"]).alias("learn"))


def rotate_perspectives(turns: DataFrame, turns_per_example: int | None = TURNS_PER_EXAMPLE) -> DataFrame:
    """One row per conversation, stretch of turns and participant who speaks in it.

    ``turns``: conv_id, turn, role (the speaker's name) and text. A dialogue is cut
    into stretches of ``turns_per_example`` turn numbers, so one example stays bounded
    however long the dialogue is; None keeps every dialogue whole. Every later stretch
    begins with the system turns of the dialogue's first stretch and all turns of the
    CONTEXT_TURNS numbers before it (at most a whole stretch); these are context and not
    learned again. Returns conv_id, part, speaker, text, mask and
    n_learned. mask lists [start, end) code-point offsets of the speaker's own words
    with their closing mark. Repeated rows count once. Turns without a role belong to
    a speaker named ``unknown``, a missing text is empty, and turns without a number
    form a part of their own, without number.
    """
    part = F.floor(F.col("turn") / turns_per_example) if turns_per_example else F.col("turn") * 0
    known = turns.select(
        "conv_id", part.cast("bigint").alias("part"), F.struct(
            "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("repeated")).alias("message")).distinct()
    system = F.col("message.speaker") == "system"
    again = F.col("message").withField("repeated", F.lit(True)).alias("message")
    if turns_per_example:
        stretches = known.select("conv_id", "part").distinct()
        first = stretches.groupBy("conv_id").agg(F.min("part").alias("first"))
        later = stretches.join(first, "conv_id").filter(F.col("part") > F.col("first"))
        opening = known.filter(system).withColumnRenamed("part", "first").join(
            later, ["conv_id", "first"]).select("conv_id", "part", again)
        near = (F.col("part") + 1) * turns_per_example - F.col("message.turn") <= min(CONTEXT_TURNS, turns_per_example)
        before = known.filter(near).select("conv_id", (F.col("part") + 1).alias("part"), again)
        known = known.union(opening.union(before).distinct())
    parts = known.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("message")).alias("messages"))
    speakers = F.array_distinct(F.transform(
        F.filter("messages", lambda m: (m["speaker"] != "system") & ~m["repeated"]), lambda m: m["speaker"]))
    views = parts.select("*", F.explode(speakers).alias("speaker")).select(
        "conv_id", "part", "speaker",
        F.transform("messages", lambda m: _message(m, F.col("speaker"))).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>")
                     .alias("mask"))

    def extend(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(m["head"])
        end = begin + F.length(m["body"])
        return F.struct(end.alias("at"), F.when(m["learn"], F.array_append(
            done["mask"], F.struct(begin.alias("start"), end.alias("end"))))
            .otherwise(done["mask"]).alias("mask"))
    return views.select(
        "conv_id", "part", "speaker",
        F.array_join(F.transform("parts", lambda m: F.concat(m["head"], m["body"])), "")
        .alias("text"),
        F.aggregate("parts", start, extend, lambda done: done["mask"]).alias("mask"),
    ).withColumn("n_learned", F.aggregate(
        "mask", F.lit(0), lambda n, span: n + span["end"] - span["start"]))


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, rendered from the view of each participant."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
