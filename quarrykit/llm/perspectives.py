"""Training examples from dialogues, one for each participant's point of view.

For every participant the dialogue is rendered with that speaker as the
assistant and everybody else as named users; the loss mask covers what the
speaker says.  System turns stay system turns and are nobody's perspective.

A dialogue is rendered in parts of consecutive turns, so that one of any length
never has to fit into one task.  The text is shuffled once, by dialogue and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Content that cannot open or close a turn by itself."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """Render each dialogue once for every participant.

    Expects conv_id, turn, role and text, where ``role`` names the speaker; ignores other columns.
    Returns conv_id, speaker, part, text, mask (spans of ``text`` in characters, end exclusive,
    that count for the loss) and turns.  Joining the parts of a speaker in order gives the whole
    dialogue.

    Rows equal in all four columns count once.  Turns with one number are ordered by speaker and
    text.  A null text is an empty turn; a null role speaks as "unknown"; null turn numbers come
    first, in a part without number; null conv_ids form one dialogue.  A dialogue with only system
    turns has no perspective and gives no row.
    """
    said = turns.select(
        "conv_id", F.floor(F.col("turn") / part_turns).alias("part"), "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"), F.col("text"))
    parts = said.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))))
        .alias("said"))

    speakers = said.where("role != 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    numbers = said.select(F.col("conv_id").alias("c"), "part").distinct()
    views = (numbers.join(speakers, F.col("c").eqNullSafe(F.col("conv_id")))
             .select(F.col("c").alias("of"), F.col("part").alias("at"), "speaker"))
    joined = parts.join(views, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("at")))

    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), F.when(turn["role"] == F.col("speaker"), "assistant")
                        .when(turn["role"] == "system", "system")
                        .otherwise(F.concat(F.lit("user name="), _plain(turn["role"]))), F.lit("\n"))

    pieces = F.transform("said", lambda t: F.struct(
        head(t).alias("head"), _plain(t["text"]).alias("body"), (t["role"] == F.col("speaker")).alias("own")))
    rendered = joined.select("conv_id", "speaker", "part", pieces.alias("pieces"))
    tail = len(END) + 1
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("mask")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["head"]) + F.length(p["body"]) + tail).alias("at"),
            F.when(p["own"], F.concat(seen["mask"], F.array(F.struct(
                (seen["at"] + F.length(p["head"])).alias("start"),
                (seen["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("end")))))
            .otherwise(seen["mask"]).alias("mask")),
        lambda seen: seen["mask"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")
    return rendered.select("conv_id", "speaker", "part", text.alias("text"), spans.alias("mask"),
                           F.size("pieces").alias("turns"))


def perspective_examples(spark, folder: str) -> DataFrame:
    """Every conversation, rendered from each participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
