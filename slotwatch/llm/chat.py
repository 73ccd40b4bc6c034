"""Training views of multi-party dialogues: every participant once as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwatch.llm.tables import read_table, with_listed_size

PART_TURNS = 256
CROWDED = 4  # rows per turn number from which a part is split
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _crowded_turns(said: DataFrame, limit: int) -> DataFrame:
    """The turns of parts with more than `limit` rows: (in_conv, in_turn, first, slices).

    A turn's rows go to `slices` slices from number `first` on, so that slices
    follow the order of turns and hold a small multiple of `limit` rows at most.
    """
    rows = said.select("conv_id", "part", "turn", F.xxhash64("role", "text", "copy").alias("row")).distinct()
    sizes = rows.groupBy("conv_id", "part", "turn").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id", "part")  # at most one row per turn number of the part
    before = F.sum("n").over(whole.orderBy("turn")) - F.col("n")
    placed = sizes.withColumn("before", before).withColumn("total", F.sum("n").over(whole)).where(F.col("total") > limit)
    return placed.select(
        F.col("conv_id").alias("in_conv"),
        F.col("turn").alias("in_turn"),
        F.floor(F.col("before") / limit).alias("first"),
        F.ceil(F.col("n") / limit).alias("slices"),
    )


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Turns (conv_id, turn, role, text) -> (conv_id, speaker, part, slice, text, learn, n_turns).

    For every participant of a conversation, the dialogue is rendered with that
    speaker as `assistant` and all others as `user` with their name. `learn`
    lists the stretches [start, end) of the text, in characters, that the
    speaker said, closing mark included: the loss mask.

    A conversation longer than `part_turns` turn numbers continues in further
    parts, so no row grows without bound. Turns are ordered by number, then role
    and text; those without a number come last, in part -1. A part with far more
    rows than turn numbers is split into slices; all others are slice 0. Rows
    repeated exactly count once if they have an id and a number; without these,
    equal rows may be different turns, and all stay. A missing role is `unknown`,
    a missing text empty. Marks inside a text are broken up by a blank.
    Conversations without an id form one.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1))
    unplaced = F.col("conv_id").isNull() | F.col("turn").isNull()
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>").alias("text"),
        part.alias("part"),
        F.when(unplaced, F.monotonically_increasing_id()).alias("copy"),
    )
    crowded = with_listed_size(_crowded_turns(said, CROWDED * part_turns))
    here = F.col("conv_id").eqNullSafe(F.col("in_conv")) & F.col("turn").eqNullSafe(F.col("in_turn"))
    spread = F.col("first") + F.pmod(F.xxhash64("role", "text", "copy"), F.col("slices"))
    dealt = said.distinct().join(crowded, here, "left").withColumn("slice", F.coalesce(spread, F.lit(0)))
    parts = dealt.groupBy("conv_id", "part", "slice").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = said.select("conv_id", F.col("role").alias("speaker")).distinct()
    same = parts["conv_id"].eqNullSafe(speakers["conv_id"])
    views = parts.join(speakers, same).select(parts["conv_id"], "speaker", "part", "slice", "turns")

    def render(x: Column) -> Column:
        own = x["role"] == F.col("speaker")
        head = F.when(own, f"{OPEN}assistant\n").otherwise(F.concat(F.lit(f"{OPEN}user name="), x["role"], F.lit("\n")))
        return F.struct(own.alias("own"), head.alias("head"), F.concat(x["text"], F.lit(CLOSE)).alias("body"))

    def measure(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        stretch = F.array(F.struct(start.alias("start"), end.alias("end")))
        learn = F.when(x["own"], F.concat(state["learn"], stretch)).otherwise(state["learn"])
        return F.struct(end.alias("at"), learn.alias("learn"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    return views.withColumn("shown", F.transform("turns", render)).select(
        "conv_id",
        "speaker",
        "part",
        "slice",
        F.array_join(F.transform("shown", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
        F.aggregate("shown", none, measure, lambda state: state["learn"]).alias("learn"),
        F.size("turns").alias("n_turns"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(read_table(spark, data_dir, "conversations"))
