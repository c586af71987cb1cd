"""Rendering logged conversations once each.

Chat logs often hold a conversation many times, once after every turn. A
conversation that is the beginning of a longer one adds nothing, so only
maximal ones are rendered. A rolling hash over the turns names every beginning;
a conversation whose whole hash is a beginning of another is left out, and of
equal conversations the smallest id stays.

Turns are ordered by number; different rows of one turn number are all kept, by
role and text. Repeated rows count once. A null turn number comes first, a null
role reads ``unknown``, a null text is empty, and rows without an id are one
conversation. Long conversations are rendered in parts of ``PART_TURNS`` turn
numbers, to be joined in order, so no task holds an unbounded one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.llm.storage import written

PART_TURNS = 500
MARKER = "<|im_"


def _clean(conversations: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(1 << 63))).alias("conv"), turn.alias("turn"),
        F.floor(turn / PART_TURNS).alias("part"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv, turn and a 128-bit hash (a, b) of all its turns so far, order included."""
    hashed = turns.select("conv", "part", "turn", F.xxhash64("turn", "role", "text").alias("a"),
                          F.xxhash64("text", F.lit("second"), "role", "turn").alias("b"))
    each = hashed.distinct().groupBy("conv", "part", "turn").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    each = written(each, "turn-hashes")
    so_far = Window.partitionBy("conv", "part").orderBy("turn")
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = each.groupBy("conv", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = parts.select("conv", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0")
                                            for c in "ab"))
    return (each.select("conv", "part", "turn", *(F.bit_xor(c).over(so_far).alias(c) for c in "ab"))
            .join(before, ["conv", "part"])
            .select("conv", "turn", *(F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv, n_turns and copies of each conversation that begins no longer one."""
    prefixes = written(prefix_hashes(turns), "turn-prefixes")
    whole = prefixes.groupBy("conv").agg(F.max(F.struct("turn", "a", "b")).alias("last"),
                                         F.count("*").alias("n_turns"))
    beginnings = (prefixes.join(whole.select("conv", "last.turn").withColumnRenamed("turn", "last_turn"),
                                "conv").where("turn < last_turn").select("a", "b").distinct())
    return (whole.groupBy("last.a", "last.b").agg(F.min(F.struct("conv", "n_turns")).alias("kept"),
                                                  F.count("*").alias("copies"))
            .join(beginnings, ["a", "b"], "left_anti")
            .select("kept.conv", "kept.n_turns", "copies"))


def rendered(role: Column, text: Column) -> Column:
    """One turn in ChatML; markers inside a text are broken up so that they can't end it."""
    safe = lambda c: F.replace(c, F.lit(MARKER), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), safe(role), F.lit("\n"), safe(text), F.lit("<|im_end|>\n"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, part, n_turns, copies and text of the maximal conversations."""
    turns = _clean(conversations)
    kept = written(maximal_conversations(turns), "maximal-conversations")
    parts = turns.join(kept, "conv").groupBy("conv", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"),
        F.first("n_turns").alias("n_turns"), F.first("copies").alias("copies"))
    text = F.array_join(F.transform("turns", lambda t: rendered(t["role"], t["text"])), "")
    return parts.select(F.when(F.col("conv") != -(1 << 63), F.col("conv")).alias("conv_id"), "part",
                        "n_turns", "copies", text.alias("text"))


def chat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations, each rendered once at its full length."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
