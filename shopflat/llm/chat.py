"""Rendering logged conversations for training, without their earlier snapshots.

A chat log often holds one conversation several times, saved after every few
turns: each snapshot is the beginning of the next one. Every turn gets a rolling
hash of all turns up to it. A conversation whose last hash occurs inside a
longer conversation is such a snapshot and goes; of equal conversations the one
with the smallest id stays. What is left is rendered, one text a conversation.

Hashes combine by exclusive or over turns salted with their place, so that long
conversations are hashed in spans of turns that different tasks can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.llm.staging import staged
from shopflat.sources.tables import read_table

SPAN = 1024                              # turn numbers hashed together
START, END = "<|im_start|>", "<|im_end|>"  # marks around a rendered turn


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its ``place`` in the conversation (from 1) and the
    two hashes ``h1`` and ``h2`` of the conversation up to it."""
    clean = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct() \
        .withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 60))))
    inside = Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text")
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = clean.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("conv_id", "span", F.coalesce(F.sum("n").over(before), F.lit(0))
                           .alias("offset"))
    placed = clean.withColumn("nth", F.row_number().over(inside)) \
        .join(offsets, ["conv_id", "span"]).withColumn("place", F.col("nth") + F.col("offset"))
    hashed = staged(placed.select(
        "conv_id", "span", "place", "role", "text",
        F.xxhash64("place", "role", "text").alias("h1"),
        F.xxhash64("text", "role", "place", F.lit("second")).alias("h2")), "turns")
    ends = hashed.groupBy("conv_id", "span").agg(F.bit_xor("h1").alias("h1"),
                                                 F.bit_xor("h2").alias("h2"))
    earlier = ends.select("conv_id", "span", *(
        F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}_before") for h in ("h1", "h2")))
    running = Window.partitionBy("conv_id", "span").orderBy("place") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return hashed.withColumns({h: F.bit_xor(h).over(running) for h in ("h1", "h2")}) \
        .join(earlier, ["conv_id", "span"]) \
        .select("conv_id", "place", "role", "text",
                *(F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in ("h1", "h2")))


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every conversation that is not the
    beginning of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Repeated rows count once, turns with equal numbers are ordered by
    role and text, a null number comes first. A null role reads ``unknown``, a
    null text is empty, and rows without ``conv_id`` are left out. The marks
    around turns cannot be forged: ``<|`` inside a text becomes ``< |``.
    """
    prefixes = staged(turn_prefixes(turns), "turn-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    marked = prefixes.select("conv_id", "place", "h1", "h2").join(lengths, "conv_id")
    whole = marked.where("place = n_turns").groupBy("place", "h1", "h2") \
        .agg(F.min("conv_id").alias("conv_id"))
    inner = marked.where("place < n_turns").select("place", "h1", "h2").distinct()
    kept = whole.join(inner, ["place", "h1", "h2"], "left_anti").select("conv_id")
    safe = [F.replace(c, F.lit("<|"), F.lit("< |")) for c in ("role", "text")]
    turn = F.concat(F.lit(START), safe[0], F.lit("\n"), safe[1], F.lit(END + "\n"))
    return prefixes.join(kept, "conv_id", "left_semi") \
        .select("conv_id", F.struct("place", turn.alias("turn")).alias("turn")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.size("turns").alias("n_turns"),
                F.array_join("turns.turn", "").alias("text"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged conversations, rendered, without snapshots and copies."""
    return render_conversations(read_table(spark, tables_dir, "conversations"))
