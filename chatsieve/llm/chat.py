"""Renders logged conversations for training, each only in its longest version.

A conversation is often logged again after every turn, so the log holds all its
beginnings. Hashes of the first 1, 2, 3, ... turns of every conversation show which
conversations are the beginning of a longer one; only the others are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Turns that are hashed or rendered together. A longer conversation is worked on,
# and rendered, in several parts.
PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def _turns(log: DataFrame) -> DataFrame:
    """The turns with their part and two hashes each; a missing turn number counts as -1."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long"))
    rows = log.select("conv_id", turn.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashes = [F.xxhash64(F.lit(seed), "turn", "role", "text").alias(name) for seed, name in enumerate(("h1", "h2"))]
    return rows.select("*", F.floor(F.col("turn") / PART_TURNS).alias("part"), *hashes)


def longest_versions(log: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that neither begin a longer one nor repeat one with a smaller id."""
    turns = _turns(log).select("conv_id", "part", "turn", "h1", "h2").distinct()
    # Hashes of turns are combined by exclusive or; the turn's number in them keeps the order.
    parts = turns.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"), F.max("turn").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    before = parts.select(
        "conv_id", "part", F.max("last").over(whole).alias("last"),
        *(F.coalesce(F.bit_xor(f"p{i}").over(earlier), F.lit(0)).alias(f"b{i}") for i in (1, 2)),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = turns.select("conv_id", "part", "turn", *(F.bit_xor(f"h{i}").over(so_far).alias(f"r{i}") for i in (1, 2)))
    beginnings = running.join(before, ["conv_id", "part"]).select(
        "conv_id", (F.col("turn") == F.col("last")).alias("complete"), *(F.col(f"r{i}").bitwiseXOR(F.col(f"b{i}")).alias(f"k{i}") for i in (1, 2))
    )
    complete = beginnings.where("complete").groupBy("k1", "k2").agg(F.min("conv_id").alias("conv_id"))
    return complete.join(beginnings.where("NOT complete").select("k1", "k2").distinct(), ["k1", "k2"], "left_anti").select("conv_id")


def render_conversations(log: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, text``: the rendered turns of every longest version, in order.

    Columns of ``log``: ``conv_id, turn, role, text``; others are not read. Texts of
    a conversation's parts join to the whole; up to ``PART_TURNS`` turns make one
    part. Repeated rows count once. A missing role reads ``unknown``, a missing text
    is empty, rows without ``conv_id`` belong to no conversation and are left out.
    Markers inside a text are broken up, so that no text can open or close a turn.
    """
    log = log.where(F.col("conv_id").isNotNull())
    kept = _turns(log).join(longest_versions(log), "conv_id", "left_semi")
    plain = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>")
    turn = F.struct("turn", F.concat(F.lit(START), "role", F.lit("\n"), plain, F.lit(END + "\n")).alias("text"))
    return kept.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(turn)).alias("turns")).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text")
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training text of all logged conversations."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
