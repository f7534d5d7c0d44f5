"""Render logged conversations once: snapshots that a longer log contains are dropped.

Chat services log a conversation again after every turn, so most logs are
prefixes of later ones.  Fingerprints of every turn prefix show which logs
another log starts with; anti-joins keep the maximal ones, and only those are
rendered.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propgraph.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Markers inside a text are spelled apart, so that a text can't end its turn or open another."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """The ids of maximal conversations from ``(conv_id, turn, role, text)``.

    A conversation is dropped if another one starts with all its turns, or
    has the same turns and a smaller id.  Turns compare by role and text, in the
    order of ``turn``; their numbers don't matter.  Exact repeats of a row count once; nulls
    equal nulls; rows without ``conv_id`` are left out.  Returns ``(conv_id,
    turns, snapshots)`` with the number of other logs of exactly these turns.
    """
    said = F.struct("role", "text")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("n", F.row_number().over(order)).select(
        "conv_id",
        "n",
        F.xxhash64(F.lit("a"), "n", F.col("role").isNull(), F.col("text").isNull(), said).alias("a"),
        F.xxhash64(F.lit("b"), "n", F.col("text").isNull(), said, F.col("role").isNull()).alias("b"),
    )
    # A turn's hash holds its place, so the exclusive or over a prefix identifies the prefix.
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = stored(
        placed.select(
            "conv_id",
            "n",
            F.bit_xor("a").over(so_far).alias("a"),
            F.bit_xor("b").over(so_far).alias("b"),
            (F.lead("n").over(Window.partitionBy("conv_id").orderBy("n")).isNull()).alias("whole"),
        ),
        "chat-prefixes",
    )
    whole = (
        prefixes.where("whole")
        .groupBy("n", "a", "b")
        .agg(F.min("conv_id").alias("conv_id"), (F.count(F.lit(1)) - 1).alias("snapshots"))
    )
    inner = prefixes.where("not whole").select("n", "a", "b").distinct()
    return whole.join(inner, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("turns"), "snapshots")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row ``(conv_id, turns, snapshots, text)`` for each maximal conversation.

    Every turn becomes a block with its role between markers.  A null role is
    written as ``user`` and a null text as an empty one.
    """
    kept = stored(collapse_snapshots(turns), "chat-maximal")
    block = F.concat(F.lit(START), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"), _plain(F.col("text")), F.lit(END + "\n"))
    rows = turns.select("conv_id", "turn", "role", "text").join(kept.select("conv_id"), "conv_id", "left_semi").distinct()
    rendered = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", block.alias("block")))).alias("said")
    )
    return rendered.join(kept, "conv_id").select(
        "conv_id", "turns", "snapshots", F.array_join("said.block", "").alias("text")
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training text of every logged conversation that no longer log contains."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
