"""Chat logs as training texts.

Chat services often log a conversation again after every turn, so one conversation
appears as many snapshots, each the beginning of the next.  Only the longest says
everything.  Every turn gets a hash of the conversation up to it; a conversation
whose last hash also occurs in the middle of another one is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.llm.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
NO_ROLE = "unknown"
_KEY = ["n", "low", "high"]


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered within their conversation, with the hash of all turns so far:
    the XOR of one hash per turn, into which its number goes."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("n", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    mixed = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "n", "role", "text")).over(so_far)
    return numbered.select(
        "*", mixed(1).alias("low"), mixed(2).alias("high"), F.lead("n").over(Window.partitionBy("conv_id").orderBy("n")).isNull().alias("last")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, n, role, text) of conversations that are not the beginning
    of a longer one; n counts from 1.

    Of conversations with equal turns the one with the smallest conv_id stays.  A
    repeated row counts once, rows without a conv_id are left out, a missing role
    reads "unknown", and a missing text is empty.
    """
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(NO_ROLE)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    hashed = _hashed_turns(clean)
    middles = hashed.where("not last").select(*_KEY).distinct()
    wholes = hashed.where("last").groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"))
    kept = wholes.join(middles, _KEY, "left_anti").select("conv_id")
    return hashed.select("conv_id", "n", "role", "text").join(kept, "conv_id", "left_semi")


def _plain(text: str) -> Column:
    """Text without the markers that only the format itself may write."""
    return F.regexp_replace(text, r"<\|im_(start|end)\|>", "")


def chat_texts(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): one training text per maximal conversation, each turn
    as ``<|im_start|>role``, its text on the next line and ``<|im_end|>``."""
    rendered = F.concat(F.lit(TURN_START), _plain("role"), F.lit("\n"), _plain("text"), F.lit(TURN_END))
    parts = maximal_conversations(turns).select("conv_id", F.struct("n", rendered.alias("turn")).alias("part"))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return joined.select("conv_id", F.size("parts").alias("n_turns"), F.array_join("parts.turn", "\n").alias("text"))


def conversation_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training texts of all logged conversations."""
    return chat_texts(read_table(spark, source_dir, "conversations"))
