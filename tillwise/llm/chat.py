"""Format logged conversations for training, without their earlier snapshots.

Chat logs often store a conversation again after every turn.  Each turn gets a
rolling hash of everything up to it; a conversation whose last hash is also the
hash of an earlier turn of another one is a snapshot of that longer
conversation, and an anti-join drops it.  Of equal conversations the one with
the smallest id stays.  Only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
MARKS = r"<\|(im_start|im_end)\|>"


def _plain(said: Column) -> Column:
    """``said`` with the marks of turns broken up, so that no text can pass for a turn."""
    return F.regexp_replace(said, MARKS, "< |$1| >")


def _render(role: Column, text: Column) -> Column:
    start, middle, end = TURN.replace("{text}", "{role}").split("{role}")
    return F.concat(F.lit(start), role, F.lit(middle), text, F.lit(end))


def turn_hashes(turns: DataFrame) -> DataFrame:
    """Per turn of ``turns`` (conv_id, turn, role, text): place and two prefix hashes.

    The hash of a prefix joins the hashes of its turns, each taken with its
    place, so it costs one pass in turn order.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = ("role", "text")
    hashed = turns.select("conv_id", "turn", F.xxhash64(*said).alias("digest"), F.xxhash64(F.lit(1), *said).alias("second"))
    placed = hashed.withColumn("place", F.row_number().over(order))
    return placed.select(
        "conv_id",
        "place",
        F.bit_xor(F.xxhash64("place", "digest")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("second", "place")).over(so_far).alias("prefix2"),
    )


def maximal(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one continues or repeats."""
    prefixes = turn_hashes(turns)
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "prefix", "prefix2")).alias("last")).select(
        "conv_id", "last.*"
    )
    same = ["place", "prefix", "prefix2"]
    distinct = whole.groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
    # A prefix that ends before its conversation does has a longer conversation.
    ends = whole.select("conv_id", F.col("place").alias("turns"))
    inner = prefixes.join(ends, "conv_id").where("place < turns").select(*same).distinct()
    return distinct.join(inner, same, "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns and the rendered text.

    Rows with a null conversation id are left out; turns with equal numbers keep
    a fixed order; a null role is "user" and a null text empty, also when
    conversations are compared.  Marks of turns inside a text or role are broken
    up, and a role is one line.  Repeated turns stay.
    """
    speaker = F.regexp_replace(_plain(F.coalesce(F.col(role).cast("string"), F.lit("user"))), r"\s+", " ")
    named = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), speaker.alias("role"),
        _plain(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text"),
    ).where("conv_id IS NOT NULL")
    said = _render(F.col("role"), F.col("text"))
    lines = F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("last"), "turn", said.alias("line"))))
    rendered = (
        named.join(maximal(named), "conv_id")
        .groupBy("conv_id", "n_turns")
        .agg(lines.alias("lines"))
    )
    return rendered.select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text"))


def conversation_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return format_chats(spark.read.parquet(f"{source_dir}/conversations.parquet"))
