"""Changelog compaction: the current value of every key of a keyed log.

A record's value replaces the key's previous one; a null value deletes the
key; records with a null key are skipped.  "Last" means last in arrival
order.  Keys are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ARRIVAL_COLUMNS
from tillwise.operators import upsert

KEY = ["record_key"]
VERSION = list(ARRIVAL_COLUMNS)


def last_per_key(changes: DataFrame, payload: list[str]) -> DataFrame:
    """The last record of each non-null key, tombstones included.

    ``max`` over a struct led by the arrival key is a partial aggregate, so
    each task sends at most one row per key it saw.
    """
    return upsert.newest_per_key(
        changes.where(F.col("record_key").isNotNull()),
        KEY,
        VERSION,
        ["is_null_value", "ts", *payload],
    )


def latest_table(changes: DataFrame, payload: list[str]) -> DataFrame:
    """Current lookup table: one row per live key with its payload and times."""
    return (
        last_per_key(changes, payload)
        .where(~F.col("is_null_value"))
        .select("record_key", *payload, "ts", "appended_at")
    )


def history(changes: DataFrame, payload: list[str]) -> DataFrame:
    """What the table held at every past moment: one row per value and the time it was current.

    A value holds from ``valid_from`` until just before ``valid_to``, when the
    key's next record arrived (null if none has).  Deletes end a value and
    start nothing; a value replaced in the instant it arrived was never
    current.  The intervals of a key don't overlap.
    """
    later = Window.partitionBy("record_key").orderBy(*ARRIVAL_COLUMNS)
    return (
        changes.where(F.col("record_key").isNotNull())
        .withColumn("valid_to", F.lead("appended_at").over(later))
        .where(~F.col("is_null_value") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("appended_at"))))
        .select("record_key", *payload, F.col("appended_at").alias("valid_from"), "valid_to")
    )


def write_snapshot(changes: DataFrame, payload: list[str], path: str) -> None:
    """Store the compacted state of ``changes`` as a snapshot table.

    Deleted keys stay as tombstones with their arrival position, so that a
    replayed older record can never bring a deleted key back.
    """
    upsert.create_table(
        changes.where(F.col("record_key").isNotNull()), KEY, VERSION, ["is_null_value", "ts", *payload], path
    )


def merge_into_snapshot(spark: SparkSession, changes: DataFrame, payload: list[str], path: str) -> int:
    """Upsert a newer slice of a changelog into a stored snapshot.

    A later value replaces the row, a later null value turns it into a
    tombstone and untouched keys stay.  Merging the same slice again is a
    no-op.  Returns the number of keys changed.
    """
    return upsert.upsert(
        spark,
        changes.where(F.col("record_key").isNotNull()),
        KEY,
        VERSION,
        ["is_null_value", "ts", *payload],
        path,
    )


def append_to_snapshot(changes: DataFrame, payload: list[str], path: str) -> None:
    """Like ``merge_into_snapshot``, at the cost of the slice alone: stored keys aren't read or counted."""
    upsert.append(changes.where(F.col("record_key").isNotNull()), KEY, VERSION, ["is_null_value", "ts", *payload], path)


def read_snapshot(spark: SparkSession, path: str, payload: list[str]) -> DataFrame:
    """Live rows of a stored snapshot."""
    return (
        upsert.read_table(spark, path, KEY, VERSION)
        .where(~F.col("is_null_value"))
        .select("record_key", *payload, "ts", "appended_at")
    )


def read_lookup(spark: SparkSession, path: str, payload: list[str]) -> DataFrame:
    """Live rows of a lookup table: a stored snapshot, or parquet files of live rows only."""
    if upsert.is_table(spark, path):
        return read_snapshot(spark, path, payload)
    return spark.read.parquet(path)
