"""Reading keyed logs: envelopes, copies, arrival order and resumption.

A dumped log may hold several identical copies of one record (same partition
and offset).  Records that only share key, value and time are separate sends
and all stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.columns import ARRIVAL_COLUMNS, key_text
from tillwise.session import ensure_checkpoint_dir, partitions_for, stored

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("appended_at", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
RECORD_ID = ["log_partition", "log_offset"]


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The raw envelope rows of one dumped log."""
    return spark.read.parquet(table_path(source_dir, table)).select(*ENVELOPE_COLUMNS)


# Largest number of copied records whose ids every task may hold (about 60 bytes each).
COPIED_IDS = 3_000_000


def distinct_records(log: DataFrame, by: Sequence[str] = (), max_ids: int = COPIED_IDS) -> DataFrame:
    """One row per (partition, offset): copies of a record collapse to one.

    A partition and offset name exactly one record of a log, so copies are
    byte-identical rows and a distinct over all columns collapses exactly
    them.  Few records have copies: only the ids of all records are shuffled to
    find those, and only their rows go through the distinct.  With more than
    ``max_ids`` of them, all rows do.  ``by`` names columns that tell several
    logs apart.
    """
    ids = [*by, *RECORD_ID]
    counts = log.groupBy(*ids).agg(F.count(F.lit(1)).alias("_copies"))
    return without_copies(log, stored(counts.where("_copies > 1").select(*ids), "copied-records"), by, max_ids)


def without_copies(log: DataFrame, copied: DataFrame, by: Sequence[str] = (), max_ids: int = COPIED_IDS) -> DataFrame:
    """``log`` with one row per record; ``copied`` has the ids, once each, of the records that come more than once."""
    ids = [*by, *RECORD_ID]
    copied = copied.select(*[F.col(c).alias(f"_{c}") for c in ids])
    n = copied.count()
    if n == 0:
        return log
    if n > max_ids:
        return log.distinct()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ids])
    copied = F.broadcast(copied)
    return log.join(copied, same, "left_anti").unionByName(log.join(copied, same, "left_semi").distinct())


def with_arrival_rank(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``arrival_rank``: the 1-based position in arrival order, without gaps.

    Global numbering without a single-partition window: range-partition on the
    (unique) arrival key, count each range, turn the counts into starting
    offsets over that small table, and number rows inside each range.  The
    range partitioner samples the key, so a burst of records at one instant
    still splits across tasks.
    """
    ensure_checkpoint_dir(records.sparkSession)
    n = partitions or partitions_for(records)
    ranged = (
        records.repartitionByRange(n, *ARRIVAL_COLUMNS)
        .sortWithinPartitions(*ARRIVAL_COLUMNS)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_row_id", 33))
    )
    # Range bounds come from a sample of the input, whose order after a shuffle
    # is not fixed; store the numbered rows once so that the counts and the
    # numbers below come from the same numbering.
    ranged = stored(ranged, "arrival-ranges")
    # monotonically_increasing_id puts the range number in the upper 31 bits and
    # the position inside the range in the lower 33 bits.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    # One row per range: its size is bounded by the partition count chosen above.
    return (
        ranged.join(F.broadcast(starts), "_range")
        .withColumn(
            "arrival_rank",
            F.col("_start") + F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1),
        )
        .drop("_range", "_row_id", "_start")
    )


def decoded_envelope(records: DataFrame) -> DataFrame:
    """Envelope with the key read as UTF-8 text."""
    return records.select(key_text().alias("record_key"), *ENVELOPE_COLUMNS[1:])


def from_committed_offsets(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records at or past each partition's committed next offset.

    ``committed`` has one row per partition (``log_partition``,
    ``next_offset``); partitions without a row are read from their earliest
    record.  It has one row per log partition, which is small at any data size.
    """
    c = committed.select(
        F.col("log_partition").alias("_p"), F.col("next_offset").alias("_next")
    )
    joined = records.join(F.broadcast(c), records["log_partition"] == c["_p"], "left")
    return joined.where(F.col("_next").isNull() | (F.col("log_offset") >= F.col("_next"))).drop(
        "_p", "_next"
    )


OFFSETS_SCHEMA = "log_partition int, next_offset bigint"
OFFSETS_DIR = "next-offsets"  # in a job's checkpoint folder, one part per batch


def write_committed_offsets(committed: DataFrame, checkpoint_dir: str) -> str:
    """Store a job's committed next offsets in its checkpoint folder."""
    path = f"{checkpoint_dir.rstrip('/')}/{OFFSETS_DIR}/batch=0"
    committed.select("log_partition", "next_offset").coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_committed_offsets(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The next offset of each partition, as any streaming job leaves it."""
    path = f"{checkpoint_dir.rstrip('/')}/{OFFSETS_DIR}"
    parts = spark.read.schema(OFFSETS_SCHEMA).parquet(path)
    return parts.groupBy("log_partition").agg(F.max("next_offset").alias("next_offset"))
