"""Pass each log record on once, however late its partition or its copies come.

A job remembers, per batch and in its own checkpoint folder, which records it
took and the next offset of every log partition.  Records at or past that
offset are new; the few below it are compared with the records taken before.
Nothing is dropped for being old, and a batch that runs again after a failure
only looks at the batches before it, so it takes the same records.

The records taken are kept as ranges of offsets, so what is stored and read
back grows with the gaps in the log, not with its records.  The pass over the
batch's offsets that finds the ranges also finds the copies; after it, only the
ranges tell whether a batch reaches back behind earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.logs import OFFSETS_DIR, OFFSETS_SCHEMA, without_copies
from tillwise.streaming.publish import earlier_batches, publish_batch, read_batch

SPAN = 65_536  # a range never crosses a multiple of this offset
RANGES_SCHEMA = "log_partition int, span bigint, first bigint, last bigint, copied array<bigint>"


def _span() -> Column:
    return F.floor(F.col("log_offset") / SPAN).alias("span")


def offset_ranges(records: DataFrame, log: Sequence[str] = ("log_partition",)) -> DataFrame:
    """Runs of consecutive offsets in ``records``: their span, first and last offset, and the offsets that come again."""
    order = Window.partitionBy(*log, "span").orderBy("log_offset")
    again = F.when(F.col("log_offset") == F.lag("log_offset").over(order), F.col("log_offset"))
    runs = records.select(*log, _span(), "log_offset").select(
        "*", (F.col("log_offset") - F.dense_rank().over(order)).alias("_run"), again.alias("_again")
    )
    return runs.groupBy(*log, "span", "_run").agg(
        F.min("log_offset").alias("first"), F.max("log_offset").alias("last"), F.collect_set("_again").alias("copied")
    ).drop("_run")


def outside(records: DataFrame, ranges: DataFrame, log: Sequence[str] = ("log_partition",)) -> DataFrame:
    """The ``records`` that lie in none of the ``ranges``."""
    spanned = records.withColumn("span", _span()).alias("record")
    held = ranges.alias("held")
    inside = F.col("record.log_offset").between(F.col("held.first"), F.col("held.last"))
    for column in (*log, "span"):
        inside = inside & (F.col(f"record.{column}") == F.col(f"held.{column}"))
    return spanned.join(held, inside, "left_anti").select(*records.columns)


def new_records(batch: DataFrame, checkpoint: str, batch_id: int, by: Sequence[str] = ()) -> DataFrame:
    """The records of ``batch`` that no earlier batch took, each once.

    ``by`` names text columns that tell several logs in one batch apart.
    """
    spark, log = batch.sparkSession, [*by, "log_partition"]
    names = "".join(f"{column} string, " for column in by)
    taken_path, offsets_path = f"{checkpoint}/ranges", f"{checkpoint}/{OFFSETS_DIR}"
    publish_batch(offset_ranges(batch, log), taken_path, batch_id)
    ranges = read_batch(spark, taken_path, names + RANGES_SCHEMA, batch_id)
    ends = ranges.groupBy(*log).agg((F.max("last") + 1).alias("next_offset"))
    publish_batch(ends.coalesce(1), offsets_path, batch_id)
    records = without_copies(batch, ranges.select(*log, F.explode("copied").alias("log_offset")), by)
    offsets = earlier_batches(spark, offsets_path, names + OFFSETS_SCHEMA, batch_id)
    reached = F.broadcast(offsets.groupBy(*log).agg(F.max("next_offset").alias("_next")))  # one row per partition
    if ranges.join(reached, log).where(F.col("first") < F.col("_next")).isEmpty():
        return records
    placed = records.join(reached, log, "left")
    behind = F.coalesce(F.col("log_offset") < F.col("_next"), F.lit(False))
    taken = earlier_batches(spark, taken_path, names + RANGES_SCHEMA, batch_id)
    return placed.where(~behind).unionByName(outside(placed.where(behind), taken, log)).select(*batch.columns)
