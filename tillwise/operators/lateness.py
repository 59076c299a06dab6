"""Event-time lateness of a record-at-a-time stream, computed in batch.

A stream processor that reads records in arrival order keeps a clock, stream
time, equal to the largest record time seen so far.  A record is late, and
dropped from its window, once ``window_end + grace <= stream time`` counting
the record itself.  A window is final, and emitted, once that holds for the
largest record time of the whole input.

Replaying this over a whole log needs no global sort.  A record r in the
window ending at E is late exactly when some record that arrived before it
has a time of at least ``E + grace``.  Those "closing" records are grouped by
the first window end they close, ``floor((ts - grace) / size)``, keeping the
earliest arrival of each group: a table with one row per minute of event
time.  A suffix minimum over it gives, for every window end, the first arrival
that closes it; each record then compares its own arrival position with that
of its window.  The large input is only aggregated and joined to a table the
size of the time range; the running computation is over the small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ARRIVAL_COLUMNS, arrival_key, epoch_ms, window_index
from tillwise.operators.lookup import join_checked
from tillwise.session import stored


def _closes_from(ts: str, window_ms: int, grace_ms: int) -> Column:
    """Index of the first window end that a record at ``ts`` closes."""
    return F.floor((epoch_ms(ts) - F.lit(grace_ms)) / F.lit(window_ms)).cast("long")


def clock_points(
    rows: DataFrame, window_ms: int, grace_ms: int, clock_by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """All that the lateness rules need to know of ``rows``, gathered in one pass and stored.

    One row per clock, log partition, minute and window end closed (``_closes``),
    with the first arrival and the largest ``ts``.  Inside a log partition
    offsets rise with append time, so the smallest of both belong to one record
    and a hash aggregation finds it.
    """
    keyed = rows.select(
        *clock_by,
        *[c for c in ("log_partition",) if c not in clock_by],
        "appended_at",
        "log_offset",
        "ts",
        _closes_from("ts", window_ms, grace_ms).alias("_closes"),
        (window_index("ts", window_ms) + 1).alias("_end"),
    )
    points = keyed.groupBy(*dict.fromkeys([*clock_by, "log_partition", "_closes", "_end"])).agg(
        F.min("appended_at").alias("appended_at"), F.min("log_offset").alias("log_offset"), F.max("ts").alias("ts")
    )
    return stored(points, "clock-points")


def first_closing_arrival(points: DataFrame, clock_by: list[str]) -> DataFrame:
    """Per window end index (and clock), the earliest arrival of a record closing it."""
    closing = points.select(*clock_by, F.col("_closes").alias("_at"), arrival_key().alias("_first"))
    needed = points.select(*clock_by, F.col("_end").alias("_at")).distinct()
    ends = (
        closing.unionByName(needed.withColumn("_first", F.lit(None).cast(closing.schema["_first"].dataType)))
        .groupBy(*clock_by, "_at")
        .agg(F.min("_first").alias("_first"))
    )
    # Window ends closed at or before index k are those with a closing record at index >= k.
    later = Window.partitionBy(*clock_by).orderBy(F.desc("_at")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return ends.select(*clock_by, F.col("_at").alias("_end"), F.min("_first").over(later).alias("_closed_by"))


def mark_late(
    rows: DataFrame,
    window_ms: int,
    grace_ms: int,
    clock_by: list[str] | tuple[str, ...] = (),
    points: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``late`` to rows in arrival order.

    ``rows`` need ``ts`` and the arrival columns.  ``clock_by`` keeps one clock
    per value of those columns (for example per log partition) instead of one
    clock for the whole input.  ``points`` are the rows' ``clock_points``, if
    the caller has them already.
    """
    clock_by = list(clock_by)
    if points is None:
        points = clock_points(rows, window_ms, grace_ms, clock_by)
    idx = window_index("ts", window_ms)
    framed = rows.withColumn("_end", idx + 1).withColumn(
        "window_start", F.timestamp_millis(idx * F.lit(window_ms))
    ).withColumn("window_end", F.timestamp_millis((idx + 1) * F.lit(window_ms)))
    joined = join_checked(framed, first_closing_arrival(points, clock_by), [*clock_by, "_end"], "left")
    late = F.coalesce(F.col("_closed_by") < arrival_key(), F.lit(False))
    return joined.withColumn("late", late).drop("_end", "_closed_by")


def emitted(window_end: Column, grace_ms: int, rows: DataFrame) -> Column:
    """True for windows that the largest ``ts`` of ``rows`` (or of their clock points) has closed."""
    last_time = rows.agg(F.max(epoch_ms("ts"))).scalar()
    return epoch_ms(window_end) + F.lit(grace_ms) <= last_time


def with_stream_time(rows: DataFrame, block_ms: int = 1_000) -> DataFrame:
    """Add ``stream_time``: the largest ``ts`` among rows up to each row in arrival order.

    Rows are cut into blocks by append time.  The largest time of all earlier
    blocks comes from a running maximum over the small per-block table; the
    rest is a running maximum inside the row's own block.
    """
    block = F.floor(epoch_ms("appended_at") / F.lit(block_ms)).cast("long")
    blocked = rows.withColumn("_block", block)
    per_block = blocked.groupBy("_block").agg(F.max("ts").alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_block", F.max("_block_max").over(before).alias("_carry"))
    inside = Window.partitionBy("_block").orderBy(*ARRIVAL_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_carry = join_checked(blocked, carry, "_block", "left")
    return with_carry.withColumn(
        "stream_time", F.greatest(F.col("_carry"), F.max("ts").over(inside))
    ).drop("_block", "_carry")
