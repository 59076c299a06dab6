"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival order of a log: append time, then partition, then offset.
ARRIVAL_COLUMNS = ("appended_at", "log_partition", "log_offset")


def arrival_key(prefix: str = "") -> Column:
    """A sortable struct that orders records as the log delivered them."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ARRIVAL_COLUMNS])


def epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts: str) -> Column:
    """The date of ``ts`` in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(86_400_000)).cast("int"))


def window_index(ts: str | Column, window_ms: int) -> Column:
    """Number of the tumbling window holding ``ts``, counted from 1970 (may be negative)."""
    return F.floor(epoch_ms(ts) / F.lit(window_ms)).cast("long")


def window_start(ts: str | Column, window_ms: int) -> Column:
    return F.timestamp_millis(window_index(ts, window_ms) * F.lit(window_ms))


def key_text(col: str = "record_key") -> Column:
    """Record key bytes read as UTF-8 text; null stays null, empty stays empty."""
    return F.col(col).cast("string")


def utf8_bytes(col: str | Column) -> Column:
    return F.encode(F.col(col) if isinstance(col, str) else col, "UTF-8")


def keyed_json(fields: list[str] | tuple[str, ...]) -> Column:
    """UTF-8 JSON object of ``fields`` with null fields written as null."""
    return F.encode(
        F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}),
        "UTF-8",
    )


def long_be_bytes(value: Column) -> Column:
    """The 8 big-endian bytes of a signed long (two's complement)."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def windowed_key(key_col: str, start_col: str) -> Column:
    """Key bytes followed by the window start in ms as an 8-byte big-endian long."""
    return F.concat(utf8_bytes(key_col), long_be_bytes(epoch_ms(start_col)))


def newest_first_join(items: Column, field: str) -> Column:
    """Join ``field`` of items sorted newest first with commas.

    A null prints as ``null``; a one-item basket keeps its value as is, null
    included, because a single record never passes through the reducer.
    """
    return F.when(F.size(items) == 1, items.getItem(0).getField(field)).otherwise(
        F.array_join(F.transform(items, lambda x: x.getField(field)), ",", "null")
    )


def null_as_text(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("null"))
