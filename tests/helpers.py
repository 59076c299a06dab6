"""Builders of small envelope tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillwise.sources.logs import ENVELOPE_SCHEMA

BASE = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    """A UTC instant given in ms since 1970, as the naive value Spark collects."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def envelope(spark: SparkSession, rows: list[tuple]):
    """rows: (key str|None, value bytes|str|None, partition, offset, ts_ms, appended_ms)."""
    data = []
    for key, value, part, off, ts_ms, app_ms in rows:
        k = key.encode() if isinstance(key, str) else key
        v = value.encode() if isinstance(value, str) else value
        data.append((k, v, part, off, at(ts_ms), at(app_ms)))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write envelope tables as ``<folder>/<name>.parquet``; returns the folder."""
    for name, rows in tables.items():
        envelope(spark, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
