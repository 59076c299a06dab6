"""Upserting versioned rows into a stored table.

Each incoming row carries a version (sortable columns such as the record's
arrival position).  For every key the row with the highest version wins,
whether it is already stored or arriving now.  Applying the same rows twice
therefore changes nothing, and an older row replayed late never overwrites a
newer one.

A table is a folder of parts that never change, one per update.  Within a part,
rows lie in slices: folders named by an expression of the key, such as its day.
An update compares its rows with the slices they belong to and leaves the rest
unread; ``append`` compares nothing.  A number of parts of like width are merged
into one, and as many of those into one wider still, so a row is rewritten a
few times only, however long the table is kept.

A part is written under a hidden name and appears by one rename, so a job
stopped midway leaves the table as it was and readers never see half an update.
Merged parts stay for jobs that still read them.  One job at a time writes to a
table.
"""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import discard, file_system, path_exists, reveal, write_hidden

# Parts of like width that are merged into one.
PARTS_PER_MERGE = 32
# An update that touches more slices than this reads the table without naming them.
NAMED_SLICES = 1_000

_PART = re.compile(r"_part=(\d{9})-(\d{9})")


def newest_per_key(rows: DataFrame, keys: list[str], version: list[str], columns: list[str]) -> DataFrame:
    """The highest-version row of each key (partial aggregation before the shuffle)."""
    carried = [*version, *[c for c in columns if c not in version]]
    best = F.max(F.struct(*[F.col(c) for c in carried])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carried])


# -- parts -------------------------------------------------------------------
def _parts(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last update of each part that makes up the table now, oldest first."""
    fs, folder = file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    spans = [(int(m[1]), int(m[2])) for m in map(_PART.fullmatch, names) if m]
    parts: list[tuple[int, int]] = []
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not parts or last > parts[-1][1]:  # else a wider part holds it
            parts.append((first, last))
    return parts


def _level(part: tuple[int, int]) -> int:
    """How often a part of this width has been merged."""
    width, level = part[1] - part[0] + 1, 0
    while width >= PARTS_PER_MERGE:
        width, level = width // PARTS_PER_MERGE, level + 1
    return level


def _slice(slice_by: str | None) -> Column:
    return F.expr(f"coalesce(nullif(cast({slice_by} as string), ''), 'none')") if slice_by else F.lit("all")


def _read(spark: SparkSession, path: str, parts: list[tuple[int, int]]) -> DataFrame:
    """All rows of some parts, with their ``_slice``."""
    schema = spark.read.parquet(f"{path}/_schema").schema.add("_part", "string").add("_slice", "string")
    folders = [f"{path}/_part={first:09d}-{last:09d}" for first, last in parts]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("_part")


def _write(rows: DataFrame, path: str) -> str:
    """Write rows with their ``_slice`` as a hidden part; each slice gets few files, a large one several."""
    spark = rows.sparkSession
    if not path_exists(spark, f"{path}/_schema"):
        empty = spark.createDataFrame([], rows.drop("_slice").schema)
        reveal(spark, write_hidden(empty, path), f"{path}/_schema")
    return write_hidden(rows.hint("rebalance", "_slice"), path, ("_slice",))


def _reveal(spark: SparkSession, pending: str, path: str, first: int, last: int) -> None:
    reveal(spark, pending, f"{path}/_part={first:09d}-{last:09d}")


def _merge_parts(spark: SparkSession, keys: list[str], version: list[str], path: str) -> None:
    """Merge the newest parts while there are enough of one level."""
    while parts := _parts(spark, path):
        alike = list(takewhile(lambda part: _level(part) == _level(parts[-1]), reversed(parts)))
        if len(alike) < PARTS_PER_MERGE:
            return
        rows = _read(spark, path, alike)
        merged = newest_per_key(rows, [*keys, "_slice"], version, [c for c in rows.columns if c not in (*keys, "_slice")])
        _reveal(spark, _write(merged, path), path, alike[-1][0], alike[0][1])


# -- tables ------------------------------------------------------------------
def is_table(spark: SparkSession, path: str) -> bool:
    return bool(_parts(spark, path))


def create_table(
    rows: DataFrame, keys: list[str], version: list[str], columns: list[str], path: str, slice_by: str | None = None
) -> None:
    """Store the newest row of every key as the whole table."""
    spark = rows.sparkSession
    parts = _parts(spark, path)
    pending = _write(newest_per_key(rows, keys, version, columns).withColumn("_slice", _slice(slice_by)), path)
    _reveal(spark, pending, path, 0, parts[-1][1] + 1 if parts else 0)


def append(
    rows: DataFrame, keys: list[str], version: list[str], columns: list[str], path: str, slice_by: str | None = None
) -> None:
    """Merge ``rows`` into the table at ``path``, made if absent, without reading what it holds."""
    spark = rows.sparkSession
    parts = _parts(spark, path)
    number = parts[-1][1] + 1 if parts else 0
    pending = _write(newest_per_key(rows, keys, version, columns).withColumn("_slice", _slice(slice_by)), path)
    _reveal(spark, pending, path, number, number)
    _merge_parts(spark, keys, version, path)


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    keys: list[str],
    version: list[str],
    columns: list[str],
    path: str,
    slice_by: str | None = None,
) -> int:
    """Merge ``rows`` into the table at ``path``, made if absent; returns how many keys changed.

    ``slice_by`` is SQL text over the key columns and should stay the same for
    a table.  Stored rows are only compared by key and version, and only in the
    slices that ``rows`` touch; they are never rewritten.  Null keys are equal.
    """
    parts = _parts(spark, path)
    incoming = newest_per_key(rows, keys, version, columns).withColumn("_slice", _slice(slice_by)).persist()
    fresh = incoming
    if parts:
        held = touched(_read(spark, path, parts), incoming).alias("held")
        same = F.lit(True)
        for key in keys:
            same = same & F.col(f"held.{key}").eqNullSafe(F.col(f"new.{key}"))
        as_new = F.struct(*[F.col(f"held.{c}") for c in version]) >= F.struct(*[F.col(f"new.{c}") for c in version])
        known = held.join(incoming.alias("new"), same).where(as_new).select(*[F.col(f"new.{k}") for k in keys]).distinct()
        fresh = incoming.alias("new").join(known.alias("held"), same, "left_anti")
    pending = _write(fresh, path)
    changed = spark.read.schema(fresh.schema).parquet(pending).count()
    incoming.unpersist()
    if parts and not changed:
        discard(spark, pending)
        return 0
    number = parts[-1][1] + 1 if parts else 0
    _reveal(spark, pending, path, number, number)
    _merge_parts(spark, keys, version, path)
    return changed


def touched(held: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ``held`` rows in the slices that ``incoming`` rows belong to (or all, if those are very many)."""
    names = [row["_slice"] for row in incoming.select("_slice").distinct().limit(NAMED_SLICES + 1).collect()]
    return held if len(names) > NAMED_SLICES else held.where(F.col("_slice").isin(names))


def read_table(
    spark: SparkSession, path: str, keys: list[str], version: list[str], like: DataFrame | None = None, slice_by: str | None = None
) -> DataFrame:
    """The newest row of every key, as of now: later updates don't affect it.

    With ``like``, rows that have the key columns, only the slices they belong
    to are read.
    """
    parts = _parts(spark, path)
    rows = _read(spark, path, parts)
    if like is not None:
        rows = touched(rows, like.select(_slice(slice_by).alias("_slice")))
    rows = rows.drop("_slice")
    if len(parts) == 1:
        return rows
    return newest_per_key(rows, keys, version, [c for c in rows.columns if c not in keys])
