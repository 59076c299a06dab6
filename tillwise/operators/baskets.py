"""Baskets and counts per customer and tumbling window.

A basket gathers the product codes of one customer's records in one window,
newest arrival first, the way a reducer that prepends each new value builds
it.  The other fields come from the last arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ARRIVAL_COLUMNS, window_start


def with_window(rows: DataFrame, window_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` unless a lateness step already did."""
    if "window_start" in rows.columns:
        return rows
    start = window_start("ts", window_ms)
    return rows.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_millis(F.unix_millis(start) + F.lit(window_ms))
    )


# Append-time block whose rows of one basket are ordered and joined together.
BLOCK_MS = 1_000


def gather(
    rows: DataFrame,
    window_ms: int,
    last_fields: list[str] | tuple[str, ...] = (),
    block_ms: int = BLOCK_MS,
    group: list[str] | tuple[str, ...] = ("cliente",),
    joined: list[str] | tuple[str, ...] = ("plu",),
) -> DataFrame:
    """One basket per ``group`` and window.

    Output: ``group``, ``window_start``, ``window_end``, the ``joined`` fields
    of all rows, newest first, ``last_ts``, ``n_scans``, and ``idTrasaccion``
    (unless joined) and ``last_fields`` of the last arrival.
    The rows of a basket are brought together once, with only the columns it
    needs.  They are first joined per append-time block, newest first.  Every
    row of an earlier block arrived before every row of a later one, so the
    block texts only need joining, newest block first, and the rows of a whole
    busy basket are never sorted as one list.
    """
    keys = [*group, "window_start"]
    last_fields = [c for c in dict.fromkeys(["idTrasaccion", *last_fields]) if c not in joined]
    block = F.floor(F.unix_millis("appended_at") / F.lit(block_ms)).cast("long")
    needed = dict.fromkeys([*group, *ARRIVAL_COLUMNS, "ts", *joined, *last_fields])
    start = window_start("ts", window_ms)  # told from ts again after the shuffle, which so carries one column less
    blocked = rows.select(*needed).repartition(*group, start).withColumns({"window_start": start, "_block": block})
    last = F.max(F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS], F.struct(*last_fields).alias("fields")))
    items = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS], F.struct(*joined).alias("fields"))), asc=False)

    def texts(name: str) -> list[Column]:
        """The field ``name`` of a block's rows joined, and that of its newest row as it is."""
        value = lambda item: item["fields"][name]
        whole = F.array_join(F.transform("_items", value), ",", "null")
        return [whole.alias(f"joined_{name}"), value(F.col("_items")[0]).alias(f"single_{name}")]

    pieces = blocked.groupBy(*keys, "_block").agg(
        items.alias("_items"), last.alias("_last"), F.max("ts").alias("_max_ts"), F.count(F.lit(1)).alias("_n")
    ).select(
        *keys, "_last", "_max_ts", "_n",
        F.struct(F.col("_block").alias("block"), *[text for name in joined for text in texts(name)]).alias("_piece"),
    )
    agg = pieces.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_piece"), asc=False).alias("_pieces"),
        F.max("_last").alias("_last"),
        F.max("_max_ts").alias("last_ts"),
        F.sum("_n").cast("long").alias("n_scans"),
    )

    def whole_text(name: str) -> Column:
        together = F.array_join(F.transform("_pieces", lambda piece: piece[f"joined_{name}"]), ",")
        return F.when(F.col("n_scans") == 1, F.col("_pieces")[0][f"single_{name}"]).otherwise(together).alias(name)

    window_end = F.timestamp_millis(F.unix_millis("window_start") + F.lit(window_ms)).alias("window_end")
    return agg.select(
        *keys, window_end, *[whole_text(name) for name in joined], "last_ts", "n_scans", *[F.col(f"_last.fields.{c}").alias(c) for c in last_fields]
    )


def count_windows(rows: DataFrame, window_ms: int) -> DataFrame:
    """Rows and latest time per (cliente, window_start)."""
    framed = with_window(rows, window_ms)
    return framed.groupBy("cliente", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_scans"), F.max("ts").alias("last_ts")
    )


def running_counts(rows: DataFrame, window_ms: int, block_ms: int = 1_000) -> DataFrame:
    """For each row, how many rows of its (cliente, window) arrived up to and including it.

    A busy customer can hold a large share of a window's rows, so the running
    count is not one window over the whole group.  Rows are cut into blocks by
    append time: the rows of earlier blocks come from a running sum over the
    per-block counts (one row per block), and only one block's rows are
    numbered together.
    """
    framed = with_window(rows, window_ms).withColumn(
        "_block", F.floor(F.unix_millis("appended_at") / F.lit(block_ms)).cast("long")
    )
    group = ["cliente", "window_start"]
    per_block = framed.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_in_block"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, "_block", F.coalesce(F.sum("_in_block").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_block").orderBy(*ARRIVAL_COLUMNS)
    numbered = framed.withColumn("_upto", F.row_number().over(inside))
    return (
        numbered.join(carry, [*group, "_block"])
        .withColumn("n_scans", (F.col("_before") + F.col("_upto")).cast("long"))
        .drop("_block", "_upto", "_before")
    )
