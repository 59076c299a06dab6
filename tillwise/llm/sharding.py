"""Split documents into shards of equal size whose documents are alike.

A k-d tree cuts the documents again and again: each part is cut along the
metadata column in which it is widest, at the weighted median of its bytes (or
nearest to it, where an odd number of shards remains), until every leaf is one
shard.

Rows are numbered by every column first, with ties in an arbitrary fixed order,
so a cut can go through rows of equal value, and a source with a third of all
rows is split like any other.  The medians of all parts of a level are found
together by narrowing histograms, each of bounded size.

A cut can't go through a long document, so the tree leaves out the short ones.
They fill the leaves up to equal bytes, the shortest last.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import partitions_for, stored

SHARDS = 40
ROW_BYTES = 16  # what a document takes beside its text
BUCKETS = 4096  # of a part's histogram
METADATA = ("source", "lang")
FILLING = (0.02, 0.2)  # shares of all bytes, in the shortest documents, that even the shards out
BLOCK = 4096  # rows whose bytes one task adds up in order


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of every row, from 0 without gaps, when sorted by ``order``."""
    sorted_rows = (
        rows.repartitionByRange(partitions_for(rows), *order).sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    )
    # Stored, since ranges come from a sample and could differ when made again.
    sorted_rows = stored(sorted_rows, "numbered")
    sizes = sorted_rows.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))  # a row per range
    inside = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_rows.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + inside).drop("_id", "_part", "_start")


@dataclass
class Part:
    """A node of the tree: how many shards it becomes and, once cut, where."""

    shards: int
    column: int = 0
    cut: int = 0  # rows that this column places below it go left


def part_of(levels: list[list[Part]]) -> Column:
    """The part below ``levels`` that a row is in; part i becomes parts 2i and 2i + 1."""
    cuts = F.array(*[
        F.struct(F.array(*[F.lit(p.column) for p in level]).alias("column"), F.array(*[F.lit(p.cut).cast("long") for p in level]).alias("cut"))
        for level in levels
    ])

    def go_down(part: Column, level: Column) -> Column:
        right = F.get(F.col("places"), F.get(level["column"], part)) >= F.get(level["cut"], part)
        return part * 2 + right.cast("int")

    return F.aggregate(cuts, F.lit(0), go_down) if levels else F.lit(0)


def _widest(rows: DataFrame, columns: int) -> dict[int, tuple[int, int]]:
    """Per part, its bytes and the column along which its rows lie farthest apart."""
    widths = []
    for i in range(columns):
        place, value = F.col("places")[i], F.col("values")[i]
        widths.append(F.when(F.min(value) == F.max(value), F.lit(0)).otherwise(F.max(place) - F.min(place)))
    found = rows.groupBy("part").agg(F.sum("size"), F.array(*widths)).collect()  # a row per part
    return {part: (size, width.index(max(width))) for part, size, width in found}


def _cut(rows: DataFrame, level: list[Part], targets: dict[int, int], count: int) -> None:
    """Set the cut of every part in ``targets`` where the bytes below it come nearest to the target."""
    per_part = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("part"))
    place = F.get("places", per_part([p.column for p in level]).cast("int"))
    rows = rows.where(F.col("part").isin([*targets])).select("part", place.alias("place"), "size")
    low, below, span, width = [0] * len(level), [0] * len(level), count, 0
    while width != 1:
        width = -(-span // BUCKETS)
        at = F.col("place") - per_part(low)
        buckets = rows.where((at >= 0) & (at < span)).groupBy("part", F.floor(at / width).alias("bucket")).agg(F.sum("size").alias("size"))
        crossed = set()
        for part, bucket, size in sorted(buckets.collect()):  # BUCKETS rows per part at most
            if part in crossed:
                continue
            if below[part] + size <= targets[part]:
                below[part] += size
                continue
            crossed.add(part)
            low[part] += bucket * width
            over, under = below[part] + size - targets[part], targets[part] - below[part]
            level[part].cut = low[part] + (over < under)
        span = width


def _tree(rows: DataFrame, shards: int, columns: int, count: int) -> DataFrame:
    """``rows`` with the ``shard`` that the tree puts them in."""
    levels, level = [], [Part(shards)]
    while max(p.shards for p in level) > 1:
        at, targets = rows.withColumn("part", part_of(levels)), {}
        found = _widest(at, columns)
        for i, part in enumerate(level):
            part.cut = count  # all rows stay left
            if part.shards > 1 and i in found:
                whole, part.column = found[i]
                targets[i] = whole * (part.shards // 2) // part.shards
        if targets:
            _cut(at, level, targets, count)
        levels.append(level)
        level = [Part(n) for p in level for n in ((p.shards // 2, p.shards - p.shards // 2) if p.shards > 1 else (p.shards, 0))]
    first = [0, *accumulate(p.shards for p in level)]
    return rows.withColumn("shard", F.get(F.array(*[F.lit(n) for n in first]), part_of(levels)))


def _fill(rows: DataFrame, room: list[int]) -> DataFrame:
    """``rows`` in their first order, dealt to shards in proportion to the ``room`` of each."""
    block = F.floor(F.col("places")[0] / BLOCK)
    sizes = rows.groupBy(block.alias("_block")).agg(F.sum("size").alias("_bytes"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"))  # a row per block
    before = Window.partitionBy("_block").orderBy(F.col("places")[0])
    middle = F.col("_start") + F.sum("size").over(before) - F.col("size") / 2
    whole, total = rows.agg(F.sum("size")).first()[0] or 0, max(1, sum(room))
    ends = F.array(*[F.lit(whole * end / total) for end in accumulate(room[:-1])]) if len(room) > 1 else F.array().cast("array<double>")
    placed = rows.withColumn("_block", block).join(starts, "_block").withColumn("_middle", middle)
    return placed.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("_middle")))).drop("_block", "_start", "_middle")


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, metadata: tuple[str, ...] = METADATA, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards of nearly equal bytes.

    Returns the columns ``keep`` with ``size`` (UTF-8 bytes of the text plus
    16), ``text_crc32``, ``shard`` (from 0) and ``slot``, the row's place in
    its shard (from 0).  The tree cuts along the columns ``metadata`` and the
    size.  A null text is empty, and nulls of a metadata column lie together.
    A document longer than a shard's share makes its shard larger than others;
    with fewer rows than shards, some stay empty.
    """
    data = F.coalesce(F.encode(F.col(text).cast("string"), "UTF-8"), F.lit(b""))
    size = (F.octet_length(data) + ROW_BYTES).cast("long")
    kept, orders = [f"_keep{i}" for i in range(len(keep))], [*[f"_by{i}" for i in range(len(metadata))], "size"]
    rows = stored(docs.select(
        *[F.col(c).alias(name) for c, name in zip(keep, kept)],
        *[F.col(c).alias(name) for c, name in zip(metadata, orders)],
        size.alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64(*keep, data).alias("_tie"),
    ), "sizes")
    for i, order in enumerate(orders):
        rows = numbered(rows, [order, "_tie"], f"_place{i}")
    places, values = F.array(*[f"_place{i}" for i in range(len(orders))]), F.array(*[F.xxhash64(o) for o in orders])
    rows = stored(rows.select(*kept, "size", "text_crc32", places.alias("places"), values.alias("values")), "placed")
    count, whole = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    by_size, cuts = F.col("places")[len(orders) - 1], []
    for share in FILLING if count else ():
        short = Part(1, len(orders) - 1)
        _cut(rows.withColumn("part", F.lit(0)), [short], {0: int(share * whole)}, count)
        cuts.append(short.cut)
    placed = stored(_tree(rows.where(by_size >= max(cuts, default=0)), shards, len(orders), count), "sharded")
    for low, high in zip([*cuts[-2::-1], 0], cuts[::-1]):
        filled = dict(placed.groupBy("shard").agg(F.sum("size")).collect())  # a row per shard
        room = [max(0, whole // shards - filled.get(i, 0)) for i in range(shards)]
        placed = placed.unionByName(stored(_fill(rows.where((by_size >= low) & (by_size < high)), room), "filling"))

    placed = numbered(placed.select(*kept, "size", "text_crc32", "shard", F.col("places")[0].alias("_first")), ["shard", "_first"], "_at")
    starts = placed.groupBy("shard").agg(F.min("_at").alias("_start"))  # a row per shard
    placed = placed.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_at") - F.col("_start"))
    return placed.select(*[F.col(name).alias(c) for c, name in zip(keep, kept)], "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
