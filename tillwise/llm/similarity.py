"""Link documents whose sets of word n-grams are nearly the same (Jaccard join).

The join is exact and works in four steps.

1. Documents with equal sets form one class; only classes are compared.
2. Sets of similar size that differ in at most d members agree on at least one
   of d + 1 parts, whatever the rule that deals members to parts.  Each class
   therefore publishes a hash of each of its parts, and classes that share a
   part hash are brought together at the least of them, their hub.
3. The classes at a hub are joined by a signature tree.  Its nodes hold the
   OR of the token bitmaps below them and the range of set sizes; a pair of
   nodes is left when even the largest possible overlap is too small, or when
   everything below both is linked already.  What remains is compared exactly.
4. Links meet in connected components.

A hub with many classes is joined in blocks.  All blocks hold the hub itself,
and by the triangle inequality only classes far from it, or near to a class
that isn't linked to it, can have links that the blocks missed; those are
joined block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import with_row_key
from tillwise.llm.graph import components
from tillwise.llm.words import combine, encoded, hashed, mix, text_batches, window_hashes
from tillwise.session import partitions_for, ship_code, stored

BAND = 1.3  # ratio of the largest to the smallest set size in a band
BLOCK = 4096  # classes joined in one task
PIVOTS = 16  # sets compared with all others before the tree is built
FAN_OUT = 8

_U = np.uint64
_CLASSES = "doc_id long, class long, n_shingles long"
_PARTS = "class long, parts array<long>"
_LINKS = "a long, b long, hub long, size long, apart long, linked boolean"


class Likeness:
    """Two sets link when intersection / union is at least ``threshold``."""

    def __init__(self, threshold: str | float) -> None:
        self.t = Fraction(str(threshold))
        self.bands = [1]
        while self.bands[-1] < 1 << 40:
            self.bands.append(max(self.bands[-1] + 1, math.floor(self.bands[-1] * BAND)))
        self.plans = [self._plan(j) for j in range(len(self.bands) - 1)]

    def apart(self, total: int) -> int:
        """Most members in which two linked sets of ``total`` members in all can differ."""
        return math.floor((1 - self.t) / (1 + self.t) * total)

    def _plan(self, band: int) -> tuple[int, int]:
        """Parts in a band, and how many of a set's parts may be empty and stay unpublished."""
        least, most = float(self.t) * self.bands[band], self.bands[band + 1] - 1
        needed, spare = self.apart(2 * most) + 1, 0
        while needed > 1 and spare <= needed // 8:
            empty = (needed + spare) * math.exp(-least / (needed + spare))
            if spare >= empty + 4 * math.sqrt(empty):
                break
            spare += 1 + spare // 16
        return needed + spare, spare

    def bands_of(self, size: int) -> list[int]:
        """The band of a size, and all larger ones in which a set could link to it."""
        band = int(np.searchsorted(self.bands, size, side="right")) - 1
        last = band
        while last + 2 < len(self.bands) and size >= self.t * self.bands[last + 1]:
            last += 1
        return list(range(band, last + 1))

    def links(self, shared: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
        return shared * self.t.denominator >= (sizes + size - shared) * self.t.numerator


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct hashed n-grams of every text, ascending.

    A to Z are lower-cased.  A text of fewer words is one n-gram as a whole;
    one without words has none.
    """
    for _, bounds, (found,) in hashed([text.lower() for text in texts]):
        grams = window_hashes(found, words)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= words:
                yield np.unique(grams[start : end - words + 1])
            elif end > start:
                yield window_hashes(found[start:end], end - start)
            else:
                yield np.empty(0, _U)


def class_of(members: np.ndarray) -> int:
    """One number for all equal sets."""
    return int(combine(np.sum(mix(members), keepdims=True), np.array([len(members)], _U)).view(np.int64)[0])


def part_hashes(members: np.ndarray, likeness: Likeness) -> np.ndarray:
    """Hashes of the parts of a set, for every band in which it can find partners."""
    result = []
    mixed = mix(members + _U(0x51ED270B))
    for band in likeness.bands_of(len(members)):
        parts, spare = likeness.plans[band]
        dealt = (mixed >> _U(33)) % _U(parts)
        order = np.argsort(dealt, kind="stable")
        used, starts = np.unique(dealt[order], return_index=True)
        sums = np.add.reduceat(mixed[order], starts)
        if parts - len(used) > spare:  # rare: then its empty parts count too
            sums, used = np.append(sums, np.zeros(parts - len(used), _U)), np.append(used, np.setdiff1d(np.arange(parts, dtype=_U), used))
        result.append(combine(mix(sums), used + _U(band << 40)))
    return np.concatenate(result)


class _Sets:
    """Sets of one task, with union-find over their links."""

    def __init__(self, sets: list[np.ndarray], likeness: Likeness) -> None:
        self.sets, self.likeness = sets, likeness
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.append(0, np.cumsum(self.sizes))[:-1]
        self.values = np.concatenate(sets)
        self.root = np.arange(len(sets))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return int(i)

    def roots(self) -> np.ndarray:
        while (self.root != self.root[self.root]).any():
            self.root = self.root[self.root]
        return self.root

    def shared_with(self, i: int) -> np.ndarray:
        """Size of the overlap of set i with every set."""
        mine = self.sets[i]
        at = np.minimum(np.searchsorted(mine, self.values), len(mine) - 1)
        return np.add.reduceat((mine[at] == self.values).astype(np.int64), self.starts)

    def link_pivot(self, i: int) -> np.ndarray:
        shared = self.shared_with(i)
        linked = np.flatnonzero(self.likeness.links(shared, self.sizes, int(self.sizes[i])))
        roots = np.unique(self.roots()[linked])
        self.root[roots] = roots[0]
        return shared


def _tree(s: _Sets) -> list[tuple[np.ndarray, ...]]:
    """Levels from single sets to the top: bitmaps, sizes, collisions and common root (or -1)."""
    bits = 1 << int(np.clip(2 * s.sizes.max(), 256, 65536) - 1).bit_length()
    maps = np.zeros((len(s.sets), bits // 8), np.uint8)
    place = (mix(s.values) >> _U(20)) % _U(bits)
    owner = np.repeat(np.arange(len(s.sets)), s.sizes)
    np.bitwise_or.at(maps, (owner, (place >> _U(3)).astype(np.int64)), (_U(1) << (place & _U(7))).astype(np.uint8))
    lost = s.sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [(maps, s.sizes, s.sizes, lost, s.roots().copy())]
    while len(levels[-1][0]) > 1:
        maps, low, high, lost, root = levels[-1]
        cuts = np.arange(0, len(maps), FAN_OUT)
        first, last = np.minimum.reduceat(root, cuts), np.maximum.reduceat(root, cuts)
        levels.append((
            np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
            np.maximum.reduceat(lost, cuts), np.where(first == last, first, -1),
        ))
    return levels


def _possible(level: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray, t: float) -> np.ndarray:
    """Which node pairs can still hold a link between sets not linked yet."""
    maps, low, high, lost, root = level
    open_ = (root[a] < 0) | (root[a] != root[b])
    open_ &= (high[a] >= t * low[b] - 1e-6) & (high[b] >= t * low[a] - 1e-6)
    at = np.flatnonzero(open_)
    step = max(1, (1 << 24) // maps.shape[1])
    for i in range(0, len(at), step):
        x, y = a[at[i : i + step]], b[at[i : i + step]]
        most = np.bitwise_count(maps[x] & maps[y]).sum(axis=1, dtype=np.int64) + np.minimum(lost[x], lost[y])
        open_[at[i : i + step]] = most >= t / (1 + t) * (low[x] + low[y]) - 1e-6
    return open_


def _traverse(s: _Sets) -> None:
    """Link the pairs that a dual traversal of the signature tree can't rule out."""
    levels, t = _tree(s), float(s.likeness.t)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        keep = _possible(levels[depth], a, b, t)
        a, b = a[keep], b[keep]
        if depth == 0:
            for x, y in zip(a.tolist(), b.tolist()):
                rx, ry = s.find(x), s.find(y)
                if rx != ry:
                    shared = len(np.intersect1d(s.sets[x], s.sets[y], assume_unique=True))
                    if s.likeness.links(shared, s.sizes[x], int(s.sizes[y])):
                        s.root[max(rx, ry)] = min(rx, ry)
            continue
        below = len(levels[depth - 1][0])
        grid = np.arange(FAN_OUT)
        for i in range(0, len(a), 4096):
            x = (a[i : i + 4096, None, None] * FAN_OUT + grid[None, :, None]) + 0 * grid[None, None, :]
            y = (b[i : i + 4096, None, None] * FAN_OUT + grid[None, None, :]) + 0 * grid[None, :, None]
            good = (x < below) & (y < below) & ((x < y) if depth == 1 else (x <= y))
            stack.append((depth - 1, x[good], y[good]))


def link(sets: list[np.ndarray], likeness: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Component of every set by its first member, and overlaps with the first set."""
    order = np.append(0, 1 + np.argsort([len(x) for x in sets[1:]], kind="stable")).astype(np.int64)
    s = _Sets([sets[i] for i in order], likeness)
    with_first = s.link_pivot(0)
    pivots, done = {0}, len(sets) == 1
    while not done and len(pivots) < PIVOTS:
        roots = s.roots()
        if not roots.any():
            break
        seen = np.isin(roots, roots[list(pivots)])
        seen[list(pivots)] = True
        left = np.flatnonzero(~seen)
        if not len(left):
            left = np.setdiff1d(np.arange(len(sets)), list(pivots)) if len(sets) <= PIVOTS else left
        if not len(left):
            break
        pivots.add(int(left[0]))
        s.link_pivot(int(left[0]))
    if s.roots().any() and len(pivots) < len(sets):
        _traverse(s)
    first, shared = np.empty(len(sets), np.int64), np.empty(len(sets), np.int64)
    first[order], shared[order] = order[s.roots()], with_first
    return first, shared


def _linking(likeness: Likeness, words: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        hub = int(group["hub"].iloc[0])
        group = group.drop_duplicates("class").assign(_first=lambda g: g["class"] != hub)
        group = group.sort_values(["_first", "class"], ignore_index=True)
        sets = list(shingle_sets([text.encode() for text in group["text"]], words))
        first, shared = link(sets, likeness)
        sizes = np.array([len(x) for x in sets], np.int64)
        return pd.DataFrame({
            "a": group["class"], "b": group["class"].to_numpy()[first], "hub": hub, "size": sizes,
            "apart": sizes + sizes[0] - 2 * shared, "linked": first == first[0],
        })

    return run


def _missed(links: DataFrame, at_hub: DataFrame, big: DataFrame, likeness: Likeness) -> DataFrame:
    """Members of large hubs whose links can cross blocks, dealt to pairs of blocks."""
    found = links.join(big.select("hub"), "hub").select("hub", F.col("a").alias("class"), "size", "apart", "linked").distinct()
    near = found.where("NOT linked").groupBy("hub").agg(F.min("apart").alias("nearest"))
    reach = float((1 - likeness.t) / (1 + likeness.t)) * (1 + 1 / float(likeness.t))  # of the set's own size
    waiting = (
        at_hub.join(found, ["hub", "class"]).join(near, "hub")
        .where(~F.col("linked") | (F.col("apart") + F.lit(reach) * F.col("size") + 1 >= F.col("nearest")))
        .select("hub", "class", "text")
    )
    waiting = stored(waiting, "waiting")
    blocks = waiting.groupBy("hub").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("class"), F.col("blocks"))
    return (
        waiting.join(blocks, "hub").withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("hub", "class", "text", (F.least("mine", "other") * F.col("blocks") + F.greatest("mine", "other")).alias("block"))
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, threshold: str | float = "0.8", key: str = "doc_id", text: str = "text", block: int = BLOCK
) -> DataFrame:
    """Per document: key, n_shingles, and component_id, the least id reachable over links.

    Null and blank texts have no n-grams and link to nothing.  Ids are longs;
    rows with repeated or null ids are documents of their own.
    """
    ship_code(docs.sparkSession)
    text_batches(docs.sparkSession)
    rows, unique = with_row_key(docs, key, text)
    found = _grouped(rows.select(F.col("row").alias("doc_id"), "text"), Likeness(threshold), words, block)
    if unique:
        return found
    found = stored(found.distinct().toDF("row", "n_shingles", "component"), "rows-grouped")
    named = rows.select("row", "doc_id").join(found, "row")
    heads = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(heads, "component").select("doc_id", "n_shingles", "component_id")


def _grouped(texts: DataFrame, likeness: Likeness, words: int, block: int) -> DataFrame:
    """``near_duplicates`` of ``texts`` (doc_id, text), where rows that share an id are equal."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(class_of(members), len(members)) for members in shingle_sets(encoded(batch.column(1)), words)]
            classes, sizes = (pa.array([s[i] for s in sets], pa.int64()) for i in range(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), classes, sizes], names=["doc_id", "class", "n_shingles"])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {class_of(m): m for m in shingle_sets(encoded(batch.column(1)), words) if len(m)}
            parts = [part_hashes(m, likeness).view(np.int64) for m in found.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(parts, pa.list_(pa.int64()))], names=["class", "parts"]
            )

    described = stored(texts.mapInArrow(describe, _CLASSES), "described")
    classes = described.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    # One shuffle of the parts finds both the shared ones and their hubs.
    parts = texts.mapInArrow(publish, _PARTS).select("class", F.explode("parts").alias("part"))
    alike = Window.partitionBy("part")
    met = parts.select("class", F.min("class").over(alike).alias("hub"), F.max("class").over(alike).alias("top"))
    routes = stored(met.where("hub < top").select("hub", "class").distinct(), "routes")

    # A class has at most one hub for each of its parts; its text travels to them.
    hubs = routes.groupBy("class").agg(F.collect_list("hub").alias("hubs")).join(classes, "class")
    at_hub = texts.join(hubs, texts["doc_id"] == hubs["least"]).select(F.explode("hubs").alias("hub"), "class", "text")
    big = stored(
        routes.groupBy("hub").agg(F.count("*").alias("n")).where(F.col("n") > block).select("hub", F.ceil(F.col("n") / block).alias("blocks")),
        "hubs",
    )
    crowded = big.count() > 0
    if crowded:
        at_hub = stored(at_hub, "at-hub")
    every = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)
    one = F.array(F.pmod(F.xxhash64("class"), F.coalesce("blocks", F.lit(1))))
    dealt = at_hub.join(big, "hub", "left").select(
        "hub", "class", "text", F.explode(F.when(F.col("hub") == F.col("class"), every).otherwise(one)).alias("block")
    )
    links = stored(dealt.groupBy("hub", "block").applyInPandas(_linking(likeness, words), _LINKS), "links")
    pairs = links.select("a", "b")
    if crowded:
        rest = _missed(links, at_hub, big, likeness)
        pairs = pairs.unionByName(rest.groupBy("hub", "block").applyInPandas(_linking(likeness, words), _LINKS).select("a", "b"))
    found = components(pairs)
    grouped = classes.join(found, F.col("class") == F.col("node"), "left").select(
        "class", "least", F.coalesce("component", "class").alias("component")
    )
    grouped = stored(grouped, "grouped")
    heads = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(heads, "component").select("class", "component_id")
    return described.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=3, threshold="0.9")
