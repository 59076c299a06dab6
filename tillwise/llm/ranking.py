"""Rank documents by how well their words match each item of a query set.

Only words that an item asks for matter, so items are taken in blocks, and each
block has a compact vocabulary.  One pass over the texts counts these words per
document and stores the counts.  Tiles of documents then become dense matrices
of word impacts, which are multiplied with the items' word weights.  Impacts and
weights are whole numbers, and the vocabulary is cut where a sum could reach
2**53, so products in double precision are exact.

Each task keeps the best documents of every item, ties by document id, and only
those are shuffled.

Words are matched by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.words import encoded, hashed, text_batches
from tillwise.session import ship_code, stored

ITEMS = 1000  # items ranked in one pass over the documents
TILE = 512  # documents multiplied at once
VOCABULARY = 2048  # words multiplied at once
IMPACT = 10**9  # impacts of a word stay below IMPACT / 1000
EXACT = 2**53

# Letters, digits and all characters beyond ASCII make up terms; the rest is space.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

_COUNTS = "ids binary, sizes binary, ends binary, words binary, counts binary"


def term_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The hashed terms of every text, in order."""
    for _, bounds, (hashes,) in hashed([text.translate(_TERM_BYTES) for text in texts]):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield hashes[a:b]


class Vocabulary:
    """Numbers for a set of hashed words."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.unique(words)
        self.maybe = np.zeros(1 << 16, bool)  # by the last 16 bits of the hash
        self.maybe[self.words & np.uint64(0xFFFF)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of those ``hashes`` that are in the vocabulary."""
        some = hashes[self.maybe[hashes & np.uint64(0xFFFF)]]
        at = np.minimum(np.searchsorted(self.words, some), max(len(self.words) - 1, 0))
        return at[self.words[at] == some] if len(self.words) else at[:0]


def _count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per batch of ``docs`` (id, text): ids, numbers of terms, and sparse counts of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, found, counts = [], [], []
            for hashes in term_hashes(encoded(batch.column(1))):
                words, times = np.unique(vocabulary.numbers(hashes), return_counts=True)
                sizes.append(len(hashes)), found.append(words.astype(np.int32)), counts.append(times.astype(np.int32))
            ends = np.cumsum([len(x) for x in found])
            columns = [batch.column(0).to_numpy(), np.array(sizes), ends, np.concatenate(found), np.concatenate(counts)]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=_NAMES)

    return docs.mapInArrow(run, _COUNTS)


_NAMES = [column.split()[0] for column in _COUNTS.split(", ")]
_TYPES = [np.int64, np.int64, np.int64, np.int32, np.int32]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield [np.frombuffer(column[row].as_py(), kind) for column, kind in zip(batch.columns, _TYPES)]


def _statistics(counted: DataFrame, words: int) -> tuple[np.ndarray, int, int]:
    """Documents holding each word, documents with terms, and their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words + 2, np.int64)
        for _, sizes, _, found, _ in _blocks(batches):
            total[:words] += np.bincount(found, minlength=words)
            total[words:] += np.count_nonzero(sizes), sizes.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    total = np.zeros(words + 2, np.int64)
    for at, n in counted.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n")).collect():  # a row per word
        total[at] = n
    return total[:words], int(total[-2]), int(total[-1])


def impacts(times: np.ndarray, size: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a word that occurs ``times`` times adds to a document of ``size`` terms, before its weight."""
    length = 75 + (25 * size * documents) // terms
    return (IMPACT * times) // (1000 * times + 12 * length)


class Best:
    """The k best documents of every item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.found = [np.empty(0, np.int64)] * 3  # item, document, score
        self.least = np.ones(items, np.int64)  # score that a document must reach

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per item and a column per document of ``ids``."""
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, doc, score = (np.concatenate(x) for x in zip(self.found, (item, ids[at], scores[item, at])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        self.found = [x[rank < self.k] for x in (item, doc, score)]


def vocabulary_tiles(weights: np.ndarray) -> list[slice]:
    """Cuts of the vocabulary within which no item's score can reach 2**53."""
    most = weights.max(axis=0, initial=0) * (IMPACT // 1000)
    tiles, start, total = [], 0, 0
    for i, value in enumerate(most.tolist()):
        if i > start and (total + value >= EXACT or i - start == VOCABULARY):
            tiles.append(slice(start, i))
            start, total = i, 0
        total += value
    return [*tiles, slice(start, len(most))]


def _scores(weights: np.ndarray, tiles: list[slice], block: list[np.ndarray], documents: int, terms: int):
    """Ids and scores of a block of documents, a tile at a time."""
    ids, sizes, ends, words, counts = block
    rows = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
    values = impacts(counts.astype(np.int64), sizes[rows], documents, terms) if len(rows) else counts
    for first in range(0, len(ids), TILE):
        last = min(first + TILE, len(ids))
        part = slice(ends[first - 1] if first else 0, ends[last - 1])
        dense = np.zeros((weights.shape[1], last - first))
        dense[words[part], rows[part] - first] = values[part]
        scores = np.zeros((len(weights), last - first), np.int64)
        for tile in tiles:
            scores += (weights[:, tile].astype(float) @ dense[tile]).astype(np.int64)
        yield ids[first:last], scores


def _rank_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    """item_id, doc_id and score of what may be among the best ``k`` of each of ``items``."""
    asked = list(term_hashes([text for _, text in items]))
    vocabulary = Vocabulary(np.concatenate(asked))
    counted = stored(_count_words(docs, vocabulary), "word-counts")
    holding, documents, terms = _statistics(counted, len(vocabulary.words))
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    used = np.flatnonzero(holding)  # a word in no document adds nothing
    weights = np.zeros((len(items), len(weight)), np.int64)
    for row, hashes in zip(weights, asked):
        for word, times in Counter(vocabulary.numbers(hashes).tolist()).items():
            row[word] = times * weight[word] if holding[word] else 0
    item_ids = np.array([item for item, _ in items], np.int64)
    tiles = vocabulary_tiles(weights) if len(used) else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for block in _blocks(batches):
            for ids, scores in _scores(weights, tiles, block, documents, terms):
                best.add(ids, scores)
        item, doc, score = best.found
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(item_ids[item]), pa.array(doc), pa.array(score)], names=["row", "item_id", "doc_id", "score"]
        )

    return counted.mapInArrow(run, "row long, item_id long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.  Rare terms, repeated terms and short documents raise a score,
    and documents without any term of the item aren't returned.  Null texts
    have no terms; rows without an id take no part.  Repeated documents are
    ranked as often as they occur, equal items once.
    """
    spark = docs.sparkSession
    ship_code(spark)
    text_batches(spark)
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("string"))
    asked = items.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull())
    rows = asked.select(F.col(item_key).cast("long"), F.col(item_text).cast("string")).distinct().toLocalIterator()
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while block := [(item, value.encode()) for item, value in islice(rows, ITEMS)]:
        order = Window.partitionBy("row").orderBy(F.col("score").desc(), "doc_id")
        ranked = _rank_block(docs, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
