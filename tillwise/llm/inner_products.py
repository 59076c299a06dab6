"""Exact search for the largest inner products.

Vectors are sorted by length, longest first, and dealt to blocks.  By
Cauchy-Schwarz no vector scores more than the product of the two lengths, so a
query that already has its k results goes only to blocks with vectors long
enough to beat the k-th.  Inside a block vectors are rotated (by the singular
vectors of all of them) so that the first coordinates carry most of the length:
their partial sum plus the product of the remaining lengths bounds the score.
One matrix product gives the partial sums of many pairs, and only pairs whose
bound reaches the k-th are scored in full, in whole numbers.

Queries meet copies of the longest vectors first, to start with a high k-th
score.  Blocks stay where they are while the queries stream past them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.sharding import numbered
from tillwise.llm.whitening import exact_products, matrix_of, summed, whole_numbers
from tillwise.session import ship_code, stored

BLOCK = 8192  # vectors in a block
LONGEST = 2048  # vectors that every query meets first
QUERIES = 8192  # queries that meet them in one task
LEAD = 0.9  # share of the squared lengths in the coordinates of the partial sum
STEP = 1024  # vectors, and queries, compared at once

_FOUND = "query_id long, vec_id long, score long"


class Best:
    """The k best results of each query so far; ties go to the smaller id."""

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.k, self.least = k, least.copy()  # score that a new result must reach
        self.query, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.query, self.id, self.score = (x[rank < self.k] for x in (query, ids, score))


class Block:
    """Vectors, longest first, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, lead: int) -> None:
        order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=1), kind="stable")
        self.ids, self.vectors, self.rotation, self.lead = ids[order], vectors[order], rotation, lead
        self.lengths, self.first, self.rest = self.turned(self.vectors)

    def turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths, first coordinates after the rotation, and the lengths of the others."""
        turned = vectors @ self.rotation
        return np.linalg.norm(turned, axis=1), turned[:, : self.lead], np.linalg.norm(turned[:, self.lead :], axis=1)

    def search(self, best: Best, query_ids: np.ndarray, queries: np.ndarray) -> None:
        """Add to ``best`` what this block has for ``queries``."""
        length, first, rest = self.turned(queries)
        slack = 1e-9 * (1 + length * self.lengths[0])  # rounding of the bounds
        for i in range(0, len(self.ids), STEP):
            open_ = np.flatnonzero(length * self.lengths[i] + slack >= best.least)
            if not len(open_):
                return
            part = slice(i, i + STEP)
            bound = first[open_] @ self.first[part].T
            bound += np.outer(rest[open_], self.rest[part])
            q, v = np.nonzero(bound >= (best.least - slack)[open_, None])
            q, v = open_[q], v + i
            other = query_ids[q] != self.ids[v]
            q, v = q[other], v[other]
            score = np.empty(len(q), np.int64)
            for j in range(0, len(q), 1 << 16):
                x = slice(j, j + (1 << 16))
                score[x] = np.einsum("ij,ij->i", queries[q[x]], self.vectors[v[x]])
            good = score >= best.least[q]
            best.add(q[good], self.ids[v[good]], score[good])


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` cut where the block or the kind of row changes."""
    block, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero((np.diff(block) != 0) | np.diff(query)) + 1
    for a, b in zip([0, *edges], [*edges, len(block)]):
        yield batch.slice(a, b - a)


def _search(vectors: DataFrame, queries: DataFrame, blocks: int, k: int, rotation: np.ndarray, lead: int) -> DataFrame:
    """What ``queries`` (block, id, x, least) find among the ``vectors`` (block, id, x) of their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_block, found, block = None, [], None
        for batch in (part for whole in batches if whole.num_rows for part in _runs(whole)):
            ids, x = batch.column(2).to_numpy(), matrix_of(batch.column(3))
            if batch.column(0)[0].as_py() != of_block:
                of_block, found, block = batch.column(0)[0].as_py(), [], None
            if not batch.column(1)[0].as_py():
                found.append((ids, x))
                continue
            if found:
                block, found = Block(*map(np.concatenate, zip(*found)), rotation, lead), []
            if block is None:
                continue
            best = Best(batch.column(4).to_numpy(), k)
            block.search(best, ids, x)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.id), pa.array(best.score)], names=["query_id", "vec_id", "score"])

    columns = ("block", "is_query", "id", "x", "least")
    vectors = vectors.withColumns({"is_query": F.lit(False), "least": F.lit(0.0)}).select(*columns)
    rows = vectors.unionByName(queries.withColumn("is_query", F.lit(True)).select(*columns))
    return rows.repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "is_query").mapInArrow(run, _FOUND)


def top_products(vectors: DataFrame, is_query: str, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the largest inner products for every query row.

    Components count as floor(scale * x).  ``is_query`` is a condition on the
    columns of ``vectors``; a query never finds its own id.  Null ids, null
    vectors and vectors with null or non-finite components take no part;
    shorter vectors are filled up with zeros.  Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller id.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(STEP))
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"), whole_numbers(F.col(vector), scale).alias("x")
    ).where("x IS NOT NULL")
    size, count, n_queries = rows.agg(F.max(F.size("x")), F.count("*"), F.count_if("asks")).first()
    if not n_queries or not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    filled = F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    rows = stored(rows.withColumn("x", filled).withColumn("shortness", -length), "vectors")
    rows = numbered(rows, ["shortness", "id"], "place")

    moments = summed(rows, size, exact_products(np.zeros(size, np.int64)), "decimal(38,0)").astype(float)
    rotation, energy, _ = np.linalg.svd(moments)
    lead = 1 + int(np.searchsorted(np.cumsum(energy), LEAD * energy.sum()))

    # Every group of queries meets its own copy of the longest vectors, for a first k-th score.
    groups, blocks = -(-n_queries // QUERIES), -(-count // BLOCK)
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    asked = rows.where("asks")
    longest = rows.where(F.col("place") < LONGEST).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    first = _search(longest, asked.select("id", "x", group.alias("block"), F.lit(float("-inf")).alias("least")), groups, k, rotation, lead)
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))

    of_block = F.floor(F.col("place") / BLOCK)
    lengths = rows.groupBy(of_block.alias("block")).agg(-F.min("shortness") * (1 + 1e-9) + 1e-9)
    lengths = lengths.toDF("block", "longest")  # a row per block
    asked = asked.join(kth, asked["id"] == kth["query_id"], "left").select(
        "id", "x", "shortness", F.coalesce("least", F.lit(float("-inf"))).alias("least"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )
    asked = asked.join(lengths, "block").where(-F.col("shortness") * F.col("longest") >= F.col("least"))
    results = _search(rows.withColumn("block", of_block), asked, blocks, k, rotation, lead)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return top_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 20 = 0")
