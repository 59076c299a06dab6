"""Whiten embeddings: project them on principal components of equal variance.

Components count as whole numbers, so the covariance is exact however many
vectors there are: tasks centre the distinct vectors at the nearest whole mean
and multiply them, Spark adds the products up, and the driver takes off what
the rounding of the mean left.

The eigenvectors start in single precision and are corrected by Ogita and
Aishima's iteration, a few matrix products in extended precision per step.
Eigenvalues too close for it to tell apart form a cluster: its vectors are
turned by the eigenvectors of the small matrix that they span, taken relative
to the cluster's own middle, before the next step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import ship_code, stored

SCALE = 256.0
BATCH = 4096  # vectors multiplied at once
STEPS = 20  # corrections at most; three or four are usual
NO_VARIANCE = 1e-15  # share of the whole variance that counts as none


def clusters(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of sorted ``values`` whose neighbours lie at most ``gap`` apart."""
    edges = [0, *(np.flatnonzero(np.abs(np.diff(values)) > gap) + 1), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric ``matrix`` in its own precision.

    ``vectors`` are approximate eigenvectors, such as those of the matrix in
    single precision.
    """
    size, eps = len(matrix), np.finfo(matrix.dtype).eps
    norm = np.sqrt((matrix**2).sum())
    x = vectors.astype(matrix.dtype)
    last = np.inf
    for _ in range(STEPS):
        off = np.eye(size, dtype=matrix.dtype) - x.T @ x
        spread = x.T @ matrix @ x
        values = np.diag(spread) / (1 - np.diag(off))
        order = np.argsort(-values, kind="stable")
        x, values, off, spread = x[:, order], values[order], off[np.ix_(order, order)], spread[np.ix_(order, order)]
        wrong = np.sqrt(((spread - np.diag(values)) ** 2).sum()) + norm * np.sqrt((off**2).sum())
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= 2 * wrong
        change = np.where(close, off / 2, (spread + values[None, :] * off) / np.where(close, 1, gaps))
        x = x + x @ change
        for part in clusters(values, 2 * wrong):
            if part.stop - part.start > 1:
                x[:, part] = _turned(matrix, x[:, part])
        size_of_change = np.abs(change).max()
        if size_of_change <= 4 * eps or (size_of_change < 1e-12 and size_of_change >= last / 2):
            break
        last = size_of_change
    values = np.einsum("ij,ij->j", x, matrix @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))


def _turned(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The vectors of a cluster turned onto the eigenvectors within their span."""
    inner = x.T @ matrix @ x
    middle = np.trace(inner) / len(inner)
    # Relative to the middle the entries are small, so double precision tells them apart.
    inner = inner - middle * (x.T @ x)
    turn = np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1].astype(x.dtype)
    return x @ (1.5 * turn - turn @ (turn.T @ turn) / 2)  # orthogonal in full precision


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors gave: their number, sums, variances and components."""

    count: int
    sums: list[int]  # per dimension
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # a column each
    trace: float  # the whole variance

    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def whole_numbers(vector: Column, scale: float = SCALE) -> Column:
    """floor(scale * x) for every x; null if an entry is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(vectors: DataFrame, size: int, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The matrices that ``of_batch`` makes of all batches of ``vectors``, added up entry by entry."""
    exact = kind.startswith("decimal")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(matrix_of(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            flat = total.reshape(-1).tolist()
            values = pa.array([Decimal(int(v)) for v in flat], pa.decimal128(38, 0)) if exact else pa.array(flat, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), values], names=["at", "value"])

    rows = vectors.select("x").mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    values = [v for _, v in sorted(rows)]  # as many as the matrix has entries
    return np.array([int(v) for v in values] if exact else values, object if exact else float).reshape(-1, size)


def exact_products(middle: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Gives, for a batch of whole vectors, the sum of the outer products of their distances from ``middle``."""

    def run(x: np.ndarray) -> np.ndarray:
        centred = x - middle
        if float(np.abs(centred).max()) ** 2 * len(x) < 2**53:
            return (centred.T.astype(float) @ centred.astype(float)).astype(np.int64).astype(object)
        return centred.astype(object).T @ centred.astype(object)

    return run


def fit(distinct: DataFrame, size: int) -> Whitening | None:
    """Whitening of the vectors ``x`` (equally long lists of whole numbers); None without rows."""
    count = distinct.count()
    if not count:
        return None
    sums = summed(distinct, size, lambda x: x.sum(axis=0).astype(object), "decimal(38,0)")[0]
    middle = np.array([(2 * s + count) // (2 * count) for s in sums], np.int64)
    products = summed(distinct, size, exact_products(middle), "decimal(38,0)")
    rest = sums - count * middle.astype(object)
    exact = count * products - np.outer(rest, rest)  # the covariance times count squared
    covariance = np.array([[np.longdouble(v) / count / count for v in row] for row in exact.tolist()], np.longdouble)
    start = np.linalg.eigh(covariance.astype(np.float32))[1]
    variances, components = refine(covariance, start)
    trace = np.trace(covariance)
    some = variances > NO_VARIANCE * trace
    return Whitening(count, sums.tolist(), variances[some].astype(float), components[:, some].astype(float), float(trace))


def identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    """Largest entry by which the covariance of the whitened ``distinct`` vectors misses the identity."""
    mean, turn = np.array([s / whitening.count for s in whitening.sums]), whitening.projection()

    def run(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ turn
        return white.T @ white

    size = turn.shape[1]
    return float(np.abs(summed(distinct, size, run, "double") / whitening.count - np.eye(size)).max()) if size else 0.0


def prepared(vectors: DataFrame, key: str, vector: str, scale: float) -> tuple[DataFrame, DataFrame, int]:
    """Rows (key, x), the distinct x alone, and their length."""
    rows = vectors.select(F.col(key), whole_numbers(F.col(vector), scale).alias("x")).where("x IS NOT NULL")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), size)), 1, size) if size else F.col("x")
    rows = rows.withColumn("x", filled)
    return rows, stored(rows.select("x").distinct(), "distinct-vectors"), size


def whiten(rows: DataFrame, whitening: Whitening, key: str, components: int | None = None) -> DataFrame:
    """Add ``whitened``, the first ``components`` whitened coordinates (all by default), to rows (key, x)."""
    mean, turn = np.array([s / whitening.count for s in whitening.sums]), whitening.projection()[:, :components]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            white = (matrix_of(batch.column(1)) - mean) @ turn
            lists = pa.ListArray.from_arrays(
                np.arange(0, white.size + 1, turn.shape[1], dtype=np.int32) if turn.shape[1] else np.zeros(len(white) + 1, np.int32),
                white.reshape(-1),
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=[key, "x", "whitened"])

    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, x array<bigint>, whitened array<double>"
    return rows.select(key, "x").mapInArrow(run, schema)


def components_of(
    vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding", scale: float = SCALE
) -> DataFrame:
    """Every vector's first whitened coordinates, a row each, with measures of the fit.

    Vectors count as floor(scale * x).  Those that are null or hold null or
    non-finite entries are left out, shorter ones are filled up with zeros, and
    equal ones count once in the fit but are all returned.  Components without
    variance don't exist, so a single distinct vector has none.  ``deviation``
    is null beyond 64 bits.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH))
    schema = (
        f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    rows, distinct, size = prepared(vectors, key, vector, scale)
    found = fit(distinct, size) if size else None
    if found is None or not len(found.variances):
        return spark.createDataFrame([], schema)
    # (n x - S)^2 summed over dimensions, in terms that fit in 64 bits each.
    n, sums = Decimal(found.count), F.array(*[F.lit(s).cast("long") for s in found.sums])
    add = lambda a, v: a + v
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda a, v: a + v * v)
    crossed = F.aggregate(F.zip_with("x", sums, lambda v, s: v * s), F.lit(0).cast("long"), add)
    whole = lambda value: F.lit(Decimal(value)).cast("decimal(38,0)")
    deviation = (
        whole(n * n) * squares.cast("decimal(19,0)") - whole(2 * n) * crossed.cast("decimal(19,0)") + whole(sum(s * s for s in found.sums))
    )
    explained = F.array(*[F.lit(float(v / found.trace)) for v in found.variances[:components]])
    white = whiten(rows, found, key, components).withColumn("deviation", deviation.try_cast("long"))
    return white.select(key, "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        key, (F.col("_at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(identity_error(distinct, found)).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four whitened components of every embedding."""
    return components_of(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
