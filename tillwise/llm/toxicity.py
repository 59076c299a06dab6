"""Score texts for toxicity from confirmed examples and unlabelled text.

Only positive labels are trusted; the others serve to estimate how common toxic
text is.  Documents without a label hold toxic ones too, so the classifier minimises the non-negative positive-unlabelled risk: the loss
of the positives, plus the loss of calling unlabelled text clean, corrected by
the share of toxic text (the class prior) that must be in it, and never below
zero.  The loss is the score's distance from the label: a loss without an upper
bound would let the correction grow without end.

Features are whole words and their first bytes, which catch inflected forms,
weighted by the logarithm of their count in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.words import encoded, hashed, text_batches
from tillwise.session import ship_code

PREFIXES = (4, 5, 6, 7)
BITS = 20
SAMPLE = 4000  # labelled rows, and documents without a label, that a model is trained on at most
PRIOR = 0.1  # assumed share of toxic text where the labels name only toxic documents
TOXIC_FROM = 0.3
EXCESS = 2  # standard deviations by which a feature must be commoner in toxic texts than in others

_U = np.uint64


def _features(hashes: list[np.ndarray]) -> np.ndarray:
    """One row per word: the features of the word and of its prefixes."""
    return np.stack([(h ^ _U(i * 0x9E3779B9)) >> _U(64 - BITS) for i, h in enumerate(hashes)], axis=1).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Weights of the features that matter; others weigh nothing."""

    features: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        place = np.full(1 << BITS, -1, np.int64)
        place[self.features] = np.arange(len(self.features))
        sums = np.full(len(texts), self.offset)
        for first, bounds, hashes in hashed([t.lower() for t in texts], PREFIXES):
            found = place[_features(hashes)]
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            word, column = np.nonzero(found >= 0)
            pairs, counts = np.unique(owner[word] * len(self.features) + found[word, column], return_counts=True)
            if len(pairs):
                doc, feature = np.divmod(pairs, len(self.features))
                sums[first : first + len(bounds) - 1] += np.bincount(
                    doc, weights=np.log1p(counts) * self.weights[feature], minlength=len(bounds) - 1
                )
        return _sigmoid(sums)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Rows:
    """Sparse rows of feature values."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n), [len(f) for f, _ in rows])
        self.feature = np.concatenate([f for f, _ in rows]) if rows else np.empty(0, np.int64)
        self.value = np.concatenate([v for _, v in rows]) if rows else np.empty(0)

    def only(self, place: np.ndarray) -> _Rows:
        result, at = _Rows([]), place[self.feature]
        result.n, result.row, result.feature, result.value = self.n, self.row[at >= 0], at[at >= 0], self.value[at >= 0]
        return result

    def totals(self, size: int) -> np.ndarray:
        return np.bincount(self.feature, weights=self.value, minlength=size)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=self.value * weights[self.feature], minlength=self.n)

    def gradient(self, slopes: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.feature, weights=self.value * slopes[self.row], minlength=size)


def fit(
    confirmed: list[tuple[np.ndarray, np.ndarray]],
    others: list[tuple[np.ndarray, np.ndarray]],
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
) -> Model:
    """Train on feature rows of confirmed and of unlabelled text, a share ``prior`` of which is toxic.

    Without a confirmed row every text scores near zero.
    """
    positive, unlabelled = _Rows(confirmed), _Rows(others)
    if not positive.n:
        return Model(np.empty(0, np.int64), np.empty(0), -6.0)
    # Keep what several toxic texts share, more often than chance would have it,
    # and unlabelled text has half as much of.
    size = 1 << BITS
    seen = np.bincount(positive.feature, minlength=size)
    lift = positive.totals(size) / positive.n >= 2 * unlabelled.totals(size) / unlabelled.n
    usual = (np.bincount(unlabelled.feature, minlength=size) + 1) / (unlabelled.n + 1)
    spread = np.sqrt(positive.n * usual * (1 - np.minimum(usual, 0.999)))
    kept = np.flatnonzero((seen >= 3) & lift & (seen - positive.n * usual >= EXCESS * spread))
    place = np.full(size, -1, np.int64)
    place[kept] = np.arange(len(kept))
    positive, unlabelled = positive.only(place), unlabelled.only(place)

    n = len(kept)
    weights = np.append(np.zeros(n), -2.0)
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        zp, zu = positive.scores(weights[:n]) + weights[n], unlabelled.scores(weights[:n]) + weights[n]
        zp, zu = _sigmoid(zp), _sigmoid(zu)
        called_clean = zu.mean() - prior * zp.mean()
        of_positive = -prior * zp * (1 - zp) / positive.n  # the correction's slope
        of_unlabelled = zu * (1 - zu) / unlabelled.n
        if called_clean >= 0:
            of_positive = 2 * of_positive  # calling a positive clean costs as much
        else:  # a negative risk is overfitting: step back
            of_positive, of_unlabelled = -of_positive, -of_unlabelled
        slope = np.append(
            positive.gradient(of_positive, n) + unlabelled.gradient(of_unlabelled, n) + 1e-4 * weights[:n],
            of_positive.sum() + of_unlabelled.sum(),
        )
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(kept, weights[:n], float(weights[n]))


def train(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", prior: float | None = None
) -> Model:
    """A model from the toxic texts of ``labels`` (key, toxic) and from documents without a label.

    At most ``sample`` of each are used, chosen by a hash of their id; a null
    label is none.  ``prior`` is the share of toxic text among documents without
    a label: by default that among the labels, or ``PRIOR`` if all are toxic.
    If every document has a label, all serve as unlabelled text.
    """
    spark = docs.sparkSession
    ship_code(spark)
    text_batches(spark)
    first = lambda rows: rows.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    known = labels.select(F.col(key).alias("_id"), F.col("toxic").cast("int").alias("toxic")).where(
        "toxic IS NOT NULL AND _id IS NOT NULL"
    )
    labelled = first(known)
    if prior is None:
        share = labelled.agg(F.avg(F.when(F.col("toxic") == 1, 1.0).otherwise(0.0))).first()[0]
        prior = share if share and share < 1 else PRIOR
    others = docs.select(F.col(key).alias("_id")).where("_id IS NOT NULL").join(known, "_id", "left_anti")
    if others.isEmpty():
        others = known.select("_id")
    chosen = labelled.where("toxic = 1").unionByName(first(others.distinct()).withColumn("toxic", F.lit(0)))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(chosen), F.col("_key") == F.col("_id")
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, counts = [], []
            for _, bounds, hashes in hashed([t.lower() for t in encoded(batch.column(1))], PREFIXES):
                found = _features(hashes)
                for start, end in zip(bounds[:-1], bounds[1:]):
                    kinds, times = np.unique(found[start:end], return_counts=True)
                    features.append(kinds.astype(np.int32))
                    counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(features, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["id", "toxic", "features", "counts"],
            )

    found = rows.select(F.col("_key").cast("long"), "text", "toxic").mapInArrow(
        describe, "id long, toxic int, features array<int>, counts array<int>"
    )
    table = found.toArrow().sort_by([("id", "ascending"), ("toxic", "ascending")])
    lists = lambda name: [np.asarray(x.values) for x in table[name]]
    data = [(f.astype(np.int64), np.log1p(c)) for f, c in zip(lists("features"), lists("counts"))]
    toxic = table["toxic"].to_pylist()
    return fit([x for x, t in zip(data, toxic) if t], [x for x, t in zip(data, toxic) if not t], prior)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key and score from 0 to 1; null texts count as empty."""
    ship_code(docs.sparkSession)
    text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(encoded(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
