"""Whitened components, shards and ranked documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np

from tillwise.llm import ranking, sharding, whitening


def test_refined_eigenvectors_of_clustered_values():
    """Four equal and two nearly equal eigenvalues, from a start in single precision."""
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(12) - 0.5 * turn.T @ turn)
    values = np.array([9, 7, 7, 7, 7, 5, 5 - 1e-9, 3, 2, 1, 1e-3, 0], np.longdouble)
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-14
    assert abs(abs(vectors[:, 5] @ turn[:, 5]) - 1) < 1e-9  # told apart from its neighbour
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def test_whitened_components_equal_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    vectors = [(rng.normal(size=6) * [5, 4, 3, 2, 1, 0.5] + 7).tolist() for _ in range(200)]
    vectors += [vectors[0]] * 5 + [[3.0, 4.0]]
    odd = [None, [float("nan")] * 6, [None] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    got = whitening.components_of(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")).toPandas()
    x = np.floor(256 * np.array([v + [0.0] * (6 - len(v)) for v in vectors])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    assert len(got) == 4 * len(x) and (got["n"] == n).all() and got["identity_error"].max() < 1e-12
    for i, rows in got.groupby("component"):
        rows = rows.sort_values("vec_id")
        expected = (x - sums / n) @ turn[:, i - 1] / np.sqrt(values[i - 1])
        sign = np.sign(expected @ rows["whitened"])
        assert np.abs(rows["whitened"] - sign * expected).max() < 1e-10
        assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(rows["explained"], values[i - 1] / values.sum())


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.components_of(spark.createDataFrame(rows, schema)).count() == 0
    line = whitening.components_of(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).collect()
    assert [(r.component, abs(round(r.whitened, 9)), r.explained) for r in line] == [(1, 1.0, 1.0)] * 2


def test_shards_are_even_and_gapless(spark, monkeypatch):
    """A source with two thirds of the rows, rows equal in everything, and very long texts."""
    monkeypatch.setattr(sharding, "BUCKETS", 16)
    monkeypatch.setattr(sharding, "BLOCK", 50)
    rng = np.random.default_rng(3)
    texts = ["é" * int(n) for n in rng.lognormal(4, 1, 1500)] + ["x" * 9000] * 3
    rows = [(i, t, "hot" if i % 3 else f"s{i % 20}", ("en", None)[i % 2], 1) for i, t in enumerate(texts)]
    rows += [(7, None, None, None, None)] * 9 + [(8, "same", "hot", "en", 1)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
    got = sharding.shard_documents(docs, shards=7).toPandas()
    data = [(t or "").encode() for _, t, *_ in rows]
    assert sorted(zip(got["doc_id"], got["size"], got["text_crc32"])) == sorted((r[0], len(d) + 16, zlib.crc32(d)) for r, d in zip(rows, data))
    sizes = got.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(7)) and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    few = sharding.shard_documents(docs.limit(2), shards=3).collect()
    assert len(few) == 2 and all(0 <= r.shard < 3 for r in few)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def _ranked(docs, items, k):
    """What the integer formula gives, document by document."""
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, whole = sum(size > 0 for size in sizes), sum(sizes)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for (doc, c), size in zip(counts, sizes):
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * size * n // whole)))
                for t in terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


def test_ranking_equals_brute_force(spark, monkeypatch):
    for name, value in (("TILE", 7), ("VOCABULARY", 5), ("ITEMS", 4)):
        monkeypatch.setattr(ranking, name, value)
    rng = np.random.default_rng(4)
    words = ["Über", "die", "DIE", "x1", "y", "z-z", "Ñu", "42", "a_b", "漢字", "rare"]
    texts = [" ".join(rng.choice(words[:10], int(n))) for n in rng.integers(0, 40, 120)]
    docs = [(i, t) for i, t in enumerate([*texts, *[texts[0]] * 30, None, "", "...", "rare " * 5000])]
    items = [(i, " ".join(rng.choice(words, 6))) for i in range(9)] + [(20, None), (21, "absent"), (22, ""), (23, "die " * 50)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = ranking.rank_documents(frame, asked, k=6)
    assert sorted(tuple(r) for r in got.collect()) == sorted(_ranked(docs, items, 6))
    assert ranking.rank_documents(frame.limit(0), asked).count() == 0
    assert ranking.rank_documents(frame, asked.limit(0)).count() == 0


def test_vocabulary_is_cut_before_sums_grow_inexact():
    tiles = ranking.vocabulary_tiles(np.array([[2**31, 2**32, 5, 2**33]]))
    assert tiles[0].start == 0 and tiles[-1].stop == 4 and len(tiles) > 1
