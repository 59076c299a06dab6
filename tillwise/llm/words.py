"""Vectorised hashing of the words of a text, shared by the text operators.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Hashes are 64-bit, depend only on the word's
bytes, and are the same on every worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_U = np.uint64
_PIECE = 1 << 19  # bytes hashed at once, which bounds the working memory


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-dependent hash of two hash arrays."""
    x = a * _U(0x9E3779B97F4A7C15) + (b ^ (b >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(29))) * _U(0xFF51AFD7ED558CCD)
    return x ^ (x >> _U(32))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BYTE[_SPACE] = 0
_BASE = _U(0x5851F42D4C957F2D)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, dtype=_U)
    powers[0] = 1
    return np.cumprod(powers, dtype=_U)


_POWERS = _powers(4096)


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of ``data`` (bytes as uint8)."""
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(_SPACE[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def _hash_piece(data: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start byte and hash of every word, and hashes of its first n bytes for each n."""
    starts, ends = spans(data)
    if not len(starts):
        return starts, [np.empty(0, _U) for _ in (0, *prefixes)]
    lead = starts[0]
    at = np.arange(lead, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int(at.max()) + 1
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    parts = _BYTE[data[lead:]] * powers[at]
    sizes = (ends - starts).astype(_U)
    hashes = [mix(np.add.reduceat(parts, starts - lead) + sizes * _U(0xA24BAED4963EE407))]
    for n in prefixes:
        hashes.append(mix(np.add.reduceat(np.where(at < n, parts, _U(0)), starts - lead) + _U(n)))
    return starts, hashes


def _pieces(data: np.ndarray):
    """``data`` cut between words into pieces of about the working size."""
    start = 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield start, data[start:end]
        start = end


def hashed(texts: list[bytes], prefixes: tuple[int, ...] = ()):
    """Word hashes of many UTF-8 texts, some texts at a time.

    Yields (first text, bounds, hashes): the words of text ``first + i`` are
    ``hashes[0][bounds[i]:bounds[i + 1]]``; ``hashes[1:]`` hold, in the same
    places, the hashes of each word's first n bytes for each n of ``prefixes``.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < _PIECE):
            size += len(texts[last]) + 1
            last += 1
        group = texts[first:last]
        data = np.frombuffer(b" ".join(group), np.uint8)
        found = [(start + starts, hashes) for start, piece in _pieces(data) for starts, hashes in [_hash_piece(piece, prefixes)]]
        if not found:
            found = [(np.empty(0, np.int64), [np.empty(0, _U) for _ in (0, *prefixes)])]
        starts = np.concatenate([x for x, _ in found])
        hashes = [np.concatenate([x[i] for _, x in found]) for i in range(1 + len(prefixes))]
        ends = np.cumsum([len(text) + 1 for text in group])
        yield first, np.concatenate([[0], np.searchsorted(starts, ends)]), hashes
        first = last


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by its first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, _U)
    power, width, done, result = words, 1, 0, None
    while True:  # windows of 1, 2, 4, ... words make up any size
        if size & width:
            piece = power[done : done + count]
            result = piece if result is None else combine(result, piece)
            done += width
        if 2 * width > size:
            return result
        power = combine(power[:-width], power[width:])
        width *= 2


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers small batches, since a text can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def encoded(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; nulls are empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
