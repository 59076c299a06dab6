"""Remove passages that occur more than once, by seeds and their extension.

A passage counts from ``WINDOW`` words on.  Every window of that length owns an
anchor: among the short word runs inside it, the one with the smallest hash
(winnowing).  Equal windows have equal anchors, so rows that share an anchor
are all that need comparing.  Each anchor travels with the windows it serves,
which reach as far to both sides as a match through the anchor can; the windows
found again elsewhere join to maximal repeats.

Equal surroundings of an anchor in one batch of documents make one row.  Where
a passage ends, the surroundings hold each document's own words, so a passage in
a third of all documents would still send a row for each of them to one task.
Common anchors are therefore looked for in a sample first.  Their windows are
dealt out one by one, by their own hash, except those that the sample holds
several times: these are repeats already and are marked where they stand.  The
sample decides only where windows are compared, not which ones are found.

Windows are judged on the input, and every place of a repeated window is
removed, the first included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.columns import with_row_key
from tillwise.llm.words import combine, encoded, hashed, text_batches, window_hashes
from tillwise.session import partitions_for, ship_code

WINDOW = 35
ANCHOR = 12  # words of a seed

HASH_BYTES = 6  # of a window; rows are compared only where their 8-byte anchors agree

SAMPLED = 16  # one document in so many is searched for common anchors
COMMON = 16  # places in the sample from which an anchor or window is common
MOST_ANCHORS, MOST_WINDOWS = 10_000, 100_000  # the most common ones, which every task knows

_SEEDS = "anchor long, windows binary, docs array<long>, starts array<int>"
_REPEATS = "doc_id long, begin int, end int"


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _packed(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The leading bytes of each row's hashes."""
    data = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    ends = (HASH_BYTES * np.append(0, np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _unpacked(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of ``rows`` and how many each row has."""
    data = np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(data), 8), np.uint8)
    hashes[:, :HASH_BYTES] = data
    return hashes.view("<u8").ravel(), pc.binary_length(rows).to_numpy() // HASH_BYTES


def _take_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass(frozen=True)
class Common:
    """Ascending hashes of common anchors, and of windows known to be repeated."""

    anchors: np.ndarray
    windows: np.ndarray


NONE = Common(np.empty(0, np.uint64), np.empty(0, np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which ascends."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _anchored(texts: list[bytes], window: int, anchor: int) -> Iterator[tuple]:
    """Runs of consecutive windows of one text with the same anchor, some texts at a time.

    Yields the first text, the bounds of the texts, the text of every word, all
    windows, and of each run its first window, its size and its anchor.
    """
    span = window - anchor + 1  # seeds in a window
    for first, bounds, (words,) in hashed(texts):
        windows = window_hashes(words, window)
        count = len(windows)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = owner[:count] == owner[window - 1 :][:count] if count else np.empty(0, bool)
        if not inside.any():
            continue
        seeds = window_hashes(words, anchor)
        best = np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(axis=1)[:count] + np.arange(count)
        valid = np.flatnonzero(inside)
        new = np.ones(len(valid), bool)
        new[1:] = (best[valid][1:] != best[valid][:-1]) | (np.diff(valid) != 1) | (owner[valid][1:] != owner[valid][:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(valid)))
        heads = valid[heads]
        yield first, bounds, owner, windows, heads, sizes, seeds[best[heads]]


def seeds_of(ids: np.ndarray, texts: list[bytes], window: int, anchor: int, common: Common = NONE) -> Iterator[pa.RecordBatch]:
    """Rows of anchor, its windows, and every document and start with that surrounding.

    Windows of a common anchor have rows of their own, and none if known to be repeated.
    """
    for first, bounds, owner, windows, heads, sizes, anchors in _anchored(texts, window, anchor):
        hot = _among(anchors, common.anchors)
        if hot.any():
            single, by = _take_ranges(heads[hot], sizes[hot]), np.repeat(anchors[hot], sizes[hot])
            open_ = ~_among(windows[single], common.windows)
            single, by = single[open_], by[open_]
            heads = np.append(heads[~hot], single)
            sizes = np.append(sizes[~hot], np.ones(len(single), np.int64))
            anchors = np.append(anchors[~hot], combine(by, windows[single]))
            if not len(heads):
                continue
        same = combine(combine(windows[heads], windows[heads + sizes - 1]), sizes.astype(np.uint64))
        order = np.argsort(same, kind="stable")
        leads = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
        one = order[leads]  # one example of each surrounding
        members = np.append(leads, len(order))
        doc = owner[heads]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors[one].view(np.int64)),
                _packed(windows[_take_ranges(heads[one], sizes[one])], sizes[one]),
                _lists(ids[first + doc[order]], members, pa.int64()),
                _lists((heads - bounds[doc])[order], members, pa.int32()),
            ],
            names=["anchor", "windows", "docs", "starts"],
        )


def known_repeats(ids: np.ndarray, texts: list[bytes], window: int, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches made of the windows in ``known``."""
    for first, bounds, (words,) in hashed(texts):
        windows = window_hashes(words, window)
        at = np.flatnonzero(_among(windows, known))
        doc = np.searchsorted(bounds, at, side="right") - 1
        inside = at + window <= bounds[doc + 1]
        at, doc = at[inside], doc[inside]
        if not len(at):
            continue
        new = np.append(True, (np.diff(at) != 1) | (np.diff(doc) != 0))
        last = np.append(new[1:], True)
        begins, ends = at[new] - bounds[doc[new]], at[last] - bounds[doc[last]] + window
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[first + doc[new]]), pa.array(begins.astype(np.int32)), pa.array(ends.astype(np.int32))],
            names=["doc_id", "begin", "end"],
        )


def _extended(table: pa.Table, window: int) -> pa.RecordBatch:
    """Maximal repeated stretches of every row; all rows of an anchor are in ``table``."""
    column = lambda name: table[name].combine_chunks()
    docs, (windows, sizes) = column("docs"), _unpacked(column("windows"))
    copies = np.diff(docs.offsets.to_numpy())
    windows = combine(np.repeat(column("anchor").to_numpy().view(np.uint64), sizes), windows)
    _, key = np.unique(windows, return_inverse=True)
    places = np.bincount(key, weights=np.repeat(copies, sizes))
    again = places[key] > 1
    # Runs of repeated windows within a row.
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = _take_ranges(np.zeros(len(sizes), np.int64), sizes)
    begins = again & np.append(True, ~again[:-1] | (row[1:] != row[:-1]))
    ends = again & np.append(~again[1:] | (row[1:] != row[:-1]), True)
    rows, begins, ends = row[begins], at[begins], at[ends] + window
    # One stretch for every document of the row.
    pick = _take_ranges(docs.offsets.to_numpy()[:-1][rows] - docs.offsets[0].as_py(), copies[rows])
    starts = column("starts").flatten().to_numpy()[pick]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(docs.flatten().to_numpy()[pick]),
            pa.array((starts + np.repeat(begins, copies[rows])).astype(np.int32)),
            pa.array((starts + np.repeat(ends, copies[rows])).astype(np.int32)),
        ],
        names=["doc_id", "begin", "end"],
    )


def common_passages(texts: DataFrame, window: int, anchor: int) -> Common:
    """The most common anchors in a sample of ``texts`` (doc_id, text), and their repeated windows."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)

    def most_common(anchors: np.ndarray | None, most: int) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for *_, windows, heads, sizes, found in _anchored(encoded(batch.column(1)), window, anchor):
                    if anchors is not None:
                        hot = _among(found, anchors)
                        found = windows[_take_ranges(heads[hot], sizes[hot])]
                    values, places = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(places)], names=["hash", "n"])

        counts = sample.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        top = counts.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "hash").limit(most)
        return np.sort(top.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))

    anchors = most_common(None, MOST_ANCHORS)
    return Common(anchors, most_common(anchors, MOST_WINDOWS)) if len(anchors) else NONE


def seeds(texts: DataFrame, window: int, anchor: int, common: Common) -> DataFrame:
    """The rows of ``texts`` (doc_id, text) to compare; those with equal anchors belong together."""

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from seeds_of(batch.column(0).to_numpy(), encoded(batch.column(1)), window, anchor, common)

    return texts.mapInArrow(seed, _SEEDS)


def repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of words (doc_id, begin, end) made of windows that occur elsewhere too."""
    ship_code(docs.sparkSession)
    text_batches(docs.sparkSession)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            anchors = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if whole:  # the last anchor may go on in the next batch
                yield _extended(held.slice(0, whole), window)
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _extended(held, window)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from known_repeats(batch.column(0).to_numpy(), encoded(batch.column(1)), window, common.windows)

    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id IS NOT NULL")
    common = common_passages(texts, window, anchor)
    compared = seeds(texts, window, anchor, common).repartition(partitions_for(docs), "anchor")
    found = compared.sortWithinPartitions("anchor").mapInArrow(extend, _REPEATS)
    return found.unionByName(texts.mapInArrow(mark, _REPEATS)) if len(common.windows) else found


def without_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_words, n_removed and the kept words joined by one space.

    Null texts have no words.  Repeated and null ids are documents of their
    own, row by row.
    """
    docs, _ = with_row_key(docs, key, text)
    found = repeats(docs, window, key="row", text="text").groupBy(F.col("doc_id").alias("row")).agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")
    )  # at most one pair for each word of the document, and of rows equal to it

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for data, begins, ends in zip(encoded(batch.column(1)), batch.column(2), batch.column(3)):
                words = data.split()
                counts.append(len(words))
                if begins.is_valid:
                    depth = np.bincount(begins.values.to_numpy(), minlength=len(words) + 1)
                    depth -= np.bincount(ends.values.to_numpy(), minlength=len(words) + 1)
                    stay = np.cumsum(depth)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(stay)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = docs.join(found, "row", "left").select("doc_id", "text", "begins", "ends")
    return joined.mapInArrow(rest, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the others."""
    rest = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
