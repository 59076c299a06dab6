"""Pack tokenised documents into as few training sequences as possible.

Each document becomes its token ids and an end id; only documents longer than
a sequence are cut.  Pieces that fill a sequence are done.  The others are
packed best-fit decreasing in groups of bounded size, and every group's number
of sequences is held against a lower bound from dual-feasible functions.  A
group that reaches its bound is certified and keeps its full sequences; the
emptiest sequences of each group, more of them the larger its gap, give their
documents back.  Those meet the documents of other groups and are packed again,
in ever fewer groups of the same bounded size, until one group is left.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.words import encoded, text_batches
from tillwise.session import ship_code, stored

SEQUENCE = 4096
END_ID = 1
GROUP = 20_000  # pieces packed together
MEMO = 800_000  # words whose ids a worker remembers
MARK = "\x01"  # a word that hardly any text holds
JOINED = 2000  # words between marks in one call of the tokenizer
TOGETHER = 200  # texts whose new words are tokenised at once

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, uid long"
_PACKED = _PIECES + ", bucket long, sequence_id long, offset long, settled boolean"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# A word of plain letters and the punctuation after it.
PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")
PROBES = ("a", "Words", "l\u00e9ger,", "\u00c9T\u00c9.", "it;", "na\u00efvet\u00e9?!", "unbelievably:")
# Byte-level models read every byte as one character: printable ones as themselves, others as those from 256 on.
_ODD_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TEXT = {byte: 256 + i for i, byte in enumerate(_ODD_BYTES)}


class TokenIds:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words, and common words are looked up once.
    Plain words go straight to the tokenizer's model, their punctuation apart,
    if that gives the tokenizer's own ids for a few probes.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.memo: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        probes = [self.plain(*PLAIN.fullmatch(p).groups()) for p in PROBES]
        self.direct = probes == [ids.tobytes() for ids in self.encode(list(PROBES))]

    def __call__(self, texts: list[bytes]) -> Iterator[bytes]:
        split = [text.split() for text in texts]
        for first in range(0, len(split), TOGETHER):
            group = split[first : first + TOGETHER]
            new = set().union(*group).difference(self.memo)
            if len(self.memo) + len(new) > MEMO:
                self.memo.clear()
                self.parts.clear()
                new = set().union(*group)
            self.learn(list(new))
            for words in group:
                yield b"".join(map(self.memo.__getitem__, words))

    def plain(self, letters: str, marks: str) -> bytes:
        return self.part(letters.lower()) + (self.part(marks) if marks else b"")

    def part(self, text: str) -> bytes:
        """Ids of lower-case letters, or of punctuation."""
        ids = self.parts.get(text)
        if ids is None:
            readable = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_TEXT)
            ids = self.parts[text] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(readable)])
        return ids

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``; of those not plain, many at a time with a mark between them."""
        if self.direct:
            other = []
            for word in words:
                match = PLAIN.fullmatch(word.decode())
                if match:
                    self.memo[word] = self.plain(*match.groups())
                else:
                    other.append(word)
            words = other
        mark = self.encode([MARK])[0]
        alone = [w for w in words if len(mark) != 1 or MARK.encode() in w]
        for word, ids in zip(alone, self.encode([w.decode() for w in alone])):
            self.memo[word] = ids.tobytes()
        together = [w for w in words if w not in self.memo] if alone else words
        for i in range(0, len(together), JOINED):
            group = together[i : i + JOINED]
            ids = self.encode([f" {MARK} ".join(w.decode() for w in group)])[0]
            marks = np.flatnonzero(ids == mark[0]) * 4
            data, starts, ends = ids.tobytes(), [0, *(marks + 4).tolist()], [*marks.tolist(), 4 * len(ids)]
            self.memo.update(zip(group, (data[a:b] for a, b in zip(starts, ends)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4") for f in found]


def cut(ids: bytes, sequence: int) -> list[tuple[int, int, int]]:
    """Start, length and checksum of each piece of a document's ids."""
    step = 4 * sequence
    return [
        (at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at : at + step])) for at in range(0, len(ids), step)
    ]


def pieces(docs: DataFrame, tokenizer: str, sequence: int, key: str, text: str) -> DataFrame:
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(tokenizer)
        uid = TaskContext.get().partitionId() << 40
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32())] + [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "uid")])
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of(encoded(batch.column(1)))):
                for piece, (start, length, crc) in enumerate(cut(ids + end, sequence)):
                    rows.append((doc_id, piece, start, length, crc, uid))
                    uid += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, _PIECES)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the filled length of every bin."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    rooms = 0  # bit r is set if a bin has r free places
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_free[room].pop()
            if not by_free[room]:
                rooms ^= 1 << room
        else:
            at, room = len(free), capacity
            free.append(capacity)
        bins[i], offsets[i] = at, capacity - room
        left = room - size
        free[at] = left
        if left:
            by_free[left].append(at)
            rooms |= 1 << left
    return bins, offsets, capacity - np.array(free, np.int64)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, by two families of dual-feasible functions."""
    if not len(sizes):
        return 0
    counts = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    best = -(-int(total[-1]) // capacity)
    # Items above capacity - small count whole, those below small count nothing.
    small = np.arange(1, capacity // 2 + 1)
    huge = number[-1] - number[capacity - small]
    middle = total[capacity - small] - total[small - 1]
    best = max(best, int(np.max(huge - (-middle // capacity))))
    # Sizes rounded down to multiples of 1/k where they are not multiples of 1/(k+1).
    values = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * values
        exact = scaled % capacity == 0
        weight = np.where(exact, values * k, (scaled // capacity) * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int(np.dot(counts, weight)) // (k * capacity)))
    return best


def pack_group(group: pd.DataFrame, capacity: int, last: bool) -> pd.DataFrame:
    """Pack one group; pieces of released sequences come back as not settled."""
    group = group.sort_values(["length", "uid"], ascending=[False, True], ignore_index=True)
    sizes = group["length"].to_numpy(np.int64)
    bins, offsets, filled = best_fit_decreasing(sizes, capacity)
    released = np.zeros(len(filled), bool)
    if not last:
        gap = len(filled) - lower_bound(sizes, capacity)
        released[np.argsort(filled, kind="stable")[: min(1 + 4 * gap, max(1, len(filled) // 2))]] = True
        released &= filled < capacity
    group["sequence_id"] = bins
    group["offset"] = offsets
    group["settled"] = ~released[bins]
    return group


def _packing(capacity: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda group: pack_group(group, capacity, last)


def pack(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and offset.

    A null text is empty and still has its end id.  Repeated rows are packed
    as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_code(spark)
    text_batches(spark)
    cut_up = stored(pieces(docs, tokenizer or default_tokenizer(), sequence, key, text), "pieces")
    full = cut_up.where(F.col("length") == sequence).withColumns({"sequence_id": -1 - F.col("uid"), "offset": F.lit(0).cast("long")})
    items = cut_up.where(F.col("length") < sequence)
    groups = -(-items.count() // GROUP)
    done, level = full.drop("uid"), 0
    while groups:
        last = groups == 1
        packed = items.withColumn("bucket", F.pmod(F.xxhash64("uid", F.lit(level)), F.lit(groups)))
        packed = stored(
            packed.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "settled": F.lit(False)})
            .groupBy("bucket")
            .applyInPandas(_packing(sequence, last), _PACKED),
            "packed",
        )
        number = F.lit(level << 56) + F.col("bucket") * (1 << 20) + F.col("sequence_id")
        done = done.unionByName(packed.where("settled").withColumn("sequence_id", number).drop("uid", "bucket", "settled"))
        items = packed.where("NOT settled").select(*cut_up.columns)
        # At most half of a group's tokens come back, so the groups needed soon become few.
        groups = 0 if last else min(groups - 1, -(-items.count() // GROUP))
        level += 1
    return done


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"))
