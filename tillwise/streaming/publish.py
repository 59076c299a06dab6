"""Idempotent, atomic per-batch publishing for ``foreachBatch`` sinks.

A micro-batch writes each of its outputs into a hidden folder first and then
renames it to ``batch=<id>``.  Readers that list the output (including a
downstream file-stream query) never see a half-written batch, because names
starting with ``_`` are ignored until the rename.  When a restarted query
replays a batch whose folder already exists, the write is skipped, so every
batch is published exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import discard, file_system, path_exists, reveal, write_hidden


def publish_batch(df: DataFrame, topic_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as batch ``batch_id`` of the folder topic; False if already published."""
    spark = df.sparkSession
    final = f"{topic_dir.rstrip('/')}/batch={batch_id}"
    if path_exists(spark, final):
        return False
    reveal(spark, write_hidden(df, topic_dir, partition_by), final)
    return True


def publish_topics(df: DataFrame, out_dir: str, batch_id: int, topics: list[str]) -> None:
    """Write ``df`` in one pass as batch ``batch_id`` of the folder topics that its ``topic`` column names."""
    spark = df.sparkSession
    finals = {topic: f"{out_dir.rstrip('/')}/{topic}/batch={batch_id}" for topic in topics}
    missing = {topic: final for topic, final in finals.items() if not path_exists(spark, final)}
    if not missing:
        return
    pending = write_hidden(df, out_dir, ("topic",))
    for topic, final in missing.items():
        for folder in (f"{pending}/topic={topic}", f"{out_dir.rstrip('/')}/{topic}"):  # absent without rows, or before the first batch
            fs, hpath = file_system(spark, folder)
            fs.mkdirs(hpath)
        reveal(spark, f"{pending}/topic={topic}", final)
    discard(spark, pending)


def published_batches(spark: SparkSession, topic_dir: str) -> list[int]:
    """Numbers of the batches in a folder topic, rising."""
    fs, folder = file_system(spark, topic_dir)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name[6:]) for name in names if re.fullmatch(r"batch=\d+", name))


def read_batch(spark: SparkSession, topic_dir: str, schema: str, batch_id: int) -> DataFrame:
    """One published batch; no rows if there is none of that number."""
    path = f"{topic_dir}/batch={batch_id}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def earlier_batches(spark: SparkSession, topic_dir: str, schema: str, before: int, start: int = 0) -> DataFrame:
    """All rows of the batches from ``start`` until just before ``before``, with their ``batch``."""
    schema = f"{schema}, batch bigint"
    if not path_exists(spark, topic_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(topic_dir).where(F.col("batch").between(start, before - 1))
