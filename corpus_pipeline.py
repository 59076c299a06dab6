"""Build a training corpus from raw documents, one stage at a time.

Each stage takes what the one before it kept, is written as a table in the
shared folder and read again by the next, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import mixing, packing, quality, secret_scan, similarity
from tillwise.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near copies.

    Rows go by a hash of their id and text, so null and repeated ids lose nothing;
    rows equal in both are one document.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similarity.near_duplicates(rows, words=5, threshold="0.8", key="_row")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir`` and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
