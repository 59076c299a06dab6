"""Decoded topic tables, the quarantine table and published topics.

A run of a checkout job reads the dumped logs once, decodes each topic
strictly and stores the result; every later step reads those stored tables.
Storing at topic boundaries cuts the lineage (a lost executor recomputes from
the stored table, not from the raw log) and mirrors the topics the programs
publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import key_text
from tillwise.session import path_exists, stored, write_table
from tillwise.settings import TopicSpec
from tillwise.sources import decode
from tillwise.sources.logs import distinct_records, read_log

TYPED_TAIL = ["log_partition", "log_offset", "ts", "appended_at"]
REJECT_COLUMNS = ["topic", "log_partition", "log_offset", "record_key", "value", "ts", "reason"]
REJECT_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, record_key binary, value binary, ts timestamp, reason string"
)


QUARANTINE = "quarantine"
FAIL = "fail"


def decode_topic(records: DataFrame, spec: TopicSpec, on_invalid: str = QUARANTINE) -> DataFrame:
    """Decoded records with ``status``.

    The raw ``value`` is kept for invalid records and for those with a null
    key, value or field, which later steps may set aside.

    ``on_invalid`` is ``quarantine`` (invalid records are kept aside with
    their reason) or ``fail`` (the job stops at the first invalid record, the
    way a record-at-a-time consumer throws on a value it cannot read).
    """
    if on_invalid not in (QUARANTINE, FAIL):
        raise ValueError(f"on_invalid must be {QUARANTINE!r} or {FAIL!r}")
    if spec.fields == ("plus",):
        decoded = decode.decode_set_values(records)
    else:
        decoded = decode.decode_object_values(records, spec.fields)
    valid = decode.is_valid()
    if on_invalid == FAIL:
        message = F.format_string(
            "invalid %s record at partition %d offset %d: %s",
            F.lit(spec.table), F.col("log_partition"), F.col("log_offset"), F.col("status"),
        )
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    complete = F.col("record_key").isNotNull()
    for field in spec.fields:
        complete = complete & F.col(field).isNotNull()
    return decoded.select(
        F.col("record_key").alias("raw_key"),
        F.when(valid & complete, F.lit(None).cast("binary")).otherwise(F.col("value")).alias("raw_value"),
        *[F.col(f) for f in spec.fields],
        "status",
        *TYPED_TAIL,
        valid.alias("valid"),
    )


def typed_rows(decoded: DataFrame, spec: TopicSpec, raw: bool = False) -> DataFrame:
    """Valid records as typed rows: key text, fields, ``is_null_value`` and envelope.

    With ``raw`` they also carry ``raw_key`` and ``raw_value`` as decoding kept them.
    """
    return decoded.where("valid").select(
        key_text("raw_key").alias("record_key"),
        *spec.fields,
        (F.col("status") == decode.NULL).alias("is_null_value"),
        *TYPED_TAIL,
        *(["raw_key", "raw_value"] if raw else []),
    )


def reject_rows(decoded: DataFrame, spec: TopicSpec) -> DataFrame:
    """Invalid records with their raw bytes and the reason, for the quarantine."""
    return decoded.where(~F.col("valid")).select(
        F.lit(spec.table).alias("topic"),
        "log_partition",
        "log_offset",
        F.col("raw_key").alias("record_key"),
        F.col("raw_value").alias("value"),
        "ts",
        F.col("status").alias("reason"),
    )


def store_decoded(
    spark: SparkSession, source_dir: str, spec: TopicSpec, path: str, on_invalid: str = QUARANTINE
) -> DataFrame:
    """Decode one dumped log (each record once) and store it at ``path``."""
    decoded = decode_topic(distinct_records(read_log(spark, source_dir, spec.table)), spec, on_invalid)
    return publish(decoded, path, partition_by=["valid"])


def append_to_quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append rejects to the quarantine table, skipping records it already holds.

    The table is partitioned by topic; the check is an anti-join on
    (topic, partition, offset) against the stored rows.
    """
    fresh = rejects.select(*REJECT_COLUMNS)
    if path_exists(spark, path):
        held = read_quarantine(spark, path).select("topic", "log_partition", "log_offset")
        fresh = fresh.join(held, ["topic", "log_partition", "log_offset"], "left_anti")
        # Stored before appending, so the check never reads the files being added.
        fresh = stored(fresh, "fresh-rejects")
    fresh.write.mode("append").partitionBy("topic").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The stored rejects; none if no run had any."""
    return spark.read.schema(REJECT_SCHEMA).parquet(path).select(*REJECT_COLUMNS)


def publish(records: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a topic folder (a file-backed topic) of keyed records; return the stored rows.

    They are read with the schema of ``records``, since a folder without rows has none.
    """
    write_table(records, path, partition_by or (), "overwrite")
    return records.sparkSession.read.schema(records.schema).parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write printed lines as a text output, one folder per source."""
    lines.select("source", "line").write.mode("overwrite").partitionBy("source").text(path)
