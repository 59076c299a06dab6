"""Replaying quarantined records after the decoder learned to accept more.

Recovered records are stored in one table per run, a part for each replay.
That table is what moves a record: the decoded tables include it and the
quarantine leaves it out, so one rename does both and a replay that stops midway
has done neither.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import key_text
from tillwise.plans.run import CheckoutRun
from tillwise.settings import CHANGELOGS, SCANS, TopicSpec
from tillwise.sources import decode, topics
from tillwise.streaming.publish import earlier_batches, publish_batch, published_batches

SPECS = (SCANS, *CHANGELOGS)
RECORD = ["topic", "log_partition", "log_offset"]
RECOVERED_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, record_key string, idTrasaccion string, attribute string, "
    "ts timestamp, appended_at timestamp"
)


def recovered(run: CheckoutRun) -> DataFrame:
    """All records that replays have recovered so far."""
    path = run.path("recovered")
    parts = published_batches(run.spark, path)
    return earlier_batches(run.spark, path, RECOVERED_SCHEMA, len(parts)).drop("batch")


def remaining_quarantine(run: CheckoutRun) -> DataFrame:
    """The run's quarantine without the recovered records."""
    held = topics.read_quarantine(run.spark, run.path("quarantine"))
    return held.join(recovered(run).select(*RECORD), RECORD, "left_anti")


def decoded_rows(run: CheckoutRun, spec: TopicSpec) -> DataFrame:
    """The typed rows of a topic, recovered records included."""
    attribute = spec.fields[1]
    back = recovered(run).where(F.col("topic") == spec.table).withColumnRenamed("attribute", attribute)
    typed = run.typed(spec)
    return typed.unionByName(back.withColumn("is_null_value", F.lit(False)).select(*typed.columns))


def accepted_now(run: CheckoutRun, spec: TopicSpec) -> DataFrame:
    """Rejected records of a topic that are valid if names match in any case and unknown members don't count."""
    value = decode.object_decoder(spec.fields, lenient=True)(F.col("raw_value"))
    rejected = run.decoded(spec).where("NOT valid").withColumn("_now", value)
    return rejected.where((F.col("_now.status") == decode.OK) & (F.unix_millis("ts") >= 0)).select(
        F.lit(spec.table).alias("topic"), "log_partition", "log_offset", key_text("raw_key").alias("record_key"),
        F.col("_now.idTrasaccion").alias("idTrasaccion"), F.col(f"_now.{spec.fields[1]}").alias("attribute"), "ts", "appended_at",
    )


def replay(run: CheckoutRun) -> DataFrame:
    """Recover what the quarantine holds and is valid now; returns those records, none the second time."""
    path = run.path("recovered")
    found = reduce(DataFrame.unionByName, [accepted_now(run, spec) for spec in SPECS])
    found = found.join(remaining_quarantine(run).select(*RECORD), RECORD, "left_semi")
    number = len(published_batches(run.spark, path))
    publish_batch(found, path, number)
    return earlier_batches(run.spark, path, RECOVERED_SCHEMA, number + 1, number).drop("batch")


def quarantine_replay(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the invalid records of the four logs, then recover those that a laxer decoder accepts."""
    run = CheckoutRun(spark, source_dir, out_dir, "quarantine_replay")
    run.quarantine(SPECS)
    return replay(run)
