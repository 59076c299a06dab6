"""Reading and decoding the checkout topics.

Each function takes the session and the folder holding the dumped logs and
returns its result as a DataFrame; side outputs (quarantine, copy topics) are
written under a fresh run folder in the shared checkpoint folder, or under
``out_dir`` when given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import keyed_json, utf8_bytes
from tillwise.plans.run import CheckoutRun
from tillwise.session import shared_dir
from tillwise.settings import ALL_TOPICS, COPY_TOPIC, CUSTOMERS, PLU_SETS, REGISTERS, SCANS, STORES, TopicSpec
from tillwise.sources import logs, topics

TYPED_COLUMNS = ["record_key", "is_null_value", "log_partition", "log_offset", "ts", "appended_at"]

# Reference SQL (DuckDB) for scan_log_read: each record once, numbered in arrival order.
SCAN_LOG_ARRIVAL_SQL = """
SELECT decode(record_key) AS record_key, value, log_partition, log_offset, ts, appended_at,
       row_number() OVER (ORDER BY appended_at, log_partition, log_offset) AS arrival_rank
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM scan_log)
"""


def scan_log_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scan topic from its earliest offset: one row per record with its arrival rank."""
    records = logs.distinct_records(logs.read_log(spark, source_dir, SCANS.table))
    return logs.with_arrival_rank(logs.decoded_envelope(records))


def resume_from_checkpoint(spark: SparkSession, source_dir: str, checkpoint_dir: str) -> DataFrame:
    """Records at or past the next offsets committed in a job's checkpoint.

    Partitions without a committed offset are read from their earliest
    record; ``arrival_rank`` numbers the returned records only.
    """
    records = logs.distinct_records(logs.read_log(spark, source_dir, SCANS.table))
    committed = logs.read_committed_offsets(spark, checkpoint_dir)
    resumed = logs.from_committed_offsets(records, committed)
    return logs.with_arrival_rank(logs.decoded_envelope(resumed))


def _typed(spec: TopicSpec, run: CheckoutRun) -> DataFrame:
    run.quarantine([spec])
    return run.typed(spec).select("record_key", *spec.fields, *TYPED_COLUMNS[1:])


def scan_json_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scan records decoded strictly; invalid ones go to the run's quarantine."""
    return _typed(SCANS, CheckoutRun(spark, source_dir, out_dir, "scan_ingest"))


def customer_json_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer changelog records decoded strictly, null keys kept."""
    return _typed(CUSTOMERS, CheckoutRun(spark, source_dir, out_dir, "customer_ingest"))


def store_json_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store changelog records decoded strictly, null keys kept."""
    return _typed(STORES, CheckoutRun(spark, source_dir, out_dir, "store_ingest"))


def register_json_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register changelog records decoded strictly, null keys kept."""
    return _typed(REGISTERS, CheckoutRun(spark, source_dir, out_dir, "register_ingest"))


def plu_set_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product-code sets decoded into ordered lists of distinct elements."""
    run = CheckoutRun(spark, source_dir, out_dir, "plu_set_ingest")
    run.quarantine([PLU_SETS])
    return run.typed(PLU_SETS).select(
        "record_key", "plus", "log_partition", "log_offset", "ts", "appended_at"
    )


def quarantine_of(spark: SparkSession, source_dir: str) -> str:
    """Where the rejects of the logs in ``source_dir`` are kept between runs."""
    digest = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()
    return f"{shared_dir(spark)}/tillwise/quarantine/{digest}"


def ingest_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table: every invalid record of the five topics, once.

    Without ``out_dir`` the table has one fixed place per source folder in the
    shared folder, so later runs over a grown log append to it.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "ingest_rejects")
    kept = None if out_dir else quarantine_of(spark, source_dir)
    path = run.quarantine(ALL_TOPICS, path=kept)
    return topics.read_quarantine(spark, path)


def scan_topic_mirror(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every decoded scan re-published as a keyed JSON record on the copy topic."""
    run = CheckoutRun(spark, source_dir, out_dir, "scan_mirror")
    run.quarantine([SCANS])
    scans = run.typed(SCANS)
    value = F.when(F.col("is_null_value"), F.encode(F.lit("null"), "UTF-8")).otherwise(
        keyed_json(["idTrasaccion", "plu"])
    )
    records = scans.select(
        utf8_bytes("record_key").alias("record_key"),
        value.alias("value"),
        "ts",
        "log_partition",
        "log_offset",
        "appended_at",
    )
    copies = topics.publish(records, run.path("topics", COPY_TOPIC))
    return copies.select("record_key", "value", "ts", "log_partition", "log_offset")
