"""Lookup tables and scan enrichment.

The customer, store and register changelogs are compacted into lookup tables;
scans are enriched through them in three stages, each stage published as a
topic of keyed JSON records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import changelog, lookup
from tillwise.plans.run import CheckoutRun
from tillwise.settings import CHANGELOGS, CUSTOMERS, REGISTERS, SCANS, STORES, TopicSpec

STAGE_COLUMNS = ["record_key", "idTrasaccion", "cliente", "plu", "ts", "appended_at", "log_partition", "log_offset"]


def _latest(spark: SparkSession, source_dir: str, spec: TopicSpec, out_dir: str | None) -> DataFrame:
    run = CheckoutRun(spark, source_dir, out_dir, f"{spec.topic}_latest")
    run.quarantine([spec])
    return run.latest(spec)


def customer_latest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current customer of every transaction key, deletes applied."""
    return _latest(spark, source_dir, CUSTOMERS, out_dir)


def store_latest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current store of every transaction key, deletes applied."""
    return _latest(spark, source_dir, STORES, out_dir)


def register_latest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current register of every transaction key, deletes applied."""
    return _latest(spark, source_dir, REGISTERS, out_dir)


def lookup_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer, store and register value with the time it was current, to look up any past moment."""
    run = CheckoutRun(spark, source_dir, out_dir, "lookup_history")
    run.quarantine(CHANGELOGS)
    parts = [
        run.history(spec).select(
            F.lit(spec.topic).alias("topic"), "record_key", "idTrasaccion", F.col(spec.topic).alias("attribute"), "valid_from", "valid_to"
        )
        for spec in CHANGELOGS
    ]
    return reduce(DataFrame.unionByName, parts)


def snapshot_then_merge(
    spark: SparkSession, earlier: DataFrame, later: DataFrame, spec: TopicSpec, path: str
) -> DataFrame:
    """Store the snapshot of ``earlier`` changelog records, then merge ``later`` into it.

    Both inputs are decoded changelog rows.  Returns the live rows of the
    stored table after the merge.
    """
    payload = list(spec.fields)
    changelog.write_snapshot(earlier, payload, path)
    changelog.merge_into_snapshot(spark, later, payload, path)
    return changelog.read_snapshot(spark, path, payload)


def _stages(spark: SparkSession, source_dir: str, depth: int, out_dir: str | None, job: str) -> dict[int, DataFrame]:
    run = CheckoutRun(spark, source_dir, out_dir, job)
    run.quarantine([SCANS, *[CUSTOMERS, STORES, REGISTERS][:depth]])
    return run.publish_stages(depth)


def scan_customer_join(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scans with their customer, published as the first stage (clientePlu)."""
    return _stages(spark, source_dir, 1, out_dir, "scan_customer_join")[1].select(*STAGE_COLUMNS)


def scan_store_join(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched scans with their store, published as the second stage (clientePluAlma)."""
    return _stages(spark, source_dir, 2, out_dir, "scan_store_join")[2].select(*STAGE_COLUMNS, "almacen")


def scan_register_join(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched scans with their register, published as the full stage (clientePluAlmaCaja)."""
    return _stages(spark, source_dir, 3, out_dir, "scan_register_join")[3].select(
        *STAGE_COLUMNS, "almacen", "caja"
    )


def lookup_misses(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scans lost at a lookup, with the failing stage and the id it looked up."""
    run = CheckoutRun(spark, source_dir, out_dir, "lookup_misses")
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    return lookup.misses(run.enriched(3, keep_misses=True))


def scan_customer_as_of(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scans with the customer value current when each scan arrived."""
    run = CheckoutRun(spark, source_dir, out_dir, "scan_customer_as_of")
    run.quarantine([SCANS, CUSTOMERS])
    joined = lookup.as_of_lookup(run.scans(), run.typed(CUSTOMERS), "cliente")
    return joined.select(*STAGE_COLUMNS)


def enriched_json_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fully enriched scans as keyed JSON records on the full stage topic."""
    run = CheckoutRun(spark, source_dir, out_dir, "enriched_export")
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    stage = run.publish_stages(3)[3]
    return stage.select(
        F.col("key").alias("record_key"), "value", "ts", "log_partition", "log_offset"
    )



def merge_slice(spark: SparkSession, changes: DataFrame, spec: TopicSpec, path: str) -> DataFrame:
    """Merge decoded changelog rows into the stored snapshot at ``path``; return its live rows."""
    payload = list(spec.fields)
    changelog.merge_into_snapshot(spark, changes, payload, path)
    return changelog.read_snapshot(spark, path, payload)
