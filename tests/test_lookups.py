"""Changelog compaction, snapshot merges and the three-stage lookup."""

import json
import os

from pyspark.sql import functions as F

from tillwise.operators import changelog, lookup
from tillwise.plans import lookups
from tillwise.settings import CUSTOMERS

from helpers import write_tables


def rec(key, payload, seq, appended=None):
    value = None if payload is None else json.dumps(payload)
    return (key, value, 0, seq, 1_000 + seq, 2_000 + (seq if appended is None else appended))


# Changelogs in arrival order: key -> (idTrasaccion, attribute); None deletes.
CUSTOMER_LOG = [
    rec("t1", {"idTrasaccion": "t1", "cliente": "old"}, 0),
    rec("t1", {"idTrasaccion": "t1", "cliente": "ana"}, 1),
    rec("t2", {"idTrasaccion": "t2", "cliente": "bob"}, 2),
    rec("t2", None, 3),
    rec("t3", {"idTrasaccion": "t9", "cliente": "cy"}, 4),
    rec("t4", {"idTrasaccion": "t4", "cliente": "di"}, 5),
    rec(None, {"idTrasaccion": "t7", "cliente": "nokey"}, 6),
    rec("t6", {}, 7),
]
STORE_LOG = [
    rec("t1", {"idTrasaccion": "t1", "almacen": "S1"}, 0),
    rec("t3", {"idTrasaccion": "t3", "almacen": "S3"}, 1),
    rec("t9", {"idTrasaccion": "t9", "almacen": "S9"}, 2),
    rec("t4", {"idTrasaccion": "t4", "almacen": "S4"}, 3),
]
REGISTER_LOG = [
    rec("t1", {"idTrasaccion": "t1", "caja": "R1"}, 0),
    rec("t9", {"idTrasaccion": "t9", "caja": "R9"}, 1),
]
SCAN_LOG = [
    rec("A1", {"idTrasaccion": "t1", "plu": "p1"}, 0),
    rec("A1", {"idTrasaccion": "t2", "plu": "p2"}, 1),
    rec("A1", {"idTrasaccion": "t3", "plu": "p3"}, 2),
    rec("A1", {"idTrasaccion": "t4", "plu": "p4"}, 3),
    rec("A1", {"idTrasaccion": "t5", "plu": "p5"}, 4),
    rec("A1", {"plu": "p6"}, 5),
    rec("A1", {"idTrasaccion": "t6", "plu": None}, 6),
]


def tables(spark, out_dir):
    return write_tables(
        spark,
        f"{out_dir}/logs",
        {"customer_log": CUSTOMER_LOG, "store_log": STORE_LOG, "register_log": REGISTER_LOG, "scan_log": SCAN_LOG},
    )


def test_latest_applies_updates_deletes_and_skips_null_keys(spark, out_dir):
    got = {r.record_key: (r.idTrasaccion, r.cliente) for r in lookups.customer_latest(spark, tables(spark, out_dir)).collect()}
    assert got == {"t1": ("t1", "ana"), "t3": ("t9", "cy"), "t4": ("t4", "di"), "t6": (None, None)}


def test_three_stage_lookup_follows_payload_ids(spark, out_dir):
    src = tables(spark, out_dir)
    s1 = {r.plu: (r.idTrasaccion, r.cliente) for r in lookups.scan_customer_join(spark, src).collect()}
    assert s1 == {"p1": ("t1", "ana"), "p3": ("t9", "cy"), "p4": ("t4", "di"), None: (None, None)}
    s2 = {r.plu: (r.idTrasaccion, r.almacen) for r in lookups.scan_store_join(spark, src).collect()}
    assert s2 == {"p1": ("t1", "S1"), "p3": ("t9", "S9"), "p4": ("t4", "S4")}
    s3 = {r.plu: (r.idTrasaccion, r.caja) for r in lookups.scan_register_join(spark, src).collect()}
    assert s3 == {"p1": ("t1", "R1"), "p3": ("t9", "R9")}
    misses = {r.plu: (r.stage, r.lookup_id) for r in lookups.lookup_misses(spark, src).collect()}
    assert misses == {
        "p2": ("cliente", "t2"),
        "p4": ("caja", "t4"),
        "p5": ("cliente", "t5"),
        "p6": ("cliente", None),
        None: ("almacen", None),
    }


def test_as_of_lookup_sees_the_table_at_arrival(spark, out_dir):
    customers = [
        rec("t1", {"idTrasaccion": "t1", "cliente": "old"}, 0),
        rec("t1", {"idTrasaccion": "t1", "cliente": "new"}, 5),
        rec("t2", {"idTrasaccion": "t2", "cliente": "bob"}, 1),
        rec("t2", None, 3),
    ]
    scans = [
        rec("A", {"idTrasaccion": "t1", "plu": "before"}, 0, appended=2),
        rec("A", {"idTrasaccion": "t1", "plu": "same"}, 1, appended=5),
        rec("A", {"idTrasaccion": "t2", "plu": "live"}, 2, appended=2),
        rec("A", {"idTrasaccion": "t2", "plu": "deleted"}, 3, appended=4),
        rec("A", {"idTrasaccion": "t3", "plu": "never"}, 4, appended=9),
    ]
    src = write_tables(spark, f"{out_dir}/asof", {"customer_log": customers, "scan_log": scans})
    got = {r.plu: r.cliente for r in lookups.scan_customer_as_of(spark, src).collect()}
    assert got == {"before": "old", "same": "new", "live": "bob"}


def test_snapshot_merge_equals_full_compaction_and_is_idempotent(spark, out_dir):
    src = tables(spark, out_dir)
    from tillwise.plans.run import CheckoutRun

    run = CheckoutRun(spark, src, f"{out_dir}/run")
    changes = run.typed(CUSTOMERS)
    earlier = changes.where(F.col("log_offset") < 3)
    later = changes.where(F.col("log_offset") >= 3)
    path = f"{out_dir}/snapshot"
    merged = lookups.snapshot_then_merge(spark, earlier, later, CUSTOMERS, path)
    expect = changelog.latest_table(changes, list(CUSTOMERS.fields))
    assert sorted(merged.collect()) == sorted(expect.collect())
    assert changelog.merge_into_snapshot(spark, later, list(CUSTOMERS.fields), path) == 0
    # An old record replayed after its key was deleted must not bring it back.
    assert changelog.merge_into_snapshot(spark, changes.where(F.col("log_offset") == 2), ["idTrasaccion", "cliente"], path) == 0
    assert sorted(changelog.read_snapshot(spark, path, list(CUSTOMERS.fields)).collect()) == sorted(expect.collect())


def test_chain_is_one_row_per_customer_key(spark, out_dir):
    from tillwise.plans.run import CheckoutRun

    run = CheckoutRun(spark, tables(spark, out_dir), f"{out_dir}/run2")
    chain = lookup.chain_tables(*(run.latest(s) for s in (CUSTOMERS,)))
    assert chain.count() == chain.select("c_key").distinct().count()


def test_large_lookup_tables_are_joined_without_being_stored(spark, out_dir, monkeypatch):
    from tillwise.plans.run import CheckoutRun

    run = CheckoutRun(spark, tables(spark, out_dir), f"{out_dir}/run")
    broadcast = sorted(run.enriched(3).collect(), key=str)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    assert broadcast and sorted(run.enriched(3).collect(), key=str) == broadcast
    assert not os.path.exists(f"{out_dir}/run/lookup")
