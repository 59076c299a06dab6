"""Whole-table checks on the small dumps: reference SQL, laws between queries, odd rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tillwise.plans import baskets, counts, ingest, lookups
from tillwise.plans.run import CheckoutRun
from tillwise.settings import ALL_TOPICS
from tillwise.sources import logs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def duck(tables_dir):
    con = duckdb.connect()
    for t in ["scan_log", "customer_log", "store_log", "register_log", "plu_set_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def test_scan_log_read_matches_reference_sql(spark, tables):
    want = duck(tables).execute(ingest.SCAN_LOG_ARRIVAL_SQL).fetchall()
    got = ingest.scan_log_read(spark, tables).collect()
    key = lambda r: (r[2], r[3])
    want = sorted(((r[0], bytes(r[1]) if r[1] is not None else None, r[2], r[3], r[6]) for r in want), key=key)
    got = sorted(((r.record_key, r.value, r.log_partition, r.log_offset, r.arrival_rank) for r in got), key=key)
    assert got == want


def test_ingest_rows_and_rejects_cover_each_record_once(spark, tables, out_dir):
    run = CheckoutRun(spark, tables, out_dir)
    rejects = ingest.topics.read_quarantine(spark, run.quarantine(ALL_TOPICS))
    for spec in ALL_TOPICS:
        distinct = logs.distinct_records(logs.read_log(spark, tables, spec.table)).count()
        typed = run.typed(spec).count()
        bad = rejects.where(F.col("topic") == spec.table)
        assert typed + bad.count() == distinct, spec.table
        assert bad.select("log_partition", "log_offset").distinct().count() == bad.count()
    # Appending the same rejects again adds nothing.
    before = rejects.count()
    run.quarantine(ALL_TOPICS)
    assert ingest.topics.read_quarantine(spark, run.path("quarantine")).count() == before


def test_lookup_laws(spark, tables):
    full = lookups.scan_register_join(spark, tables)
    misses = lookups.lookup_misses(spark, tables)
    run = CheckoutRun(spark, tables)
    scans = run.scans()
    assert full.count() + misses.count() == scans.count()
    assert full.join(misses, ["log_partition", "log_offset"]).count() == 0


def test_basket_laws(spark, tables):
    replay = baskets.customer_baskets_replay(spark, tables)
    final = counts.window_count_final(spark, tables)
    open_ = counts.open_windows(spark, tables)
    keys = ["cliente", "window_start"]
    assert replay.select(keys).exceptAll(final.select(keys)).count() == 0
    assert final.select(keys).exceptAll(replay.select(keys)).count() == 0
    assert replay.join(open_, keys).count() == 0
    late = counts.late_scans(spark, tables)
    assert late.where(F.col("window_start") + F.expr("INTERVAL 61 SECONDS") > F.col("stream_time")).count() == 0
    by_minute = counts.lateness_by_minute(spark, tables)
    assert by_minute.agg(F.sum("n_late")).first()[0] == late.count()


def test_transaction_receipts_match_a_pandas_rebuild(spark, tables):
    run = CheckoutRun(spark, tables)
    scans = run.scans().where(F.col("idTrasaccion").isNotNull()).toPandas()
    scans = scans.sort_values(["appended_at", "log_partition", "log_offset"])
    expect = {}
    for tid, g in scans.groupby("idTrasaccion", sort=False):
        plus = ",".join("null" if p is None else p for p in g["plu"])
        expect[tid] = (g["record_key"].iloc[0], len(g), plus)
    got = {r.idTrasaccion: (r.device, r.n_scans, r.plus) for r in baskets.transaction_receipts(spark, tables).collect()}
    assert got == expect


def test_store_minute_load_matches_a_pandas_rebuild(spark, tables):
    rows = lookups.scan_store_join(spark, tables).toPandas()
    rows["minute"] = rows["ts"].dt.floor("min")
    expect = {
        (k[0], k[1]): (len(g), g["cliente"].nunique(), g["idTrasaccion"].nunique())
        for k, g in rows.groupby(["almacen", "minute"], dropna=False)
        if k[0] == k[0] and k[0] is not None
    }
    got = {
        (r.almacen, r.window_start): (r.n_scans, r.n_customers, r.n_transactions)
        for r in counts.store_minute_load(spark, tables).collect()
        if r.almacen is not None
    }
    assert got == expect


def test_exports_round_trip(spark, tables):
    import json
    import struct

    mirror = ingest.scan_topic_mirror(spark, tables).collect()
    typed = {(r.log_partition, r.log_offset): r for r in ingest.scan_json_ingest(spark, tables).collect()}
    for r in mirror:
        src = typed[(r.log_partition, r.log_offset)]
        if src.is_null_value:
            assert r.value == b"null"
        else:
            assert json.loads(r.value.decode("utf-8")) == {"idTrasaccion": src.idTrasaccion, "plu": src.plu}
        assert r.record_key == (None if src.record_key is None else src.record_key.encode("utf-8"))

    full = {(r.log_partition, r.log_offset): r for r in lookups.scan_register_join(spark, tables).collect()}
    for r in lookups.enriched_json_export(spark, tables).collect():
        src = full[(r.log_partition, r.log_offset)]
        assert json.loads(r.value.decode("utf-8")) == {
            "idTrasaccion": src.idTrasaccion, "cliente": src.cliente, "plu": src.plu,
            "almacen": src.almacen, "caja": src.caja,
        }

    exported = baskets.customer_basket_export(spark, tables).collect()
    replay = {
        (r.cliente, round(r.window_start.timestamp() * 1000)): r
        for r in baskets.customer_baskets_replay(spark, tables).collect()
    }
    assert len(exported) == len(replay)
    for r in exported:
        body = json.loads(r.value.decode("utf-8"))
        start_ms = struct.unpack(">q", r.record_key[-8:])[0]
        assert r.record_key[:-8].decode("utf-8") == body["cliente"]
        b = replay[(body["cliente"], start_ms)]
        assert body == {"idTrasaccion": b.idTrasaccion, "cliente": b.cliente, "plu": b.plu}
        assert r.ts == b.last_ts


def test_spark_decoding_equals_the_per_value_decoder_on_every_record(spark, tables):
    from tillwise.functions.strict_json import decode_flat_object
    from tillwise.settings import CUSTOMERS, SCANS, STORES
    from tillwise.sources import topics

    for spec in (SCANS, CUSTOMERS, STORES):
        records = logs.distinct_records(logs.read_log(spark, tables, spec.table))
        decoded = topics.decode_topic(records, spec).select("log_partition", "log_offset", "status", *spec.fields)
        raw = {(r.log_partition, r.log_offset): (r.value, r.ts) for r in records.collect()}
        for r in decoded.collect():
            value, ts = raw[(r.log_partition, r.log_offset)]
            if value is None:
                want_status, want = "null", (None, None)
            else:
                want_status, want = decode_flat_object(bytes(value), spec.fields)
                want = want or (None, None)
            if ts.year < 1970:
                assert r.status not in ("ok", "null")
                continue
            got_status = r.status if r.status in ("ok", "null") else "invalid"
            want_status = want_status if want_status in ("ok", "null") else "invalid"
            assert (got_status, tuple(r[f] for f in spec.fields)) == (want_status, want), (spec.table, value)


def test_set_decoding_equals_the_per_value_decoder_on_every_record(spark, tables):
    from tillwise.functions.strict_json import decode_ordered_set
    from tillwise.settings import PLU_SETS
    from tillwise.sources import topics

    records = logs.distinct_records(logs.read_log(spark, tables, PLU_SETS.table))
    decoded = {(r.log_partition, r.log_offset): r for r in topics.decode_topic(records, PLU_SETS).collect()}
    for rec in records.collect():
        got = decoded[(rec.log_partition, rec.log_offset)]
        if rec.value is None:
            assert got.status == "null" and got.plus is None
            continue
        status, plus = decode_ordered_set(bytes(rec.value))
        if status in ("ok", "null") and rec.ts.year >= 1970:
            assert (got.status, got.plus) == (status, plus)
        else:
            assert got.status not in ("ok", "null")
