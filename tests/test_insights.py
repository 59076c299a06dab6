"""Planning reports and programs described by settings, against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import combinations

from tillwise.plans import baskets, counts, ingest, insights, program

MINUTE = dt.timedelta(minutes=1)


def test_affinity_equals_counting_all_pairs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    sold = defaultdict(set)
    for r in ingest.scan_json_ingest(spark, tables).where("idTrasaccion IS NOT NULL AND plu IS NOT NULL").collect():
        sold[r.idTrasaccion].add(r.plu)
    sold["huge"] = {f"h{i}" for i in range(400)}  # invented: one transaction with very many products
    scans = spark.createDataFrame([(t, p) for t, plus in sold.items() for p in plus] * 2, "idTrasaccion string, plu string")
    single = Counter(p for plus in sold.values() for p in plus)
    both = Counter(pair for plus in sold.values() for pair in combinations(sorted(plus, key=str.encode), 2))
    n = len(sold)
    for support in (0.01, 0.001):
        expected = {(a, b, k, single[a], single[b], k * n / (single[a] * single[b])) for (a, b), k in both.items() if k >= support * n}
        got = {tuple(r) for r in insights.affinity(scans, support).collect()}
        assert {r[:5] for r in got} == {r[:5] for r in expected} and abs(sum(r[5] for r in got) - sum(r[5] for r in expected)) < 1e-6


def test_set_totals_equal_counting_per_set(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scans = Counter(r.plu for r in ingest.scan_json_ingest(spark, tables).where("plu IS NOT NULL").collect())
    sets = {}
    for r in ingest.plu_set_ingest(spark, tables).orderBy("appended_at", "log_partition", "log_offset").collect():
        if r.record_key is not None:
            sets[r.record_key] = r.plus
    expected = set()
    for key, plus in sets.items():
        if plus is not None:
            values = [json.loads(p) for p in plus]
            codes = {v if isinstance(v, str) else str(v) for v in values if isinstance(v, (str, int)) and not isinstance(v, bool)}
            expected.add((key, len(codes), sum(scans[c] for c in codes)))
    assert {tuple(r) for r in insights.plu_set_scan_totals(spark, tables).collect()} == expected


def test_graces_equal_a_record_by_record_run(spark, data_dir):
    tables, graces = f"{data_dir}/sf0.001", (1, 60, 900, 7200)
    rows = counts.customer_stage_rows(spark, tables, None, "test")
    arrived = rows.orderBy("appended_at", "log_partition", "log_offset").collect()
    expected = []
    for g in graces:
        clock, kept, late = dt.datetime.min, Counter(), Counter()
        for r in arrived:
            clock, start = max(clock, r.ts), r.ts.replace(second=0, microsecond=0)
            (late if start + MINUTE + g * MINUTE / 60 <= clock else kept)[r.cliente, start] += 1
        still_open = sum(start + MINUTE + g * MINUTE / 60 > clock for _, start in kept)
        expected.append((g, sum(late.values()), len(late.keys() - kept.keys()), len(late.keys() & kept.keys()), still_open))
    assert sorted(map(tuple, insights.compare_graces(rows, graces).collect())) == expected
    nothing = insights.compare_graces(rows.limit(0), graces).collect()
    assert sorted(map(tuple, nothing)) == [(g, 0, 0, 0, 0) for g in graces]


def test_device_health_equals_counting_records(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    invalid = {(r.log_partition, r.log_offset) for r in ingest.ingest_rejects(spark, tables).where("topic = 'scan_log'").collect()}
    seen, expected = set(), defaultdict(lambda: [0] * 5)
    log = spark.read.parquet(f"{tables}/scan_log.parquet").distinct().orderBy("appended_at", "log_partition", "log_offset")
    for r in log.collect():
        key, value = r.record_key and bytes(r.record_key), r.value and bytes(r.value)
        key, unset = b"" if r.record_key == b"" else key, r.ts.year < 1971
        same = (key, b"" if r.value == b"" else value, r.ts)
        found = expected[key, r.appended_at.date()]
        faults = (True, (r.log_partition, r.log_offset) in invalid, unset, not unset and r.appended_at - r.ts > dt.timedelta(seconds=61), same in seen)
        found[:] = [n + bool(fault) for n, fault in zip(found, faults)]
        seen.add(same)
    got = {(r[0] if r[0] is None else bytes(r[0]), r[1]): list(r[2:]) for r in insights.device_health(spark, tables).collect()}
    assert got == dict(expected)


def test_checkout_program_from_settings(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    expected = baskets.checkout_baskets_replay(spark, tables)
    got = program.run_program(spark, tables, program.CHECKOUT).select(expected.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_register_journal_holds_self_checkout_scans(spark, data_dir):
    rows = program.register_journal(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.record_key.startswith("B") and r.window_end - r.window_start == 15 * MINUTE for r in rows)
    assert len({(r.almacen, r.caja, r.window_start) for r in rows}) == len(rows)
    assert all(len(r.plu.split(",")) == len(r.idTrasaccion.split(",")) for r in rows if r.plu and r.idTrasaccion and "," in r.idTrasaccion)
