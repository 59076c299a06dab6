"""Routing by key prefix, product exclusion and printed lines."""

import json

from tillwise.plans import routing
from tillwise.sources.topics import read_quarantine

from helpers import write_tables


def scan(key, plu, seq, whole_null=False):
    value = None if whole_null else json.dumps({"idTrasaccion": f"t{seq}", "plu": plu})
    return (key, value, 0, seq, 1_000 + seq, 2_000 + seq)


ROWS = [
    scan("A1", "121", 0),
    scan("AB", "0121", 1),
    scan("B1", "1210", 2),
    scan("a1", "7", 3),
    scan("", "7", 4),
    scan(None, "7", 5),
    scan("A2", None, 6),
    scan("A3", None, 7, whole_null=True),
    scan(" B", "121 ", 8),
    scan("B2", "121.0", 9),
    (b"B3", b'{"idTrasaccion":"t10","plu":121}', 0, 10, 1_010, 2_010),
]


def logs(spark, out_dir):
    return write_tables(spark, f"{out_dir}/logs", {"scan_log": ROWS})


def test_first_matching_branch_wins(spark, out_dir):
    got = {r.log_offset: r.branch for r in routing.route_scans(spark, logs(spark, out_dir)).collect()}
    assert got == {0: "A", 1: "A", 2: "B", 3: "C", 4: "C", 6: "A", 8: "C", 9: "B", 10: "B"}


def test_exact_text_exclusion(spark, out_dir):
    kept = {r.log_offset: r.plu for r in routing.exclude_product(spark, logs(spark, out_dir)).collect()}
    assert kept == {1: "0121", 2: "1210", 3: "7", 4: "7", 5: "7", 8: "121 ", 9: "121.0"}


def test_print_lines(spark, out_dir):
    lines = sorted((r.source, r.line) for r in routing.scan_print_lines(spark, logs(spark, out_dir)).collect())
    assert ("tap", "A1: 121") in lines and ("kept", "A1: 121") not in lines
    assert ("tap", "null: 7") in lines and ("kept", "null: 7") in lines
    assert len(lines) == 9 + 7
    routed = {(r.source, r.line) for r in routing.route_print_lines(spark, logs(spark, out_dir)).collect()}
    assert ("tap", "A2: {idTrasaccion='t6', plu='null'}") in routed
    assert ("A", "A: {idTrasaccion='t6', plu='null'}") in routed
    assert len(routed) == 2 * 9


def test_set_aside_records_keep_the_bytes_that_were_sent(spark, out_dir):
    source = logs(spark, out_dir)
    routing.exclude_product(spark, source, f"{out_dir}/exclude")
    held = {r.log_offset: r for r in read_quarantine(spark, f"{out_dir}/exclude/quarantine").collect()}
    assert {o: r.reason for o, r in held.items()} == {6: "null plu", 7: "null value"}
    assert bytes(held[6].value) == ROWS[6][1].encode() and bytes(held[6].record_key) == b"A2"
    assert held[7].value is None
    routing.route_scans(spark, source, f"{out_dir}/route")
    held = {r.log_offset: r for r in read_quarantine(spark, f"{out_dir}/route/quarantine").collect()}
    assert bytes(held[5].value) == ROWS[5][1].encode() and held[5].record_key is None


def test_a_log_without_routable_scans_gives_no_rows(spark, out_dir):
    source = write_tables(spark, f"{out_dir}/none", {"scan_log": [scan(None, "7", 0)]})
    assert routing.route_scans(spark, source).collect() == []
    assert routing.route_print_lines(spark, source).collect() == []
