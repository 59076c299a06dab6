"""Recovering quarantined records with a laxer decoder."""

import pytest

from tillwise.functions.strict_json import decode_flat_object
from tillwise.plans import recovery
from tillwise.plans.run import CheckoutRun

FIELDS = ("idTrasaccion", "plu")


@pytest.mark.parametrize("value, expected", [
    (b'{"IDTRASACCION":"t","PLU":4}', ("t", "4")),
    (b'{"plu":"a","qty":{"n":[1]},"Plu":"b"}', (None, "b")),
    (b'{"pl\xc3\xba":"x"}', (None, None)),
    (b'{"plu":["a"]}', None),
    (b"{'plu':1}", None),
    (b'{"qty":1', None),
    (b"\xff", None),
])
def test_lenient_names(value, expected):
    assert decode_flat_object(value, FIELDS, lenient=True)[1] == expected


def test_replay_moves_each_record_once(spark, data_dir, out_dir):
    run = CheckoutRun(spark, f"{data_dir}/sf0.01", out_dir)
    run.quarantine(recovery.SPECS)
    before = {tuple(r) for r in run.spark.read.parquet(run.path("quarantine")).select(*recovery.RECORD).collect()}
    scans = run.typed(recovery.SCANS).count()
    moved = [tuple(r) for r in recovery.replay(run).select(*recovery.RECORD).collect()]
    left = [tuple(r) for r in recovery.remaining_quarantine(run).select(*recovery.RECORD).collect()]
    assert moved and left and len(moved) == len(set(moved))
    assert set(moved) | set(left) == before and len(moved) + len(left) == len(before)
    assert recovery.replay(run).count() == 0 and recovery.remaining_quarantine(run).count() == len(left)
    assert recovery.decoded_rows(run, recovery.SCANS).count() == scans + sum(r[0] == "scan_log" for r in moved)
