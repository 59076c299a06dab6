"""Strict decoding in Spark: fast path, slow path and quarantine split."""

from pyspark.sql import functions as F

from tillwise.functions.strict_json import decode_flat_object
from tillwise.settings import SCANS
from tillwise.sources import topics

from helpers import envelope

VALUES = [
    '{"idTrasaccion":"t1","plu":"121"}',
    '{"plu":"0121","idTrasaccion":"t2"}',
    '{"idTrasaccion":"t3","plu":"é ü"}',
    '{"idTrasaccion":"t4","plu":2304799556425}',
    '{ "idTrasaccion" : "t5" ,\n  "plu" : "93677" }',
    '{"idTrasaccion":"t6","plu":"a\\"b"}',
    '{"idTrasaccion":"t7","plu":"1","qty":2}',
    "{'idTrasaccion':'t8','plu':'1'}",
    "",
    None,
    "null",
    '{"idTrasaccion":"t9","plu":{"code":"1"}}',
    '{"idTrasaccion":"t10","plu":"1"} trailing',
    '{"IDTRASACCION":"t11","plu":"1"}',
    b'{"idTrasaccion":"t12","plu":"\xff"}',
    '{"idTrasaccion":"","plu":""}',
    '  {"plu" : -1.50e3 , "idTrasaccion":null}\n tail',
    '{"idTrasaccion" :true,\t"plu": false}',
    '{"idTrasaccion":"a\u2028b","plu":"x y"}',
    '{"idTrasaccion":"t","plu":01}',
    '{"idTrasaccion":"t","plu":1.}',
    '{"idTrasaccion":"t","idTrasaccion":"u"}',
    '{"idTrasaccion":"t","plu":"1",}',
    '{"idTrasaccion" : "t" , "plu" : "é" }',
]


def test_spark_decode_matches_per_value_decoder(spark):
    # Made-up scan values covering canonical, reordered, escaped and broken shapes.
    rows = [("K", v, 0, i, 1_000 + i, 2_000 + i) for i, v in enumerate(VALUES)]
    decoded = topics.decode_topic(envelope(spark, rows), SCANS)
    got = {r.log_offset: r for r in decoded.collect()}
    for i, v in enumerate(VALUES):
        r = got[i]
        if v is None:
            assert r.status == "null" and r.valid
            continue
        raw = v if isinstance(v, bytes) else v.encode()
        status, values = decode_flat_object(raw, SCANS.fields)
        if status in ("ok", "null"):
            assert r.valid and r.status == status, (v, r)
            assert (r.idTrasaccion, r.plu) == (values or (None, None))
        else:
            assert not r.valid and r.raw_value == raw, (v, r)


def test_records_before_1970_are_invalid(spark):
    rows = [("K", '{"plu":"1"}', 0, 0, -1, 5), ("K", '{"plu":"1"}', 0, 1, 0, 5)]
    decoded = topics.decode_topic(envelope(spark, rows), SCANS)
    flags = {r.log_offset: r.valid for r in decoded.collect()}
    assert flags == {0: False, 1: True}


def test_typed_and_rejects_partition_the_records(spark):
    rows = [("K", v, 0, i, 1_000, 2_000 + i) for i, v in enumerate(VALUES)]
    decoded = topics.decode_topic(envelope(spark, rows), SCANS)
    typed = topics.typed_rows(decoded, SCANS)
    rejects = topics.reject_rows(decoded, SCANS)
    assert typed.count() + rejects.count() == len(VALUES)
    assert typed.join(rejects, "log_offset").count() == 0
    assert typed.where(F.col("is_null_value")).count() == 2


def test_fail_mode_stops_at_the_first_invalid_record(spark):
    import pytest

    rows = [("K", '{"plu":"1"}', 0, 0, 1_000, 2_000), ("K", "{bad", 0, 1, 1_000, 2_001)]
    with pytest.raises(Exception, match="invalid scan_log record at partition 0 offset 1"):
        topics.decode_topic(envelope(spark, rows), SCANS, on_invalid="fail").collect()
    good = topics.decode_topic(envelope(spark, rows[:1]), SCANS, on_invalid="fail").collect()
    assert good[0].valid and good[0].plu == "1"
