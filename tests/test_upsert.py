"""Stored tables: safe to stop, safe to read while they change, incremental."""

import glob

import pytest
from pyspark.sql import functions as F

from tillwise.operators import upsert
from tillwise.session import stored, write_hidden

KEYS, VERSION, COLUMNS = ["k"], ["v"], ["x"]


def rows(spark, data):
    return spark.createDataFrame(data, "k string, v int, x string")


def put(spark, data, path):
    return upsert.upsert(spark, rows(spark, data), KEYS, VERSION, COLUMNS, path)


def table(spark, path):
    return {r.k: (r.v, r.x) for r in upsert.read_table(spark, path, KEYS, VERSION).collect()}


def test_newest_version_wins_and_only_changes_are_written(spark, out_dir):
    path = f"{out_dir}/table"
    assert put(spark, [("a", 1, "old"), ("a", 2, "new"), ("b", 1, None)], path) == 2
    before = upsert.read_table(spark, path, KEYS, VERSION)
    assert put(spark, [("a", 1, "late"), ("b", 3, "b3"), ("c", 1, "c1")], path) == 2
    assert table(spark, path) == {"a": (2, "new"), "b": (3, "b3"), "c": (1, "c1")}
    # A reader that began earlier still sees the table as it was.
    assert {r.k: r.x for r in before.collect()} == {"a": "new", "b": None}
    delta = spark.read.parquet(f"{path}/_part=000000001-000000001")
    assert sorted(r.k for r in delta.collect()) == ["b", "c"]
    assert put(spark, [("b", 3, "b3")], path) == 0


def test_an_upsert_stopped_midway_changes_nothing(spark, out_dir):
    path = f"{out_dir}/table"
    put(spark, [("a", 1, "one"), ("b", 1, "one")], path)
    # What is left when a job ends between writing and publishing.
    write_hidden(rows(spark, [("a", 2, "two")]), path)
    assert table(spark, path) == {"a": (1, "one"), "b": (1, "one")}
    assert put(spark, [("a", 2, "two")], path) == 1
    assert table(spark, path) == {"a": (2, "two"), "b": (1, "one")}


def test_parts_are_merged_level_by_level(spark, out_dir, monkeypatch):
    monkeypatch.setattr(upsert, "PARTS_PER_MERGE", 2)
    path = f"{out_dir}/table"
    for version in range(5):
        put(spark, [("a", version, str(version)), (f"k{version}", 0, "x")], path)
    assert upsert._parts(spark, path) == [(0, 3), (4, 4)]
    assert table(spark, path) == {"a": (4, "4"), **{f"k{i}": (0, "x") for i in range(5)}}
    assert spark.read.parquet(f"{path}/_part=000000000-000000003").where(F.col("k") == "a").count() == 1


def test_an_update_reads_only_the_slices_it_touches(spark, out_dir):
    path, by_letter = f"{out_dir}/table", "substring(k, 1, 1)"

    def change(data):
        return upsert.upsert(spark, rows(spark, data), KEYS, VERSION, COLUMNS, path, by_letter)

    assert change([("a1", 1, "x"), ("b1", 1, "x"), (None, 1, "x"), ("", 1, "x")]) == 4
    assert change([(None, 1, "again"), ("", 2, "newer")]) == 1
    # Break the files of one slice on purpose: only a job that reads them fails.
    for file in glob.glob(f"{path}/_part=*/_slice=b/*.parquet"):
        with open(file, "wb") as out:
            out.write(b"not a table")
    assert change([("a1", 2, "new"), ("a2", 1, "x")]) == 2
    touched = upsert.read_table(spark, path, KEYS, VERSION, rows(spark, [("a9", 0, "")]), by_letter)
    assert sorted(touched.collect()) == [("a1", 2, "new"), ("a2", 1, "x")]
    with pytest.raises(Exception, match="parquet"):
        change([("b1", 2, "new")])


def test_appending_reads_nothing_and_keeps_the_newest(spark, out_dir):
    path = f"{out_dir}/table"
    for data in ([("a", 2, "new")], [("a", 1, "old"), ("b", 1, "b")], [("a", 2, "new")]):
        upsert.append(rows(spark, data), KEYS, VERSION, COLUMNS, path)
    assert table(spark, path) == {"a": (2, "new"), "b": (1, "b")}


def test_a_table_made_from_no_rows_can_be_read(spark, out_dir):
    assert put(spark, [], f"{out_dir}/table") == 0
    assert table(spark, f"{out_dir}/table") == {}


def test_stored_tables_give_back_every_type(spark):
    rows = spark.range(20_000).selectExpr(
        "id", "if(id % 7 = 0, null, cast(id * 7919 as int)) AS i", "cast(hash(id) AS float) AS f", "sqrt(id) AS d", "id % 3 = 0 AS b",
        "if(id % 5 = 0, null, md5(cast(id AS string))) AS s", "cast(md5(cast(id AS string)) AS binary) AS raw", "cast(id AS decimal(30, 4)) AS m",
        "timestamp_micros(id * 123456789123 - 9000000000000000) AS t", "date_from_unix_date(cast(id - 9999 AS int)) AS day",
        "transform(sequence(0, id % 9), x -> sqrt(x + id)) AS vector", "transform(sequence(0, id % 4), x -> struct(x + id AS n, md5(string(x + id)) AS w)) AS items",
        "if(id % 4 = 0, null, array(id, null, hash(id))) AS longs", "array(timestamp_micros(id), null) AS times",
    )
    back = stored(rows)
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert rows.exceptAll(back).isEmpty() and back.count() == 20_000
