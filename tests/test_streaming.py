"""Streaming jobs over a folder topic that grows one slice at a time."""

import json
import os

from pyspark.sql import functions as F

from tillwise.sources.logs import read_committed_offsets
from tillwise.streaming import jobs, publish

from helpers import envelope
from test_windows import TEN_ROWS


def append_slice(spark, topic_dir, rows, n):
    """Write rows as slice n of the topic: into a hidden folder, then one rename."""
    hidden = f"{topic_dir}/_incoming-{n}"
    envelope(spark, rows).write.parquet(hidden)
    os.rename(hidden, f"{topic_dir}/slice={n}")


def test_stepped_stream_emits_each_basket_once_after_its_window(spark, out_dir):
    topic = f"{out_dir}/topics/scan_log"
    os.makedirs(topic)
    customers = {"t1": "ana", "t2": "ana", "t3": "bob", "t4": "cy"}
    lookup_path = f"{out_dir}/lookup/cliente"
    spark.createDataFrame(
        [(k, k, v) for k, v in customers.items()], "record_key string, idTrasaccion string, cliente string"
    ).write.parquet(lookup_path)
    stage = f"{out_dir}/out/clientePlu"
    for seq, _c, tid, plu, ts in TEN_ROWS:
        value = json.dumps({"idTrasaccion": tid, "plu": plu})
        append_slice(spark, topic, [("K", value, 0, seq, ts, 1_000_000 + seq)], seq)
        jobs.run(jobs.enrichment_stream(spark, topic, {"cliente": lookup_path}, f"{out_dir}/out", f"{out_dir}/ck1"))
        query = jobs.run(jobs.basket_stream(spark, stage, f"{out_dir}/out/prueba1", f"{out_dir}/ck2"))
    # Closed windows leave the state store; only the last customer's window stays open.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    got = spark.read.parquet(f"{out_dir}/out/prueba1").orderBy("window_start").collect()
    assert [(r.cliente, r.idTrasaccion, r.plu) for r in got] == [("ana", "t2", "60,30,20,10"), ("bob", "t3", "70,50,40")]
    # Each scan was published once on the stage topic, whatever the number of restarts.
    assert spark.read.parquet(stage).count() == 10


def test_one_write_publishes_a_batch_to_all_topics(spark, out_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "n int, topic string")
    os.makedirs(f"{out_dir}/b/batch=0")  # published before a restart
    for _ in range(2):
        publish.publish_topics(rows, out_dir, 0, ["a", "b", "c"])
    assert sorted(r.n for r in spark.read.schema("n int").parquet(f"{out_dir}/a").collect()) == [1, 2]
    assert [os.listdir(f"{out_dir}/{topic}/batch=0") for topic in "bc"] == [[], []]
    assert sorted(os.listdir(out_dir)) == ["a", "b", "c"]


def test_restarted_ingest_repeats_and_loses_nothing(spark, out_dir):
    topic = f"{out_dir}/topics/scan_log"
    os.makedirs(topic)
    rows = [("K", json.dumps({"idTrasaccion": "t", "plu": str(i)}), i % 2, i, 1000 + i, 2000 + i) for i in range(20)]
    rows.append(("K", "{bad", 0, 99, 5000, 5000))
    append_slice(spark, topic, rows[:8], 0)
    jobs.run(jobs.ingest_stream(spark, topic, f"{out_dir}/out", f"{out_dir}/ck"))
    # The next slice repeats two records of the first (an overlapping dump).
    append_slice(spark, topic, rows[6:], 1)
    jobs.run(jobs.ingest_stream(spark, topic, f"{out_dir}/out", f"{out_dir}/ck"))
    jobs.run(jobs.ingest_stream(spark, topic, f"{out_dir}/out", f"{out_dir}/ck"))
    typed = spark.read.parquet(f"{out_dir}/out/typed")
    assert typed.count() == 20
    assert typed.select("log_partition", "log_offset").distinct().count() == 20
    assert spark.read.parquet(f"{out_dir}/out/quarantine").where(F.col("log_offset") == 99).count() == 1


def test_lagging_partition_loses_and_repeats_nothing(spark, out_dir):
    """One partition is appended hours behind the other; copies come back late too."""
    topic, hour = f"{out_dir}/topics/scan_log", 3_600_000
    os.makedirs(topic)
    value = json.dumps({"idTrasaccion": "t", "plu": "1"})
    ahead = [("K", value, 0, i, i, 9 * hour + i) for i in range(5)]
    behind = [("K", value, 1, i, i, hour + i) for i in range(5)]
    for n, rows in enumerate((ahead, behind[:3], behind[2:] + ahead[:2])):
        append_slice(spark, topic, rows, n)
        jobs.run(jobs.ingest_stream(spark, topic, f"{out_dir}/out", f"{out_dir}/ck"))
    typed = spark.read.parquet(f"{out_dir}/out/typed")
    assert sorted((r.log_partition, r.log_offset) for r in typed.collect()) == [(p, i) for p in range(2) for i in range(5)]
    committed = {r.log_partition: r.next_offset for r in read_committed_offsets(spark, f"{out_dir}/ck").collect()}
    assert committed == {0: 5, 1: 5}
