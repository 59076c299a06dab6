"""Lookups at a past moment, restated baskets, accounting, and the running job."""

import json
import os
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import changelog
from tillwise.plans import audit, baskets, lookups
from tillwise.plans.run import CheckoutRun
from tillwise.settings import CHANGELOGS
from tillwise.sources import topics
from tillwise.streaming import jobs, live, records

from helpers import at, envelope, write_tables

MINUTE = 60_000


def _value(field, key, value):
    return json.dumps({"idTrasaccion": key, field: value})


def made_up_logs(seed=1, transactions=25):
    """Invented logs: late scans, customers that change or come after the scan, deletes and copies."""
    rng, logs = random.Random(seed), {t: [] for t in ("scan_log", "customer_log", "store_log", "register_log")}
    for n in range(transactions):
        tid, start = f"t{n}", 10 * MINUTE + n * 9_000
        for table, field, names in (
            ("customer_log", "cliente", ["ana", "bob", None]), ("store_log", "almacen", ["S1", "S2"]), ("register_log", "caja", ["R1", "R2"])
        ):
            for _ in range(rng.choice([1, 1, 2])):
                when = start + rng.choice([-500, -500, -500, 4_000])
                logs[table].append([tid, _value(field, tid, rng.choice(names)), when, when])
            if rng.random() < 0.1:
                logs[table].append([tid, None, start + 2_000, start + 2_000])
        for i in range(rng.randint(1, 5)):
            ts = start + i * 1_000
            logs["scan_log"].append(["A1", _value("plu", tid, str(rng.randint(1, 9))), ts, ts + rng.choice([10, 10, 10, 150_000])])
    logs["scan_log"].append(["A1", "{broken", 11 * MINUTE, 11 * MINUTE])
    tables = {}
    for table, rows in logs.items():
        offsets, tables[table] = [5, 100], []
        for key, value, ts, appended in sorted(rows, key=lambda r: r[3]):
            part = rng.randrange(2)
            tables[table].append((key, value, part, offsets[part], ts, appended))
            offsets[part] += 1
    return tables


def test_history_holds_one_value_at_a_time(spark):
    rows = [("a", "x", 10), ("a", "x", 20), ("a", None, 30), ("a", "y", 40), ("a", "z", 40), ("b", None, 5), ("b", "q", 50), (None, "n", 1)]
    changes = spark.createDataFrame(
        [(k, k, v, v is None, at(ms), 0, i) for i, (k, v, ms) in enumerate(rows)],
        "record_key string, idTrasaccion string, cliente string, is_null_value boolean, appended_at timestamp, log_partition int, log_offset long",
    )
    got = changelog.history(changes, ["idTrasaccion", "cliente"]).orderBy("record_key", "valid_from").collect()
    assert [(r.record_key, r.cliente, r.valid_from, r.valid_to) for r in got] == [
        ("a", "x", at(10), at(20)), ("a", "x", at(20), at(30)), ("a", "z", at(40), None), ("b", "q", at(50), None),
    ]


def test_open_intervals_are_the_latest_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    current = lookups.lookup_history(spark, tables).where("valid_to IS NULL").select("topic", "record_key", "idTrasaccion", "attribute")
    latest = [lookups.customer_latest, lookups.store_latest, lookups.register_latest]
    expected = [
        (spec.topic, r.record_key, r.idTrasaccion, r[spec.topic]) for spec, f in zip(CHANGELOGS, latest) for r in f(spark, tables).collect()
    ]
    assert sorted(map(tuple, current.collect()), key=str) == sorted(expected, key=str)


def test_lookups_in_the_past_equal_a_scan_by_scan_search(spark, out_dir):
    logs = made_up_logs()
    run = CheckoutRun(spark, write_tables(spark, f"{out_dir}/in", logs), f"{out_dir}/run")

    def held(table, field, key, when):
        """The last record of ``key`` appended by ``when``: its own id and value, None if deleted or absent."""
        past = [r for r in logs[table] if r[0] == key and r[5] <= when]
        last = max(past, key=lambda r: (r[5], r[2], r[3]))[1] if past else None
        return None if last is None else (json.loads(last)["idTrasaccion"], json.loads(last)[field])

    expected = []
    for _, value, part, offset, _, appended in logs["scan_log"]:
        if value.startswith("{broken"):
            continue
        key, found = json.loads(value)["idTrasaccion"], []
        for spec in CHANGELOGS:
            hit = held(spec.table, spec.topic, key, appended) if len(found) == len([f for f in found if f]) else None
            found.append(hit)
            key = hit and hit[0]
        reached = next((i for i, hit in enumerate(found) if hit is None), 3)
        if reached:
            expected.append((part, offset, reached, found[0][1], found[1] and found[1][1]))
    got = run.enriched_as_of(3).select("log_partition", "log_offset", "stages", "cliente", "almacen").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_restated_baskets_are_complete_and_stay_so(spark, data_dir, out_dir):
    tables = f"{data_dir}/sf0.001"
    corrections = audit.checkout_basket_restatement(spark, tables, out_dir)
    assert {r.action for r in corrections.select("action").distinct().collect()} == {"insert", "update", "delete"}
    columns = [*audit.BASKET_KEY, *audit.RESTATED]
    stored = sorted(map(tuple, audit.read_baskets(spark, f"{out_dir}/baskets").select(columns).collect()), key=str)
    whole = sorted(map(tuple, baskets.checkout_minute_baskets(spark, tables).select(columns).collect()), key=str)
    still_open = set(whole) - set(stored)
    assert len(whole) - len(stored) == len(still_open) < 5 and not set(stored) - set(whole)
    assert audit.apply_restatement(spark, corrections, f"{out_dir}/baskets") == 0


def test_every_scan_has_one_outcome(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    counts = audit.checkout_scan_accounting(spark, tables)
    by_outcome = {r.outcome: r.n for r in counts.groupBy("outcome").agg(F.sum("n_records").alias("n")).collect()}
    assert sum(by_outcome.values()) == spark.read.parquet(f"{tables}/scan_log.parquet").select("log_partition", "log_offset").distinct().count()
    lost = {r.stage: r["count"] for r in lookups.lookup_misses(spark, tables).groupBy("stage").count().collect()}
    assert {stage: by_outcome[stage] for stage in lost} == lost
    with pytest.raises(RuntimeError, match="log partition"):
        audit.balanced(counts.where("outcome <> 'basket'"), spark.read.parquet(f"{tables}/scan_log.parquet").distinct())


def test_ranges_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(records, "SPAN", 10)
    offsets = [1, 2, 3, 7, 9, 10, 11, 25]
    taken = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "log_partition int, log_offset long")
    ranges = records.offset_ranges(taken)
    assert sorted((r.first, r.last) for r in ranges.where("log_partition = 1").collect()) == [(1, 3), (7, 7), (9, 9), (10, 11), (25, 25)]
    asked = spark.createDataFrame([(1, o) for o in range(30)] + [(2, 1)], "log_partition int, log_offset long")
    left = sorted(map(tuple, records.outside(asked, ranges).collect()))
    assert left == [(1, o) for o in range(30) if o not in offsets] + [(2, 1)]


def test_one_pass_over_the_offsets_finds_ranges_and_copies(spark, out_dir):
    log = spark.createDataFrame([(0, o, "x") for o in (1, 2, 2, 3, 7, 7, 7)], "log_partition int, log_offset long, value string")
    ranges = records.offset_ranges(log)
    assert ranges._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert sorted((r.first, r.last, r.copied) for r in ranges.collect()) == [(1, 3, [2]), (7, 7, [7])]
    first = records.new_records(log, out_dir, 0)
    assert sorted(r.log_offset for r in first.collect()) == [1, 2, 3, 7]
    later = spark.createDataFrame([(0, o, "x") for o in (3, 5, 5, 7, 8)], log.schema)
    for _ in range(2):  # a batch that runs again takes the same records
        assert sorted(r.log_offset for r in records.new_records(later, out_dir, 1).collect()) == [5, 8]


def test_running_job_equals_the_replay_however_logs_lag(spark, out_dir, monkeypatch):
    """Slices that cut every log elsewhere, one partition behind the others, and copies of old records."""
    monkeypatch.setattr(live, "PARTS_PER_BASE", 2)
    logs = made_up_logs(seed=4)
    run = CheckoutRun(spark, write_tables(spark, f"{out_dir}/in", logs), f"{out_dir}/run")
    seen = run.publish_stages(3, as_of=True)
    folders = {table: f"{out_dir}/topics/{table}" for table in [*logs, live.ENDS]}
    for folder in folders.values():
        os.makedirs(folder)
    rng = random.Random(7)
    cuts = {(table, part): sorted(rng.random() for _ in range(2)) for table in logs for part in (0, 1)}
    cuts["customer_log", 0] = [0, 0]  # comes with the last slice only
    for i in range(3):
        for table, rows in logs.items():
            now = []
            for part in (0, 1):
                of_part = [r for r in rows if r[2] == part]
                bounds = [0, *[int(c * len(of_part)) for c in cuts[table, part]], len(of_part)]
                now += of_part[max(0, bounds[i] - 2) : bounds[i + 1]]  # two records again
            envelope(spark, now).write.parquet(f"{folders[table]}/_hidden{i}")
            os.rename(f"{folders[table]}/_hidden{i}", f"{folders[table]}/slice={i}")
        ends = [(t, p, 1 + max(r[3] for r in rows if r[2] == p), at(10**9)) for t, rows in logs.items() for p in (0, 1)]
        if not i:
            spark.createDataFrame(ends, live.ENDS_SCHEMA).write.parquet(f"{folders[live.ENDS]}/slice=0")
        jobs.run(live.live_checkout(spark, folders, folders[live.ENDS], f"{out_dir}/live", f"{out_dir}/checkpoint"))
    columns = ["topic", "key", "value", "log_partition", "log_offset"]
    published = spark.read.parquet(f"{out_dir}/live/stages").select(columns)
    expected = [(run.stage_topics[n], *r) for n, rows in seen.items() for r in rows.select(columns[1:]).collect()]
    assert sorted(map(tuple, published.collect())) == sorted(expected)
    names = [*baskets.BASKET_COLUMNS, *baskets.CHECKOUT_EXTRA]
    replay = baskets.final_baskets(seen[3].where("cliente IS NOT NULL"), last_fields=baskets.CHECKOUT_EXTRA).select(names)
    got = spark.read.parquet(f"{out_dir}/live/prueba3").select(names)
    assert got.count() > 3 and sorted(map(tuple, got.collect())) == sorted(map(tuple, replay.collect()))
    assert spark.read.parquet(f"{out_dir}/live/quarantine").count() == 1
    latest = live.read_live_table(spark, f"{out_dir}/live", "almacen").select("record_key", "almacen")
    assert sorted(latest.collect()) == sorted(run.latest(CHANGELOGS[1]).select("record_key", "almacen").collect())


def test_running_job_decodes_every_record_once(spark, out_dir, monkeypatch):
    decoded, decode_topic = spark.sparkContext.accumulator(0), topics.decode_topic
    counted = F.udf(lambda offset: decoded.add(1) is None, "boolean").asNondeterministic()
    monkeypatch.setattr(topics, "decode_topic", lambda records, spec: decode_topic(records.where(counted("log_offset")), spec))
    logs = made_up_logs(seed=4, transactions=20)
    batch = reduce(DataFrame.unionByName, [envelope(spark, rows).coalesce(1).withColumn("table", F.lit(table)) for table, rows in logs.items()])
    live.LiveCheckout(f"{out_dir}/live", f"{out_dir}/state").step(batch, 0)
    assert decoded.value == batch.distinct().count()


def test_stages_of_two_times_share_the_records_that_are_alike(spark, out_dir):
    source = write_tables(spark, f"{out_dir}/in", made_up_logs(seed=4, transactions=60))
    run = CheckoutRun(spark, source, f"{out_dir}/run")
    compared = run.publish_compared_stages(3)
    columns = [c for c in compared.columns if c != "lookups"]
    for as_of, other in ((True, "now"), (False, "then")):
        got = compared.where(F.col("lookups") != other).select(columns).collect()
        expected = run.publish_stages(3, as_of=as_of)[3].select(columns).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)
    assert {r.lookups for r in compared.select("lookups").distinct().collect()} == {"then", "now", "both"}
    records = compared.where("lookups = 'both'").groupBy("log_partition", "log_offset").count()
    assert records.where("count > 1").isEmpty()
