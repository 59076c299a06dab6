"""Lateness, baskets and counts on the ten-row window example and on random logs."""

import random
import re

from pyspark.sql import functions as F

from tillwise.operators import baskets, lateness
from tillwise.plans.baskets import final_baskets
from tillwise.plans.counts import running_count_updates

from helpers import at

# seq, cliente, idTrasaccion, plu, ts (ms): one partition, arrival order = seq.
TEN_ROWS = [
    (0, "ana", "t1", "10", 10000),
    (1, "ana", "t1", "20", 50000),
    (2, "ana", "t2", "30", 20000),
    (3, "bob", "t3", "40", 60000),
    (4, "bob", "t3", "50", 60999),
    (5, "ana", "t2", "60", 59999),
    (6, "bob", "t3", "70", 61000),
    (7, "ana", "t2", "80", 30000),
    (8, "ana", "t2", "90", 31000),
    (9, "cy", "t4", "99", 121000),
]


def stage_rows(spark, rows):
    data = [(c, i, p, at(ts), at(1_000_000 + seq), 0, seq) for seq, c, i, p, ts in rows]
    return spark.createDataFrame(
        data,
        "cliente string, idTrasaccion string, plu string, ts timestamp, appended_at timestamp, "
        "log_partition int, log_offset long",
    )


def test_final_baskets_of_the_window_example(spark):
    got = final_baskets(stage_rows(spark, TEN_ROWS)).orderBy("window_start").collect()
    assert [(r.cliente, r.idTrasaccion, r.plu, r.last_ts) for r in got] == [
        ("ana", "t2", "60,30,20,10", at(59999)),
        ("bob", "t3", "70,50,40", at(61000)),
    ]
    assert [r.n_scans for r in got] == [4, 3]


def test_late_rows_and_their_clock(spark):
    marked = lateness.with_stream_time(lateness.mark_late(stage_rows(spark, TEN_ROWS), 60_000, 1_000))
    late = {r.log_offset: r.stream_time for r in marked.where("late").collect()}
    assert late == {7: at(61000), 8: at(61000)}


def test_running_counts_with_a_day_of_grace(spark):
    rows = running_count_updates(stage_rows(spark, TEN_ROWS)).orderBy("log_offset").collect()
    assert [r.n_scans for r in rows] == [1, 2, 3, 1, 2, 4, 3, 5, 6, 1]


def test_reducer_edge_cases(spark):
    rows = [
        (0, "a", "t", "7", 1000), (1, "a", "t", "7", 2000),
        (2, "b", "t", None, 1000),
        (3, "c", "t", "7", 1000), (4, "c", "t", None, 2000),
        (5, "z", "t", "0", 999_000),
    ]
    got = {r.cliente: r.plu for r in baskets.gather(stage_rows(spark, rows), 60_000).collect()}
    assert got["a"] == "7,7"
    assert got["b"] is None
    assert got["c"] == "null,7"


def simulate(rows, window_ms=60_000, grace_ms=1_000, clock_of=lambda r: 0):
    """Record-at-a-time model of the stream processor: rows are (seq, cliente, id, plu, ts, partition)."""
    clocks, late, state = {}, set(), {}
    for seq, c, i, p, ts, part in sorted(rows):
        key = clock_of((seq, c, i, p, ts, part))
        clocks[key] = max(clocks.get(key, ts), ts)
        start = (ts // window_ms) * window_ms
        if start + window_ms + grace_ms <= clocks[key]:
            late.add(seq)
            continue
        b = state.get((c, start))
        if b is None:
            state[(c, start)] = [p, i, ts, 1]
        else:
            b[0] = ("null" if p is None else p) + "," + ("null" if b[0] is None else b[0])
            b[1], b[2], b[3] = i, max(b[2], ts), b[3] + 1
    last = max(r[4] for r in rows)
    final = {k: v for k, v in state.items() if k[1] + window_ms + grace_ms <= last}
    return late, final


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows, t = [], 0
    for seq in range(n):
        t += rnd.randint(0, 9000)
        ts = t - (rnd.randint(0, 200_000) if rnd.random() < 0.15 else rnd.randint(0, 3000))
        plu = None if rnd.random() < 0.05 else str(rnd.randint(1, 50))
        rows.append((seq, f"c{rnd.randint(0, 6)}", f"t{rnd.randint(0, 30)}", plu, max(ts, 0), rnd.randint(0, 2)))
    return rows


def as_frame(spark, rows):
    data = [(c, i, p, at(ts), at(10_000_000 + seq), part, seq) for seq, c, i, p, ts, part in rows]
    rnd = random.Random(len(rows))
    rnd.shuffle(data)
    return spark.createDataFrame(
        data,
        "cliente string, idTrasaccion string, plu string, ts timestamp, appended_at timestamp, "
        "log_partition int, log_offset long",
    ).repartition(5)


def test_one_clock_matches_record_at_a_time_replay(spark):
    for seed in (1, 2, 3):
        rows = random_rows(seed)
        late, final = simulate(rows)
        frame = as_frame(spark, rows)
        got_late = {r.log_offset for r in lateness.mark_late(frame, 60_000, 1_000).where("late").collect()}
        assert got_late == late
        got = {
            (r.cliente, round(r.window_start.timestamp() * 1000)): [r.plu, r.idTrasaccion, round(r.last_ts.timestamp() * 1000), r.n_scans]
            for r in final_baskets(frame).collect()
        }
        assert got == {k: v for k, v in final.items()}


def test_partition_clocks_match_record_at_a_time_replay(spark):
    rows = random_rows(7)
    late, _ = simulate(rows, clock_of=lambda r: r[5])
    frame = as_frame(spark, rows)
    got = lateness.mark_late(frame, 60_000, 1_000, clock_by=["log_partition"]).where("late")
    assert {r.log_offset for r in got.collect()} == late


def test_stream_time_matches_running_maximum(spark):
    rows = random_rows(11)
    frame = as_frame(spark, rows)
    got = {r.log_offset: round(r.stream_time.timestamp() * 1000) for r in lateness.with_stream_time(frame, 5_000).collect()}
    running, expect = None, {}
    for seq, *_rest in sorted(rows):
        ts = rows[seq][4]
        running = ts if running is None else max(running, ts)
        expect[seq] = running
    assert got == expect


def test_basket_plan_stays_in_the_jvm(spark):
    frame = as_frame(spark, random_rows(5, 50))
    plan = final_baskets(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_running_counts_across_append_blocks_match_replay(spark):
    rows = random_rows(13, 300)
    expect, seen = {}, {}
    clock = None
    for seq, c, _i, _p, ts, _part in sorted(rows):
        clock = ts if clock is None else max(clock, ts)
        start = (ts // 60_000) * 60_000
        if start + 60_000 + 86_340_000 <= clock:
            continue
        seen[(c, start)] = seen.get((c, start), 0) + 1
        expect[seq] = seen[(c, start)]
    # Spread append times over many one-second blocks.
    data = [(c, i, p, at(ts), at(10_000_000 + 700 * seq), part, seq) for seq, c, i, p, ts, part in rows]
    frame = spark.createDataFrame(
        data,
        "cliente string, idTrasaccion string, plu string, ts timestamp, appended_at timestamp, "
        "log_partition int, log_offset long",
    ).repartition(4)
    got = {r.log_offset: r.n_scans for r in running_count_updates(frame).collect()}
    assert got == expect


def test_count_upserts_are_idempotent(spark, out_dir):
    from tillwise.plans.counts import apply_count_updates, read_counts

    frame = as_frame(spark, random_rows(17, 200))
    updates = running_count_updates(frame)
    path = f"{out_dir}/counts"
    apply_count_updates(spark, updates, path)
    first = sorted(read_counts(spark, path).select("cliente", "window_start", "n_scans").collect())
    assert apply_count_updates(spark, updates, path) == 0
    assert sorted(read_counts(spark, path).select("cliente", "window_start", "n_scans").collect()) == first
    final = baskets.count_windows(lateness.mark_late(frame, 60_000, 86_340_000).where(~F.col("late")), 60_000)
    assert first == sorted(final.select("cliente", "window_start", "n_scans").collect())


def test_lateness_with_records_appended_at_the_same_instant(spark):
    rnd = random.Random(23)
    rows = []
    for seq in range(300):
        ts = 60_000 * rnd.randint(0, 12) + rnd.randint(0, 59_999)
        rows.append((seq, f"c{rnd.randint(0, 3)}", "t", str(seq), ts, rnd.randint(0, 3), 10_000_000 + (seq // 6) * 1000))
    order = sorted(rows, key=lambda r: (r[6], r[5], r[0]))
    clock, late = None, set()
    for seq, _c, _i, _p, ts, _part, _at in order:
        clock = ts if clock is None else max(clock, ts)
        if (ts // 60_000) * 60_000 + 61_000 <= clock:
            late.add(seq)
    data = [(c, i, p, at(ts), at(app), part, seq) for seq, c, i, p, ts, part, app in rows]
    frame = spark.createDataFrame(
        data,
        "cliente string, idTrasaccion string, plu string, ts timestamp, appended_at timestamp, "
        "log_partition int, log_offset long",
    ).repartition(3)
    got = {r.log_offset for r in lateness.mark_late(frame, 60_000, 1_000).where("late").collect()}
    assert got == late


def test_basket_plan_aggregates_by_hash_and_never_windows_the_scans(spark):
    frame = as_frame(spark, random_rows(19, 120))
    plan = final_baskets(frame)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    # The running minimum runs over the stored per-minute table, before this plan.
    assert "Window" not in plan


def test_copy_removal_is_a_hash_aggregation(spark):
    from tillwise.sources import logs

    from helpers import envelope

    rows = [("K", '{"plu":"1"}', 0, i % 3, 1_000, 2_000) for i in range(9)]
    plan = logs.distinct_records(envelope(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_records_without_copies_are_not_shuffled(spark):
    from tillwise.sources import logs

    from helpers import envelope

    single = [("K", '{"plu":"1"}', 0, i, 1_000, 2_000) for i in range(9)]
    plan = logs.distinct_records(envelope(spark, single))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    copied = envelope(spark, single + single[:4])
    for max_ids in (0, 10):
        rows = logs.distinct_records(copied, max_ids=max_ids).collect()
        assert sorted(r.log_offset for r in rows) == list(range(9))


def test_baskets_bring_their_scans_together_once(spark):
    plan = baskets.gather(as_frame(spark, random_rows(23, 60)), 60_000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1


def test_baskets_join_products_newest_first_over_blocks(spark):
    rows = random_rows(29, 400)
    data = [(c, i, p, at(ts), at(10_000_000 + 350 * seq), part, seq) for seq, c, i, p, ts, part in rows]
    frame = spark.createDataFrame(
        data,
        "cliente string, idTrasaccion string, plu string, ts timestamp, appended_at timestamp, "
        "log_partition int, log_offset long",
    ).repartition(4)
    expect = {}
    for _seq, c, i, p, ts, _part in sorted(rows):
        expect.setdefault((c, at(ts // 60_000 * 60_000)), []).insert(0, (p, i))
    got = {(r.cliente, r.window_start): (r.plu, r.idTrasaccion, r.n_scans) for r in baskets.gather(frame, 60_000).collect()}
    texts = {
        k: v[0][0] if len(v) == 1 else ",".join("null" if p is None else p for p, _ in v) for k, v in expect.items()
    }
    assert got == {k: (texts[k], v[0][1], len(v)) for k, v in expect.items()}


def test_final_baskets_read_their_input_once_after_the_clock_points(spark, out_dir):
    as_frame(spark, random_rows(31, 50)).write.parquet(f"{out_dir}/stage")
    plan = final_baskets(spark.read.parquet(f"{out_dir}/stage"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"{out_dir}/stage]") == 1


def test_baskets_move_their_scans_without_the_window(spark):
    plan = baskets.gather(as_frame(spark, random_rows(23, 60)), 60_000)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cliente" in plan
    assert not re.search(r"hashpartitioning\(cliente#\d+, window_start", plan)
