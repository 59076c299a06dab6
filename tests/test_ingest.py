"""Ingest of clean, empty and growing logs."""

from tillwise.plans import baskets, ingest, lookups
from tillwise.settings import ALL_TOPICS

from helpers import write_tables

GOOD = ("A1", '{"idTrasaccion":"t1","plu":"7"}', 0, 0, 1_000, 2_000)
BAD = ("A1", "{bad", 0, 1, 1_000, 2_001)
LATER_BAD = ("A1", "[]", 0, 2, 1_000, 2_002)


def logs(spark, folder, scans):
    return write_tables(spark, folder, {t.table: scans if t.table == "scan_log" else [] for t in ALL_TOPICS})


def test_rejects_of_clean_and_growing_logs(spark, out_dir):
    source = f"{out_dir}/logs"
    for scans, offsets in [([GOOD], []), ([GOOD], []), ([GOOD, BAD], [1]), ([GOOD, BAD, BAD, LATER_BAD], [1, 2])]:
        rejects = ingest.ingest_rejects(spark, logs(spark, source, scans))
        assert sorted(r.log_offset for r in rejects.collect()) == offsets


def test_second_ingest_into_the_folder_of_a_clean_run(spark, out_dir):
    source = logs(spark, f"{out_dir}/logs", [GOOD])
    for _ in range(2):
        assert ingest.scan_json_ingest(spark, source, f"{out_dir}/run").count() == 1


def test_scans_without_matches_and_empty_logs_give_no_rows(spark, out_dir):
    for name, scans in [("unmatched", [GOOD]), ("empty", [])]:
        source = logs(spark, f"{out_dir}/{name}", scans)
        assert lookups.scan_register_join(spark, source).collect() == []
        assert baskets.checkout_baskets_replay(spark, source).collect() == []


def test_store_days_add_up_to_the_final_baskets(spark, data_dir):
    days = baskets.store_daily_baskets(spark, f"{data_dir}/sf0.001").collect()
    final = baskets.checkout_baskets(spark, f"{data_dir}/sf0.001").collect()
    assert sum(d.n_scans for d in days) == sum(b.n_scans for b in final)
    assert sum(d.n_baskets for d in days) >= len(final)
    assert {d.day for d in days} == {b.window_start.date() for b in final}
