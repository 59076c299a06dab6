"""Daily sales kept while scans arrive: against plain counting, with repeats and failures midway."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest

from tillwise.operators import upsert
from tillwise.streaming import jobs, sales

from helpers import at
from test_streaming import append_slice

DAY = 86_400_000
STORE_OF = {"t1": "S1", "t2": "S1", "t3": "s1", "t4": None}


@pytest.fixture(scope="module")
def scans():
    """Scans made up for the test: (transaction, product, time), some late, unknown or without a clock."""
    pick = random.Random(7)
    ids, products, days = [*STORE_OF, "unknown", None, ""], ["121", "0121", "", None], [0, 20_000, 20_001]
    return [(pick.choice(ids), pick.choice(products), pick.choice(days) * DAY + pick.choice([0, DAY - 1])) for _ in range(120)]


def counted(scans):
    """Per store, day and product: scans, and distinct transactions."""
    totals, seen = Counter(), {}
    for ticket, plu, ms in scans:
        if plu is not None:
            key = (STORE_OF.get(ticket), dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY), plu)
            totals[key] += 1
            seen.setdefault(key, set()).update({ticket} - {None})
    return {key: (n, len(seen[key])) for key, n in totals.items()}


def result(spark, path):
    rows = sales.read_sales(spark, path).collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {tuple(row[:3]): tuple(row[3:]) for row in rows}


def stores(spark):
    return spark.createDataFrame([(k, k, v) for k, v in STORE_OF.items()], "record_key string, idTrasaccion string, almacen string")


def test_a_batch_that_fails_midway_or_runs_again_counts_once(spark, out_dir, scans, monkeypatch):
    assert result(spark, out_dir) == {}

    def add(batch, number):
        rows = [(ticket, plu, at(ms)) for ticket, plu, ms in batch]
        sales.add_scans(spark.createDataFrame(rows, "idTrasaccion string, plu string, ts timestamp"), stores(spark), out_dir, number)

    add(scans[:70], 0)
    with monkeypatch.context() as broken:
        broken.setattr(upsert, "upsert", lambda *args: 1 / 0)  # stops between the two tables
        with pytest.raises(ZeroDivisionError):
            add(scans[70:], 1)
    assert result(spark, out_dir) == counted(scans[:70])
    for _ in range(2):
        add(scans[70:], 1)
        assert result(spark, out_dir) == counted(scans)
    add([], 2)
    assert result(spark, out_dir) == counted(scans)


def test_the_stream_counts_resent_scans_but_no_copies(spark, out_dir, scans):
    topic = f"{out_dir}/topics/scan_log"
    os.makedirs(topic)
    stores(spark).write.parquet(f"{out_dir}/stores")
    rows = [("K", json.dumps({"idTrasaccion": t, "plu": p}), 0, i, ms, i) for i, (t, p, ms) in enumerate(scans)]
    rows.append(("K", "{bad", 0, len(rows), 0, len(rows)))
    for number, part in enumerate((rows[:50], rows[40:])):  # ten records are delivered twice
        append_slice(spark, topic, part, number)
        jobs.run(sales.sales_stream(spark, topic, f"{out_dir}/stores", f"{out_dir}/out", f"{out_dir}/checkpoint"))
    assert result(spark, f"{out_dir}/out") == counted(scans)
    assert spark.read.parquet(f"{out_dir}/out/quarantine").count() == 1
