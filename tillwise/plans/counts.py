"""Window counts and lateness monitoring over the customer stage.

Final counts follow the basket program's rules (one clock, one-second grace,
emitted once the window closes); running counts accept records up to a day
late and emit an update per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import baskets, lateness, upsert
from tillwise.plans.run import CheckoutRun
from tillwise.settings import CUSTOMERS, GRACE_MS, HOT_CUSTOMERS, RUNNING_GRACE_MS, SCANS, STORES, WINDOW_MS

COUNT_COLUMNS = ["cliente", "window_start", "window_end", "n_scans"]


def customer_stage_rows(
    spark: SparkSession, source_dir: str, out_dir: str | None, job: str, run: CheckoutRun | None = None
) -> DataFrame:
    """Published customer-stage rows with a customer (the input of every count)."""
    run = run or CheckoutRun(spark, source_dir, out_dir, job)
    run.quarantine([SCANS, CUSTOMERS])
    stage = run.publish_stages(1)[1]
    return stage.where(F.col("cliente").isNotNull())


def window_count_final(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted scans per customer and minute, for windows that have closed."""
    rows = customer_stage_rows(spark, source_dir, out_dir, "window_count_final")
    points = lateness.clock_points(rows, WINDOW_MS, GRACE_MS)
    marked = lateness.mark_late(rows, WINDOW_MS, GRACE_MS, points=points)
    counted = baskets.count_windows(marked.where(~F.col("late")), WINDOW_MS)
    return counted.where(lateness.emitted(F.col("window_end"), GRACE_MS, points)).select(*COUNT_COLUMNS)


def open_windows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Baskets still open when the log ends, which a final-only output never emits."""
    rows = customer_stage_rows(spark, source_dir, out_dir, "open_windows")
    points = lateness.clock_points(rows, WINDOW_MS, GRACE_MS)
    marked = lateness.mark_late(rows, WINDOW_MS, GRACE_MS, points=points)
    counted = baskets.count_windows(marked.where(~F.col("late")), WINDOW_MS)
    return counted.where(~lateness.emitted(F.col("window_end"), GRACE_MS, points)).select(
        *COUNT_COLUMNS, "last_ts"
    )


def running_count_updates(rows: DataFrame, grace_ms: int = RUNNING_GRACE_MS) -> DataFrame:
    """One count update per accepted row: rows of its window up to and including it."""
    marked = lateness.mark_late(rows, WINDOW_MS, grace_ms)
    return baskets.running_counts(marked.where(~F.col("late")), WINDOW_MS)


def window_count_running(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """A fresh count for a customer and minute each time a scan lands in it."""
    rows = customer_stage_rows(spark, source_dir, out_dir, "window_count_running")
    return running_count_updates(rows).select(*COUNT_COLUMNS, "log_partition", "log_offset")


COUNT_KEYS = ["cliente", "window_start"]
# Slices of the stored counts: the UTC day of a window, as a number.
COUNT_DAY = "floor(unix_millis(window_start) / 86400000)"


def apply_count_updates(spark: SparkSession, updates: DataFrame, path: str) -> int:
    """Upsert count updates into the stored table at ``path``.

    The newest update of a key wins, so applying updates again changes
    nothing.  Returns the number of keys changed.
    """
    # Counts only grow in arrival order, so a key's newest update is its
    # largest count: a hash aggregation keeps it before the upsert.
    updates = updates.groupBy(*COUNT_KEYS).agg(
        F.max("n_scans").alias("n_scans"),
        F.max("window_end").alias("window_end"),
    )
    return upsert.upsert(spark, updates, COUNT_KEYS, ["n_scans"], ["window_end"], path, COUNT_DAY)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current count of every customer and minute in a stored table."""
    return upsert.read_table(spark, path, COUNT_KEYS, ["n_scans"]).select(*COUNT_COLUMNS)


def window_count_running_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table of current counts after upserting every running update."""
    run = CheckoutRun(spark, source_dir, out_dir, "window_count_running_upsert")
    rows = customer_stage_rows(spark, source_dir, None, "", run)
    path = run.path("tables", "window_counts")
    apply_count_updates(spark, running_count_updates(rows), path)
    return read_counts(spark, path)


def late_scans(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched scans the basket program drops as late, with the clock that dropped them."""
    rows = customer_stage_rows(spark, source_dir, out_dir, "late_scans")
    marked = lateness.mark_late(rows, WINDOW_MS, GRACE_MS)
    timed = lateness.with_stream_time(marked)
    return timed.where("late").select(
        "cliente", "plu", "ts", "window_start", "stream_time", "log_partition", "log_offset"
    )


def lateness_by_minute(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per minute of event time: rows, rows dropped as late, distinct customers."""
    rows = customer_stage_rows(spark, source_dir, out_dir, "lateness_by_minute")
    marked = lateness.mark_late(rows, WINDOW_MS, GRACE_MS)
    return marked.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("n_late"),
        F.countDistinct("cliente").alias("n_customers"),
    )


def hot_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None, top: int = HOT_CUSTOMERS) -> DataFrame:
    """The customers with the most enriched scans and their share of all of them.

    Counting is a partial aggregation; only the top rows of each task reach
    the final top-k merge.
    """
    rows = customer_stage_rows(spark, source_dir, out_dir, "hot_customers")
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("cliente").agg(F.count(F.lit(1)).alias("n_scans"))
    topk = counts.orderBy(F.desc("n_scans"), F.asc("cliente")).limit(top)
    ranked = topk.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("n_scans"), F.asc("cliente"))),
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "cliente",
        "n_scans",
        (F.col("n_scans") / total).cast("double").alias("share"),
    )


def store_minute_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per store and minute of event time: scans, customers and transactions seen.

    Built on the second enrichment stage (scans that found their customer and
    store).  Distinct counts become a second grouping on (store, minute,
    value), so one busy store's minute is never gathered into one list.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "store_minute_load")
    run.quarantine([SCANS, CUSTOMERS, STORES])
    rows = run.publish_stages(2)[2]
    framed = baskets.with_window(rows, WINDOW_MS)
    return framed.groupBy("almacen", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.countDistinct("cliente").alias("n_customers"),
        F.countDistinct("idTrasaccion").alias("n_transactions"),
    )
