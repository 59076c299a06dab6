"""The basket programs: one basket per customer per minute.

``customer_baskets_replay`` enriches scans with their customer; the checkout
program also adds store and register.  Both publish each enrichment stage,
then gather the last stage per customer and tumbling window under the
lateness rules of a record-at-a-time stream processor, and publish each final
basket once as a record keyed by customer plus window start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import keyed_json, windowed_key
from tillwise.operators import baskets, lateness
from tillwise.plans.run import CheckoutRun
from tillwise.settings import (
    CHECKOUT_BASKETS_TOPIC,
    CUSTOMER_BASKETS_TOPIC,
    CUSTOMERS,
    EXCLUDED_PLU,
    GRACE_MS,
    REGISTERS,
    SCANS,
    STAGE_CUSTOMER,
    STAGE_REGISTER,
    STAGE_STORE,
    STORES,
    WINDOW_MS,
)
from tillwise.sources import topics

BASKET_COLUMNS = ["cliente", "window_start", "window_end", "idTrasaccion", "plu", "last_ts"]
CHECKOUT_EXTRA = ["almacen", "caja"]
DAY_MS = 86_400_000


def final_scans(
    rows: DataFrame,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
    clock_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The rows that final baskets hold: not late, in windows that the last record time has closed."""
    points = lateness.clock_points(rows, window_ms, grace_ms, clock_by)
    marked = lateness.mark_late(rows, window_ms, grace_ms, clock_by, points)
    return marked.where(~F.col("late") & lateness.emitted(F.col("window_end"), grace_ms, points))


def final_baskets(
    rows: DataFrame,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
    last_fields: list[str] | tuple[str, ...] = (),
    clock_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Baskets of accepted rows, for windows the input's last record time has closed.

    ``rows`` are enriched scans with a customer, in any physical order; their
    arrival columns define the order the rules follow.
    """
    return baskets.gather(final_scans(rows, window_ms, grace_ms, clock_by), window_ms, last_fields)


def basket_records(basket_rows: DataFrame, value_fields: list[str]) -> DataFrame:
    """Windowed keyed JSON records of baskets, typed columns kept alongside."""
    return basket_rows.select(
        windowed_key("cliente", "window_start").alias("record_key"),
        keyed_json(value_fields).alias("value"),
        F.col("last_ts").alias("ts"),
        *basket_rows.columns,
    )


def _customer_rows(run: CheckoutRun, scans: DataFrame | None = None, tag: str = "", stage_topic_depth: int = 1) -> DataFrame:
    stages = run.publish_stages(stage_topic_depth, scans, tag)
    return stages[stage_topic_depth].where(F.col("cliente").isNotNull())


def _publish_baskets(run: CheckoutRun, result: DataFrame, topic: str, value_fields: list[str]) -> DataFrame:
    return topics.publish(basket_records(result, value_fields), run.path("topics", topic))


def customer_baskets(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
    basket_topic: str = CUSTOMER_BASKETS_TOPIC,
    exclude_plu: str | None = None,
    clock_by: tuple[str, ...] = (),
    stage_topic: str = STAGE_CUSTOMER,
) -> DataFrame:
    """Run the customer-basket program over whole logs; returns the published baskets.

    ``exclude_plu`` drops scans of that exact product code before the lookup,
    so they neither join, move the clock nor enter a basket.  ``clock_by``
    keeps a separate lateness clock per value of those scan columns.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "customer_baskets", {1: stage_topic})
    run.quarantine([SCANS, CUSTOMERS])
    scans, tag = None, ""
    if exclude_plu is not None:
        scans = run.scans().where(F.col("plu").isNull() | (F.col("plu") != F.lit(exclude_plu)))
        tag = "_filtered"
    rows = _customer_rows(run, scans, tag)
    result = final_baskets(rows, window_ms, grace_ms, clock_by=clock_by)
    return _publish_baskets(run, result, basket_topic, ["idTrasaccion", "cliente", "plu"])


def checkout_baskets(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
    basket_topic: str = CHECKOUT_BASKETS_TOPIC,
    stage_topics: tuple[str, str, str] = (STAGE_CUSTOMER, STAGE_STORE, STAGE_REGISTER),
) -> DataFrame:
    """Run the checkout program: three published stages, then final baskets."""
    run = CheckoutRun(spark, source_dir, out_dir, "checkout_baskets", dict(enumerate(stage_topics, start=1)))
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    rows = _customer_rows(run, stage_topic_depth=3)
    result = final_baskets(rows, window_ms, grace_ms, last_fields=CHECKOUT_EXTRA)
    return _publish_baskets(run, result, basket_topic, ["idTrasaccion", "cliente", "plu", *CHECKOUT_EXTRA])


def customer_baskets_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final baskets per customer and minute with a one-second grace."""
    return customer_baskets(spark, source_dir).select(*BASKET_COLUMNS)


def checkout_baskets_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final checkout baskets with the last arrival's store and register."""
    return checkout_baskets(spark, source_dir).select(*BASKET_COLUMNS, *CHECKOUT_EXTRA)


def customer_baskets_partition_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer baskets with one lateness clock per scan-log partition."""
    return customer_baskets(spark, source_dir, clock_by=("log_partition",)).select(*BASKET_COLUMNS)


def filtered_customer_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer baskets with the carrier-bag code removed before enrichment."""
    return customer_baskets(spark, source_dir, exclude_plu=EXCLUDED_PLU).select(*BASKET_COLUMNS)


def customer_basket_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer baskets as published records: windowed key, JSON value, time."""
    return customer_baskets(spark, source_dir).select("record_key", "value", "ts")


def checkout_basket_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checkout baskets as published records: windowed key, JSON value, time."""
    return checkout_baskets(spark, source_dir).select("record_key", "value", "ts")


def customer_minute_baskets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every enriched scan of a customer and minute in one basket, however late."""
    run = CheckoutRun(spark, source_dir, out_dir, "customer_minute_baskets")
    run.quarantine([SCANS, CUSTOMERS])
    rows = _customer_rows(run)
    return baskets.gather(rows, WINDOW_MS).select(*BASKET_COLUMNS, "n_scans")


def checkout_minute_baskets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fully enriched scan of a customer and minute in one basket, however late."""
    run = CheckoutRun(spark, source_dir, out_dir, "checkout_minute_baskets")
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    rows = _customer_rows(run, stage_topic_depth=3)
    return baskets.gather(rows, WINDOW_MS, CHECKOUT_EXTRA).select(*BASKET_COLUMNS, "n_scans", *CHECKOUT_EXTRA)


def store_daily_baskets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final checkout baskets and their scans per store and UTC day, to compare stores.

    A scan counts for its own store, so a basket that mixes stores counts once
    in each.  Rows are first counted per store, customer and minute, which
    leaves nothing to count distinctly in a busy store's day.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "store_daily_baskets")
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    scans = final_scans(_customer_rows(run, stage_topic_depth=3))
    per_basket = scans.groupBy("almacen", "cliente", "window_start").agg(F.count(F.lit(1)).alias("_scans"))
    day = F.date_from_unix_date(F.floor(F.unix_millis("window_start") / F.lit(DAY_MS)).cast("int"))
    return per_basket.groupBy("almacen", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_baskets"), F.sum("_scans").alias("n_scans")
    )


def transaction_receipts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One receipt per transaction id: its scans in arrival order, oldest first.

    The basket programs group by customer, so two purchases of one customer in
    a minute share a basket; a receipt keeps each transaction apart, for
    reconciling baskets against the tills.  Built from decoded scans with a
    value and a transaction id, before any lookup.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "transaction_receipts")
    run.quarantine([SCANS])
    scans = run.scans().where(F.col("idTrasaccion").isNotNull())
    arrival = [F.col(c) for c in ("appended_at", "log_partition", "log_offset")]
    items = F.sort_array(F.collect_list(F.struct(*arrival, "plu")))
    first = F.min(F.struct(*arrival, "record_key"))
    grouped = scans.groupBy("idTrasaccion").agg(
        items.alias("_items"),
        first.alias("_first"),
        F.count(F.lit(1)).alias("n_scans"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return grouped.select(
        "idTrasaccion",
        F.col("_first.record_key").alias("device"),
        "n_scans",
        "first_ts",
        "last_ts",
        F.array_join(F.transform("_items", lambda x: x.getField("plu")), ",", "null").alias("plus"),
    )
