"""Daily sales of every store and product, kept current while scans arrive.

Two stored tables, both in slices by day: ``sales`` has the totals, and
``tickets`` remembers which transactions a total has counted.  A batch reads
only the days it has scans of, so a late upload costs as much as its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import utc_day
from tillwise.operators import changelog, upsert
from tillwise.settings import SCANS, STORES
from tillwise.sources import topics
from tillwise.streaming.jobs import prepare, read_topic_stream, start
from tillwise.streaming.publish import publish_batch

SALES_KEY = ["almacen", "day", "plu"]
TOTALS = ["n_scans", "n_transactions"]
TICKET_KEY = [*SALES_KEY, "idTrasaccion"]
VERSION = ["batch"]  # the batch that wrote a row
SALES_SCHEMA = "almacen string, day date, plu string, batch bigint, n_scans bigint, n_transactions bigint"
TICKET_SCHEMA = "almacen string, day date, plu string, idTrasaccion string, batch bigint"


def _before(spark: SparkSession, path: str, keys: list[str], schema: str, like: DataFrame, batch_id: int) -> DataFrame:
    """A table's rows for the days in ``like``, as ``held``, without those that this batch wrote before a restart."""
    if not upsert.is_table(spark, path):
        return spark.createDataFrame([], schema).alias("held")
    return upsert.read_table(spark, path, keys, VERSION, like, "day").where(F.col("batch") < batch_id).alias("held")


def _same(keys: list[str]):
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"new.{key}").eqNullSafe(F.col(f"held.{key}"))
    return same


def add_scans(scans: DataFrame, stores: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add a batch of typed scans to the stored sales; adding it again changes nothing.

    ``stores`` gives the ``almacen`` of a ``record_key``, the scan's
    transaction.  Scans without a known store count for a null store, scans
    without a product don't count.
    """
    spark = scans.sparkSession
    # Counted before any join, so scans without a transaction are few rows by then.
    lines = scans.where("plu IS NOT NULL").groupBy("idTrasaccion", utc_day("ts").alias("day"), "plu").agg(F.count("*").alias("n"))
    lines = lines.join(stores.select(F.col("record_key").alias("idTrasaccion"), "almacen"), "idTrasaccion", "left").persist()
    tickets = _before(spark, f"{out_dir}/tickets", TICKET_KEY, TICKET_SCHEMA, lines, batch_id)
    new = F.col("new.idTrasaccion").isNotNull() & F.col("held.batch").isNull()
    counted = lines.alias("new").join(tickets, _same(TICKET_KEY), "left").select("new.*", new.alias("_new")).persist()
    totals = counted.groupBy(*SALES_KEY).agg(F.sum("n").alias("n_scans"), F.count_if("_new").alias("n_transactions"))
    sales = _before(spark, f"{out_dir}/sales", SALES_KEY, SALES_SCHEMA, lines, batch_id)
    sums = [(F.col(f"new.{c}") + F.coalesce(F.col(f"held.{c}"), F.lit(0))).alias(c) for c in TOTALS]
    batch = F.lit(batch_id).cast("long").alias("batch")
    current = totals.alias("new").join(sales, _same(SALES_KEY), "left").select(*[f"new.{k}" for k in SALES_KEY], *sums, batch)
    upsert.append(counted.where("_new").select(*TICKET_KEY, batch), TICKET_KEY, VERSION, [], f"{out_dir}/tickets", "day")
    upsert.upsert(spark, current, SALES_KEY, VERSION, TOTALS, f"{out_dir}/sales", "day")
    counted.unpersist()
    lines.unpersist()


def sales_stream(
    spark: SparkSession, topic_dir: str, store_table: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the sales tables in ``out_dir`` current with the scan topic, however late its scans.

    ``store_table`` is a stored lookup table of stores.  Invalid records go to
    ``quarantine``.  Batch sizes and restarts don't change the totals.
    """
    prepare(spark)
    stores = changelog.read_lookup(spark, store_table, list(STORES.fields))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_topic(batch, SCANS).persist()
        publish_batch(topics.reject_rows(decoded, SCANS), f"{out_dir}/quarantine", batch_id)
        add_scans(topics.typed_rows(decoded, SCANS), stores, out_dir, batch_id)
        decoded.unpersist()

    return start(read_topic_stream(spark, topic_dir, files_per_batch), handle, checkpoint)


def read_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scans and distinct transactions per store, UTC day and product, as of now."""
    path = f"{out_dir}/sales"
    known = upsert.is_table(spark, path)
    rows = upsert.read_table(spark, path, SALES_KEY, VERSION) if known else spark.createDataFrame([], SALES_SCHEMA)
    return rows.select(*SALES_KEY, *TOTALS)
