"""Checking and correcting finished checkout runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets, lateness, lookup, upsert
from tillwise.plans.baskets import CHECKOUT_EXTRA
from tillwise.plans.run import CheckoutRun
from tillwise.session import stored
from tillwise.settings import CUSTOMERS, GRACE_MS, REGISTERS, SCANS, STORES, WINDOW_MS
from tillwise.sources import decode

BASKET_KEY = ["cliente", "window_start"]
BASKET_DAY = "floor(unix_millis(window_start) / 86400000)"  # slices of the stored baskets
RESTATED = ["idTrasaccion", "plu", *CHECKOUT_EXTRA, "last_ts"]


# -- restatement -------------------------------------------------------------
def store_baskets(published: DataFrame, path: str) -> None:
    """Store baskets as a table that restatements can correct."""
    rows = published.select(*BASKET_KEY, *RESTATED, F.lit(False).alias("deleted"), F.lit(0).cast("long").alias("revision"))
    upsert.create_table(rows, BASKET_KEY, ["revision"], ["deleted", *RESTATED], path, BASKET_DAY)


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """The baskets of a stored table, with all corrections made so far."""
    return upsert.read_table(spark, path, BASKET_KEY, ["revision"]).where("NOT deleted").select(*BASKET_KEY, *RESTATED)


def restatement(published: DataFrame, complete: DataFrame) -> DataFrame:
    """What turns the ``published`` baskets into the ``complete`` ones, a row per basket that differs.

    ``action`` is insert, update or delete; the other columns hold the complete
    basket's values.
    """
    old = published.select(*BASKET_KEY, F.struct(*RESTATED).alias("_old"))
    new = complete.select(*BASKET_KEY, F.struct(*RESTATED).alias("_new"))
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    both = old.join(new, BASKET_KEY, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select(*BASKET_KEY, action.alias("action"), *[F.col(f"_new.{c}").alias(c) for c in RESTATED])


def apply_restatement(spark: SparkSession, rows: DataFrame, path: str, revision: int = 1) -> int:
    """Correct the stored baskets at ``path``; returns how many changed.

    Revisions count up from 1.  Applying one again changes nothing.
    """
    changes = rows.select(
        *BASKET_KEY, *RESTATED, (F.col("action") == "delete").alias("deleted"), F.lit(revision).cast("long").alias("revision")
    )
    return upsert.upsert(spark, changes, BASKET_KEY, ["revision"], ["deleted", *RESTATED], path, BASKET_DAY)


def checkout_basket_restatement(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct published checkout baskets for late scans and lookups that changed afterwards.

    The published baskets saw every lookup table as it stood when a scan
    arrived, and no late scans.  The complete ones hold every scan, looked up in
    the tables as the logs leave them; windows still open aren't restated.
    Stores the published baskets as a table, applies the corrections to it and
    returns them.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "basket_restatement")
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    rows = run.publish_compared_stages(3).where(F.col("cliente").isNotNull())
    seen, latest = F.col("lookups") != lookup.NOW, F.col("lookups") != lookup.THEN
    points = lateness.clock_points(rows.where(seen), WINDOW_MS, GRACE_MS)
    marked = lateness.mark_late(rows, WINDOW_MS, GRACE_MS, points=points)
    closed = marked.where(lateness.emitted(F.col("window_end"), GRACE_MS, points))
    published = seen & ~F.col("late")
    store_baskets(baskets.gather(closed.where(published), WINDOW_MS, CHECKOUT_EXTRA), run.path("baskets"))
    # Baskets made of the same rows are equal; only the others are gathered again and compared.
    unlike = lookup.checked(closed.where(published != latest).select(*BASKET_KEY).distinct(), "unlike-baskets")
    whole = baskets.gather(closed.where(latest).join(unlike, BASKET_KEY, "left_semi"), WINDOW_MS, CHECKOUT_EXTRA)
    before = read_baskets(spark, run.path("baskets")).join(unlike, BASKET_KEY, "left_semi")
    corrections = stored(restatement(before, whole), "restatement")
    apply_restatement(spark, corrections, run.path("baskets"))
    return corrections


# -- accounting --------------------------------------------------------------
def outcomes(run: CheckoutRun) -> DataFrame:
    """Every scan record's ``log_partition`` and the one ``outcome`` it had in a checkout run.

    In order: set aside as invalid, without a value, lost at a lookup (named by
    its topic), without a customer, late, in a window still open, or in a
    basket.
    """
    arrived = run.decoded(SCANS)
    early = arrived.where(~F.col("valid") | (F.col("status") == decode.NULL)).select(
        "log_partition", F.when(~F.col("valid"), "invalid").otherwise("null_value").alias("outcome")
    )
    enriched = stored(run.enriched(3, keep_misses=True), "accounted")
    lost = lookup.misses(enriched).select("log_partition", F.col("stage").alias("outcome"))
    found = enriched.where("stages = 3")
    nobody = found.where("cliente IS NULL").select("log_partition", F.lit("no_customer").alias("outcome"))
    rows = found.where("cliente IS NOT NULL")
    points = lateness.clock_points(rows, WINDOW_MS, GRACE_MS)
    marked = lateness.mark_late(rows, WINDOW_MS, GRACE_MS, points=points)
    closed = F.coalesce(lateness.emitted(F.col("window_end"), GRACE_MS, points), F.lit(False))
    kept = marked.select("log_partition", F.when(F.col("late"), "late").when(closed, "basket").otherwise("open").alias("outcome"))
    return early.unionByName(lost).unionByName(nobody).unionByName(kept)


def balanced(counts: DataFrame, records: DataFrame) -> DataFrame:
    """``counts`` (log_partition, outcome, n_records), failing if a partition's don't add up to its ``records``."""
    expected = records.groupBy("log_partition").agg(F.count("*").alias("_expected"))
    found = counts.groupBy("log_partition").agg(F.sum("n_records").alias("_found"))
    off = expected.join(found, "log_partition", "full").where(~F.col("_expected").eqNullSafe(F.col("_found")))
    wrong = off.orderBy("log_partition").head()  # one row per log partition at most
    if wrong:
        raise RuntimeError(
            f"log partition {wrong['log_partition']} has {wrong['_expected']} records, but outcomes for {wrong['_found']}"
        )
    return counts


def checkout_scan_accounting(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many scan records reached a basket and where each of the others was lost, per log partition."""
    run = CheckoutRun(spark, source_dir, out_dir, "scan_accounting")
    run.quarantine([SCANS, CUSTOMERS, STORES, REGISTERS])
    counts = outcomes(run).groupBy("log_partition", "outcome").agg(F.count("*").alias("n_records"))
    return balanced(stored(counts, "outcomes"), run.decoded(SCANS))
