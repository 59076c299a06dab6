"""Reports for planning: what sells together, which sets sell, how long to wait, which devices fail."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import epoch_ms, utc_day
from tillwise.operators import baskets, changelog, lateness
from tillwise.plans.counts import customer_stage_rows
from tillwise.plans.run import CheckoutRun
from tillwise.session import stored
from tillwise.settings import GRACE_MS, PLU_SETS, SCANS, WINDOW_MS
from tillwise.sources.logs import distinct_records, read_log

SUPPORT = 0.001  # share of the transactions that a pair of products must occur in
GRACES_S = (1, 10, 60, 300, 900, 1800, 3600)
UNSET_CLOCK_MS = 31_536_000_000  # devices without a clock stamp records in 1970


# -- products bought together --------------------------------------------------
def affinity(scans: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Pairs of products that at least ``support`` of all transactions hold, with their lift.

    A pair can't be more frequent than either product, so rarer products are
    dropped before pairing.  What is left is bounded: with n products a
    transaction, at most n / ``support`` different ones.  That also bounds the
    pairs of a transaction with a huge number of scans.
    """
    items = stored(scans.where("idTrasaccion IS NOT NULL AND plu IS NOT NULL").select("idTrasaccion", "plu").distinct(), "items")
    transactions = items.select("idTrasaccion").distinct().count()
    enough = F.col("n") >= math.ceil(Fraction(str(support)) * transactions)
    frequent = stored(items.groupBy("plu").agg(F.count("*").alias("n")).where(enough), "frequent-products")
    kept = items.join(frequent.select("plu"), "plu").groupBy("idTrasaccion").agg(F.sort_array(F.collect_list("plu")).alias("plus"))
    firsts = kept.where(F.size("plus") > 1).select("plus", F.posexplode("plus").alias("_at", "plu_a"))
    rest = F.slice("plus", F.col("_at") + 2, F.greatest(F.size("plus") - F.col("_at") - 1, F.lit(0)))
    pairs = firsts.select("plu_a", F.explode(rest).alias("plu_b")).groupBy("plu_a", "plu_b").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.where(enough).join(frequent.select(F.col("plu").alias(f"plu_{side}"), F.col("n").alias(f"n_{side}")), f"plu_{side}")
    lift = F.col("n").cast("double") * transactions / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("plu_a", "plu_b", F.col("n").alias("n_both"), "n_a", "n_b", lift.alias("lift"))


def product_affinity(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products bought together in one transaction, and how much more often than by chance."""
    run = CheckoutRun(spark, source_dir, out_dir, "product_affinity")
    run.quarantine([SCANS])
    return affinity(run.scans())


# -- sets of product codes -----------------------------------------------------
def set_codes(sets: DataFrame) -> DataFrame:
    """Each set's product codes once (set_id, plu); ``sets`` hold their elements as JSON text.

    Texts are codes, and so are integers written without fraction or exponent.
    """
    text = F.get(F.from_json(F.concat(F.lit("["), F.col("element"), F.lit("]")), "array<string>"), F.lit(0))
    code = F.when(F.col("element").startswith('"'), text).when(F.col("element").rlike("^-?[0-9]+$"), F.col("element"))
    elements = sets.select("set_id", F.explode("plus").alias("element"))
    return elements.select("set_id", code.alias("plu")).where("plu IS NOT NULL").distinct()


def plu_set_scan_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many scans the codes of every product-code set had in all.

    Scans are counted per code first, so they are never multiplied by the sets
    that hold them.
    """
    run = CheckoutRun(spark, source_dir, out_dir, "plu_set_scan_totals")
    run.quarantine([SCANS, PLU_SETS])
    sets = changelog.last_per_key(run.typed(PLU_SETS), ["plus"]).where("plus IS NOT NULL").select(F.col("record_key").alias("set_id"), "plus")
    sets = stored(sets, "sets")
    scans = run.scans().where("plu IS NOT NULL").groupBy("plu").agg(F.count("*").alias("n"))
    totals = set_codes(sets).join(scans, "plu", "left").groupBy("set_id").agg(F.count("*").alias("n_codes"), F.sum("n").alias("n_scans"))
    nothing = F.lit(0).cast("long")
    return sets.join(totals, "set_id", "left").select(
        "set_id", F.coalesce("n_codes", nothing).alias("n_codes"), F.coalesce("n_scans", nothing).alias("n_scans")
    )


# -- choosing the grace period -------------------------------------------------
def compare_graces(rows: DataFrame, graces_s: Sequence[int] = GRACES_S, window_ms: int = WINDOW_MS) -> DataFrame:
    """What each grace period would lose: late rows, baskets lost or cut short, and baskets still open at the end.

    A row is late for every grace up to the time between its window's end and
    the clock when it arrived.  One pass finds that delay, and each basket's
    least one says from which grace on it is not lost.
    """
    delay = epoch_ms("stream_time") - epoch_ms("window_end")
    timed = baskets.with_window(lateness.with_stream_time(rows), window_ms).withColumn("_delay", delay)
    late = [F.count_if(F.col("_delay") >= g * 1000).alias(f"_late{g}") for g in graces_s]
    per_basket = stored(timed.groupBy("cliente", "window_start", "window_end").agg(F.count("*").alias("_n"), *late), "delays")
    last = rows.agg(F.max(epoch_ms("ts"))).scalar()
    columns = []
    for g in graces_s:
        n = F.col(f"_late{g}")
        waits = (n < F.col("_n")) & (epoch_ms("window_end") + g * 1000 > last)
        columns.append(F.struct(
            F.lit(int(g)).alias("grace_s"), F.coalesce(F.sum(n), F.lit(0)).alias("n_late"), F.count_if(n == F.col("_n")).alias("n_lost"),
            F.count_if((n > 0) & (n < F.col("_n"))).alias("n_cut"), F.count_if(waits).alias("n_open"),
        ))
    return per_basket.agg(F.array(*columns).alias("_all")).select(F.inline("_all"))


def grace_planning(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many scans and baskets the customer program would lose with each of several grace periods."""
    return compare_graces(customer_stage_rows(spark, source_dir, out_dir, "grace_planning"))


# -- devices that need service -------------------------------------------------
def device_health(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per device and day, how many records are invalid, resent, delayed or stamped by an unset clock."""
    run = CheckoutRun(spark, source_dir, out_dir, "device_health")
    run.quarantine([SCANS])
    day = utc_day("appended_at")
    unset = epoch_ms("ts") < UNSET_CLOCK_MS
    delayed = ~unset & (epoch_ms("appended_at") - epoch_ms("ts") > WINDOW_MS + GRACE_MS)
    # Equal records of a day are counted together; all but the first of them ever are resent.
    equal = distinct_records(read_log(spark, source_dir, SCANS.table)).groupBy("record_key", "value", "ts", day.alias("day")).agg(
        F.count("*").alias("n"), F.count_if(delayed).alias("n_delayed"), F.count_if(unset).alias("n_unset_clock")
    )
    equal = stored(equal, "equal-records")
    firsts = equal.groupBy("record_key", "value", "ts").agg(F.min("day").alias("day")).groupBy("record_key", "day").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    counts = ("n_records", "n_invalid", "n_unset_clock", "n_delayed", "n_resent")

    def part(rows: DataFrame, **found) -> DataFrame:
        return rows.select("record_key", "day", *[found.get(c, none).alias(c) for c in counts])

    n = F.col("n")
    invalid = run.decoded(SCANS).where("NOT valid").select(F.col("raw_key").alias("record_key"), day.alias("day"))
    whole = part(equal, n_records=n, n_unset_clock=F.col("n_unset_clock"), n_delayed=F.col("n_delayed"), n_resent=n)
    rows = whole.unionByName(part(firsts, n_resent=-n)).unionByName(part(invalid, n_invalid=F.lit(1).cast("long")))
    return rows.groupBy("record_key", "day").agg(*[F.sum(c).alias(c) for c in counts])
