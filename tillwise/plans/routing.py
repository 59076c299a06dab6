"""Routing scans by key prefix and excluding one product.

Both programs write the full decoded tap beside their result and set aside
records they cannot judge: routing needs a key and a value, exclusion needs a
product code.  The printed lines of both programs are produced as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import routing
from tillwise.plans.run import CheckoutRun
from tillwise.settings import SCANS
from tillwise.sources import topics

ROUTE_COLUMNS = ["record_key", "idTrasaccion", "plu", "log_partition", "log_offset", "branch"]
KEPT_COLUMNS = ["record_key", "idTrasaccion", "plu", "log_partition", "log_offset", "ts"]


def _tap(run: CheckoutRun) -> DataFrame:
    return topics.publish(run.typed(SCANS), run.path("tap"))


def _with_raw(run: CheckoutRun) -> DataFrame:
    return topics.typed_rows(run.decoded(SCANS), SCANS, raw=True)


def routed_scans(run: CheckoutRun) -> DataFrame:
    """Write the tap, quarantine what cannot be routed, write each branch; return the routed rows."""
    tap = _tap(run)
    unroutable = routing.unroutable(_with_raw(run))
    run.quarantine([SCANS], extra=routing.as_rejects(unroutable, SCANS.table))
    routed = routing.route(routing.routable(tap))
    return topics.publish(routed, run.path("branches"), partition_by=["branch"])


def kept_scans(run: CheckoutRun) -> tuple[DataFrame, DataFrame]:
    """Write the tap, quarantine untestable records, write the kept scans.

    Returns (testable rows, kept rows).
    """
    tap = _tap(run)
    run.quarantine([SCANS], extra=routing.as_rejects(routing.untestable(_with_raw(run)), SCANS.table))
    testable = routing.testable(tap)
    return testable, topics.publish(routing.exclude_product(testable), run.path("kept"))


def route_scans(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every routable scan with its branch: A, B or C by the key's first letter."""
    run = CheckoutRun(spark, source_dir, out_dir, "route_scans")
    return routed_scans(run).select(*ROUTE_COLUMNS)


def exclude_product(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every testable scan whose product code is not exactly the excluded one."""
    run = CheckoutRun(spark, source_dir, out_dir, "exclude_product")
    _testable, kept = kept_scans(run)
    return kept.select(*KEPT_COLUMNS)


def scan_print_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines the exclusion program prints: every scan for the tap, kept ones again."""
    run = CheckoutRun(spark, source_dir, out_dir, "scan_print_lines")
    testable, kept = kept_scans(run)
    lines = routing.key_plu_lines(testable, "tap").unionByName(routing.key_plu_lines(kept, "kept"))
    topics.write_lines(lines, run.path("lines"))
    return lines


def route_print_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines the routing program prints: each scan under the tap and under its branch."""
    run = CheckoutRun(spark, source_dir, out_dir, "route_print_lines")
    routed = routed_scans(run)
    lines = routing.value_lines(routed)
    topics.write_lines(lines, run.path("lines"))
    return lines

