"""Basket programs described by settings: what to read, look up, group and join.

The customer and checkout programs are two such descriptions.  Others need no
new code, only other settings; lateness, closing and joining follow the same
rules for all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets, routing
from tillwise.operators.lookup import join_checked
from tillwise.plans.baskets import final_scans
from tillwise.plans.run import CheckoutRun
from tillwise.settings import CUSTOMERS, GRACE_MS, REGISTERS, SCANS, STORES, WINDOW_MS, TopicSpec
from tillwise.sources import topics


@dataclass(frozen=True)
class Lookup:
    """Find, in the latest ``table``, the row whose key equals ``key`` of the scan, and take ``fields`` from it.

    A field that the scan has already is replaced, so the next lookup can go on
    from the row found.  Scans without a match are dropped.
    """

    table: TopicSpec
    fields: tuple[str, ...]
    key: str = "idTrasaccion"


@dataclass(frozen=True)
class BasketProgram:
    """One basket per ``group`` and window: ``joined`` fields of all its scans, ``last`` ones of the last arrival.

    ``source`` chooses among the scans with a value; scans with a null in
    ``group`` are dropped.
    """

    lookups: tuple[Lookup, ...]
    group: tuple[str, ...] = ("cliente",)
    joined: tuple[str, ...] = ("plu",)
    last: tuple[str, ...] = ("idTrasaccion",)
    window_ms: int = WINDOW_MS
    grace_ms: int = GRACE_MS
    source: Callable[[DataFrame], DataFrame] = field(default=lambda scans: scans)

    def columns(self) -> list[str]:
        return [*self.group, "window_start", "window_end", *self.joined, *self.last, "last_ts"]


CHECKOUT = BasketProgram(
    lookups=(
        Lookup(CUSTOMERS, ("idTrasaccion", "cliente")), Lookup(STORES, ("idTrasaccion", "almacen")), Lookup(REGISTERS, ("idTrasaccion", "caja"))
    ),
    last=("idTrasaccion", "almacen", "caja"),
)


def branch(name: str, rules: routing.Rules = routing.BRANCH_RULES) -> Callable[[DataFrame], DataFrame]:
    """A source: the scans that routing by ``rules`` puts in branch ``name``."""
    return lambda scans: routing.route(scans.where("record_key IS NOT NULL"), rules).where(F.col("branch") == name).drop("branch")


# A journal of every self-checkout register, in quarters of an hour.
REGISTER_JOURNAL = BasketProgram(
    source=branch("B"),
    lookups=(Lookup(STORES, ("almacen",)), Lookup(REGISTERS, ("caja",))),
    group=("almacen", "caja"),
    joined=("plu", "idTrasaccion"),
    last=("record_key",),
    window_ms=15 * 60_000,
    grace_ms=10 * 60_000,
)


def look_up(run: CheckoutRun, scans: DataFrame, lookup: Lookup) -> DataFrame:
    """``scans`` that have a match, with the fields taken from it."""
    table = run.latest(lookup.table).select(F.col("record_key").alias("_key"), *[F.col(c).alias(f"_{c}") for c in lookup.fields])
    kept = [c for c in scans.columns if c not in lookup.fields]
    found = join_checked(scans.where(F.col(lookup.key).isNotNull()).withColumn("_key", F.col(lookup.key)), table, "_key")
    return found.select(*kept, *[F.col(f"_{c}").alias(c) for c in lookup.fields])


def run_program(spark: SparkSession, source_dir: str, program: BasketProgram, out_dir: str | None = None) -> DataFrame:
    """Final baskets of ``program`` over whole logs; invalid records are quarantined and baskets published."""
    run = CheckoutRun(spark, source_dir, out_dir, "basket_program")
    run.quarantine([SCANS, *dict.fromkeys(lookup.table for lookup in program.lookups)])
    rows = program.source(run.scans())
    for lookup in program.lookups:
        rows = look_up(run, rows, lookup)
    rows = topics.publish(rows.dropna(subset=list(program.group)), run.path("grouped"))
    accepted = final_scans(rows, program.window_ms, program.grace_ms)
    result = baskets.gather(accepted, program.window_ms, program.last, group=program.group, joined=program.joined)
    return topics.publish(result.select(*program.columns()), run.path("baskets"))


def register_journal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every self-checkout register scanned in each quarter of an hour."""
    return run_program(spark, source_dir, REGISTER_JOURNAL)
