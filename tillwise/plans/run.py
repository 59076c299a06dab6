"""One run of a checkout job: its inputs, its output folder and its stored steps.

A run decodes each topic it needs once, stores it, quarantines invalid
records, compacts changelogs into lookup tables and publishes the enrichment
stages, all under one folder.  Later steps of the same run read the stored
results instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import changelog, lookup
from tillwise.session import ensure_checkpoint_dir, run_dir, ship_code, write_table
from tillwise.settings import (
    CUSTOMERS,
    REGISTERS,
    SCANS,
    STAGE_CUSTOMER,
    STAGE_REGISTER,
    STAGE_STORE,
    STORES,
    TopicSpec,
)
from tillwise.sources import topics

STAGE_TOPICS = {1: STAGE_CUSTOMER, 2: STAGE_STORE, 3: STAGE_REGISTER}
STAGE_FIELDS = {
    1: ["idTrasaccion", "cliente", "plu"],
    2: ["idTrasaccion", "cliente", "plu", "almacen"],
    3: ["idTrasaccion", "cliente", "plu", "almacen", "caja"],
}
STAGE_BASE = ["record_key", "idTrasaccion", "cliente", "plu", "ts", "appended_at", "log_partition", "log_offset"]
TABLE_FOR_DEPTH = {1: (CUSTOMERS,), 2: (CUSTOMERS, STORES), 3: (CUSTOMERS, STORES, REGISTERS)}


class CheckoutRun:
    """Inputs and outputs of one job run.

    ``source_dir`` holds the dumped logs, one parquet table per topic;
    ``out_dir`` (default: a fresh folder under ``spark.checkpoint.dir``)
    receives everything the run stores or publishes.  ``on_invalid`` chooses
    between quarantining invalid records and failing on the first one.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        out_dir: str | None = None,
        job: str = "checkout",
        stage_topics: dict[int, str] | None = None,
        on_invalid: str = topics.QUARANTINE,
    ):
        self.spark = spark
        self.on_invalid = on_invalid
        self.stage_topics = {**STAGE_TOPICS, **(stage_topics or {})}
        self.source_dir = source_dir
        self.out_dir = (out_dir or run_dir(spark, job)).rstrip("/")
        ensure_checkpoint_dir(spark)
        ship_code(spark)
        self._decoded: dict[str, DataFrame] = {}
        self._latest: dict[str, DataFrame] = {}
        self._histories: dict[str, DataFrame] = {}
        self._stages: dict[tuple, dict[int, DataFrame]] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.out_dir, *parts])

    # -- decoding and quarantine -------------------------------------------
    def decoded(self, spec: TopicSpec) -> DataFrame:
        if spec.table not in self._decoded:
            self._decoded[spec.table] = topics.store_decoded(
                self.spark, self.source_dir, spec, self.path("decoded", spec.table), self.on_invalid
            )
        return self._decoded[spec.table]

    def typed(self, spec: TopicSpec) -> DataFrame:
        return topics.typed_rows(self.decoded(spec), spec)

    def rejects(self, spec: TopicSpec) -> DataFrame:
        return topics.reject_rows(self.decoded(spec), spec)

    def quarantine(
        self,
        specs: tuple[TopicSpec, ...] | list[TopicSpec],
        extra: DataFrame | None = None,
        path: str | None = None,
    ) -> str:
        """Append the invalid records of ``specs`` (and ``extra``) to a quarantine, by default the run's own."""
        parts = [self.rejects(s) for s in specs]
        if extra is not None:
            parts.append(extra.select(*topics.REJECT_COLUMNS))
        rejects = parts[0]
        for p in parts[1:]:
            rejects = rejects.unionByName(p)
        path = path or self.path("quarantine")
        topics.append_to_quarantine(self.spark, rejects, path)
        return path

    # -- lookup tables and enrichment --------------------------------------
    def _compacted(self, spec: TopicSpec) -> DataFrame:
        return changelog.latest_table(self.typed(spec), list(spec.fields))

    def latest(self, spec: TopicSpec) -> DataFrame:
        """The compacted lookup table of a changelog, stored for the joins."""
        if spec.table not in self._latest:
            path = self.path("lookup", spec.topic)
            write_table(self._compacted(spec), path, mode="overwrite")
            self._latest[spec.table] = self.spark.read.parquet(path)
        return self._latest[spec.table]

    def history(self, spec: TopicSpec) -> DataFrame:
        """What a changelog's table held at every past moment, stored for the joins."""
        if spec.table not in self._histories:
            rows = changelog.history(self.typed(spec), list(spec.fields))
            self._histories[spec.table] = topics.publish(rows, self.path("history", spec.topic))
        return self._histories[spec.table]

    def scans(self) -> DataFrame:
        """Scan records with a value (null values carry nothing to look up)."""
        return self.typed(SCANS).where(~F.col("is_null_value")).drop("is_null_value")

    def enriched(self, depth: int, keep_misses: bool = False, scans: DataFrame | None = None) -> DataFrame:
        """Scans joined to the first ``depth`` lookup tables (not stored)."""
        # Compaction leaves each table dealt by the key it is joined on, so storing it first would only move it again.
        tables = [self._latest.get(s.table, self._compacted(s)) for s in TABLE_FOR_DEPTH[depth]]
        chain = lookup.chain_tables(*tables)
        if self.decoded(CUSTOMERS).count() <= lookup.BROADCAST_ROWS:  # the chain has no more rows than that
            chain = lookup.checked_chain(chain)
        source = scans if scans is not None else self.scans()
        return lookup.enrich(source, chain, keep_misses)

    def enriched_as_of(self, depth: int, and_now: bool = False) -> DataFrame:
        """Scans with what the first ``depth`` tables held when each scan arrived (not stored)."""
        return lookup.enrich_as_of(self.scans(), {s.topic: self.history(s) for s in TABLE_FOR_DEPTH[depth]}, and_now)

    def publish_stages(
        self, depth: int, scans: DataFrame | None = None, tag: str = "", as_of: bool = False
    ) -> dict[int, DataFrame]:
        """Publish stage topics 1..depth as keyed JSON records; return their typed rows.

        The lookup join runs once; each joined row is emitted once per stage it
        reached, into the folder of that stage's topic, in a single write.
        With ``as_of`` each scan sees the tables as they stood when it arrived,
        instead of as the logs leave them.
        """
        tag = f"{tag}_as_of" if as_of else tag
        key = (depth, tag)
        if key not in self._stages:
            path = self.path("topics", f"stages{tag}")
            enriched = self.enriched_as_of(depth) if as_of else self.enriched(depth, scans=scans)
            rows = lookup.all_stage_rows(enriched, depth, self.stage_topics)
            published = topics.publish(rows, path, partition_by=["topic"])
            out = {}
            for stage in range(1, depth + 1):
                typed = [*STAGE_BASE, *STAGE_FIELDS[stage][3:]]
                of_stage = published.where(F.col("topic") == self.stage_topics[stage])
                out[stage] = of_stage.select("key", "value", *typed)
            self._stages[key] = out
        return self._stages[key]

    def publish_compared_stages(self, depth: int) -> DataFrame:
        """Publish stage topics 1..depth with lookups of two times; returns the last stage's typed rows.

        The topics hold every scan as the tables stood when it arrived and as
        the logs leave them.  Mostly both are alike and are published as one
        record; ``lookups`` says which of them a record is.
        """
        rows = lookup.all_stage_rows(self.enriched_as_of(depth, and_now=True), depth, self.stage_topics, ("lookups",))
        published = topics.publish(rows, self.path("topics", "compared_stages"), partition_by=["topic"])
        return published.where(F.col("topic") == self.stage_topics[depth]).select(*STAGE_BASE, *STAGE_FIELDS[depth][3:], "lookups")
