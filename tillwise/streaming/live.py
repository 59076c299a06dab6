"""The whole checkout program as one job that keeps running.

Scans and the three changelogs arrive as streams, and their partitions lag
behind each other as they please.  Every scan must see the lookup tables as they
stood when it was appended, and scans must reach their baskets in arrival order.
So a scan waits until all logs have been read past its append time: the
frontier.  A log partition has been read up to its last record, or, when it is
quiet, up to the time of a log end: a note that it held nothing from some offset
on.  What a scan sees therefore doesn't depend on batch sizes, restarts or lag.

Each batch takes its new records once, adds changes to the lookup tables, looks
up the scans behind the frontier, publishes the three stages, and closes the
baskets whose time has come, by the same clock that a replay of the whole log
uses.  Everything a batch leaves for the next is a small table of its own in the
checkpoint folder.  A batch that runs again after a failure finds the same
tables and gives the same rows, and what it had published stays.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import ARRIVAL_COLUMNS, epoch_ms
from tillwise.operators import baskets, changelog, lateness, lookup
from tillwise.plans.baskets import CHECKOUT_EXTRA, basket_records
from tillwise.plans.run import STAGE_TOPICS
from tillwise.session import ensure_checkpoint_dir, ship_code, stored, temporary_tables
from tillwise.settings import CHANGELOGS, CHECKOUT_BASKETS_TOPIC, GRACE_MS, SCANS, STAGE_REGISTER, WINDOW_MS, TopicSpec
from tillwise.sources import topics
from tillwise.streaming.publish import earlier_batches, publish_batch, published_batches, read_batch
from tillwise.streaming.records import new_records

ENDS = "log_ends"
ENDS_SCHEMA = "table string, log_partition int, end_offset bigint, complete_to timestamp"
PARTS_PER_BASE = 32  # batches of changes that lookups read before they are merged

_POSITIONS = "table string, log_partition int, next_offset bigint, complete_to timestamp"
_ARRIVAL = "appended_at timestamp, log_partition int, log_offset bigint"
_CHANGES = f"topic string, record_key string, idTrasaccion string, attribute string, is_null_value boolean, {_ARRIVAL}"
_SCANS = f"record_key string, idTrasaccion string, plu string, ts timestamp, {_ARRIVAL}"
_STAGES = (
    "key binary, value binary, record_key string, idTrasaccion string, cliente string, plu string, ts timestamp, "
    f"{_ARRIVAL}, almacen string, caja string, topic string"
)
_OPEN = (
    f"cliente string, idTrasaccion string, plu string, almacen string, caja string, ts timestamp, {_ARRIVAL}, "
    "window_start timestamp, window_end timestamp"
)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def read_logs(spark: SparkSession, topic_dirs: dict[str, str], ends_dir: str, files_per_batch: int | None) -> DataFrame:
    """The four logs and their log ends as one stream of envelopes, named in ``table``."""
    from tillwise.streaming.jobs import read_topic_stream

    logs = [
        read_topic_stream(spark, topic_dirs[spec.table], files_per_batch).withColumn("table", F.lit(spec.table))
        for spec in (SCANS, *CHANGELOGS)
    ]
    ends = spark.readStream.schema(ENDS_SCHEMA).parquet(ends_dir).select(
        F.encode("table", "UTF-8").alias("record_key"), F.lit(None).cast("binary").alias("value"), "log_partition",
        F.col("end_offset").alias("log_offset"), F.col("complete_to").alias("ts"), F.col("complete_to").alias("appended_at"),
        F.lit(ENDS).alias("table"),
    )
    return reduce(DataFrame.unionByName, [*logs, ends])


@dataclass(frozen=True)
class LiveCheckout:
    """One running job: where it publishes, where it keeps its state, and its windows.

    Published in ``out_dir``: ``stages`` (keyed JSON, a folder per stage topic in
    every batch), the baskets topic, ``quarantine`` and ``lookups``.
    """

    out_dir: str
    state_dir: str
    window_ms: int = WINDOW_MS
    grace_ms: int = GRACE_MS

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Take one batch of the streams all the way to published baskets."""
        spark = batch.sparkSession
        with temporary_tables(spark):
            records = new_records(batch.where(F.col("table") != ENDS), self.state_dir, batch_id, ["table"]).persist()
            decoded = decode_logs(records).persist()
            scans = self._publish_decoded(decoded, batch_id)
            frontier = self._frontier(records, batch.where(F.col("table") == ENDS), batch_id)
            waiting = read_batch(spark, f"{self.state_dir}/waiting", _SCANS, batch_id - 1)
            scans = stored(waiting.unionByName(scans.select(*waiting.columns)), "scans")
            ready = F.lit(False) if frontier is None else F.col("appended_at") < F.lit(frontier)
            records.unpersist()
            decoded.unpersist()
            publish_batch(scans.where(~ready), f"{self.state_dir}/waiting", batch_id)
            changes = stored(read_changes(spark, self.out_dir, batch_id), "changes")
            histories = {
                spec.topic: changelog.history(_of_topic(changes, spec.topic), list(spec.fields)) for spec in CHANGELOGS
            }
            enriched = lookup.enrich_as_of(scans.where(ready), histories)
            rows = lookup.all_stage_rows(enriched, len(STAGE_TOPICS), STAGE_TOPICS)
            publish_batch(rows, f"{self.out_dir}/stages", batch_id, ("topic",))
            if frontier is not None and batch_id % PARTS_PER_BASE == PARTS_PER_BASE - 1:
                publish_batch(still_needed(changes, frontier), f"{self.out_dir}/lookup-bases", batch_id)
            self._baskets(spark, batch_id)

    def _publish_decoded(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Publish invalid records and changes of the lookup tables; returns the scans with a value."""
        rejects = [topics.reject_rows(_of_log(decoded, spec), spec) for spec in (SCANS, *CHANGELOGS)]
        publish_batch(reduce(DataFrame.unionByName, rejects), f"{self.out_dir}/quarantine", batch_id)
        changes = [
            topics.typed_rows(_of_log(decoded, spec), spec).select(
                F.lit(spec.topic).alias("topic"), "record_key", "idTrasaccion", F.col(spec.topic).alias("attribute"), "is_null_value", *ARRIVAL_COLUMNS
            )
            for spec in CHANGELOGS
        ]
        publish_batch(reduce(DataFrame.unionByName, changes), f"{self.out_dir}/lookups", batch_id)
        return topics.typed_rows(_of_log(decoded, SCANS), SCANS).where("NOT is_null_value")

    def _frontier(self, records: DataFrame, ends: DataFrame, batch_id: int) -> datetime | None:
        """The time up to which every known log partition has been read; None if one hasn't begun."""
        spark, log = records.sparkSession, ["table", "log_partition"]
        positions = records.groupBy(*log).agg((F.max("log_offset") + 1).alias("next_offset"), F.max("appended_at").alias("complete_to"))
        publish_batch(positions.coalesce(1), f"{self.state_dir}/positions", batch_id)
        ends = ends.select(F.col("record_key").cast("string").alias("table"), "log_partition", F.col("log_offset").alias("end_offset"), F.col("appended_at").alias("complete_to"))
        publish_batch(ends.coalesce(1), f"{self.state_dir}/{ENDS}", batch_id)
        read = earlier_batches(spark, f"{self.state_dir}/positions", _POSITIONS, batch_id + 1).groupBy(*log).agg(
            F.max("next_offset").alias("next_offset"), F.max("complete_to").alias("read_to")
        )
        known = earlier_batches(spark, f"{self.state_dir}/{ENDS}", ENDS_SCHEMA, batch_id + 1).drop("batch")
        at_end = F.coalesce("next_offset", F.lit(0)) >= F.col("end_offset")
        reached = read.join(known, log, "full").groupBy(*log).agg(
            F.greatest(F.max("read_to"), F.max(F.when(at_end, F.col("complete_to")))).alias("complete_to")
        )
        least, unread = reached.agg(F.min("complete_to"), F.count_if(F.col("complete_to").isNull())).first()
        return None if unread else least

    def _baskets(self, spark: SparkSession, batch_id: int) -> None:
        """Add the batch's scans to the open baskets and publish those that have closed."""
        rows = read_batch(spark, f"{self.out_dir}/stages", _STAGES, batch_id).where((F.col("topic") == STAGE_REGISTER) & F.col("cliente").isNotNull())
        before = read_batch(spark, f"{self.state_dir}/clock", "ms bigint", batch_id - 1).agg(F.max("ms")).scalar()
        clock = rows.agg(F.greatest(F.max(epoch_ms("ts")), before).alias("ms"))
        publish_batch(clock.coalesce(1), f"{self.state_dir}/clock", batch_id)
        now = read_batch(spark, f"{self.state_dir}/clock", "ms bigint", batch_id).agg(F.max("ms"))
        closes_at = epoch_ms("window_end") + self.grace_ms
        marked = lateness.mark_late(rows, self.window_ms, self.grace_ms)
        accepted = marked.where(~F.col("late") & F.coalesce(closes_at > before, F.lit(True)))
        kept = read_batch(spark, f"{self.state_dir}/open", _OPEN, batch_id - 1)
        held = stored(kept.unionByName(accepted.select(*kept.columns)), "open-baskets")
        closed = F.coalesce(closes_at <= now.scalar(), F.lit(False))
        publish_batch(held.where(~closed), f"{self.state_dir}/open", batch_id)
        result = baskets.gather(held.where(closed), self.window_ms, CHECKOUT_EXTRA)
        records = basket_records(result, ["idTrasaccion", "cliente", "plu", *CHECKOUT_EXTRA])
        publish_batch(records, f"{self.out_dir}/{CHECKOUT_BASKETS_TOPIC}", batch_id)


def decode_logs(records: DataFrame) -> DataFrame:
    """The records of all logs decoded, with their ``table``; the second field of each is its ``attribute``."""
    decoded = [
        topics.decode_topic(records.where(F.col("table") == spec.table).drop("table"), spec)
        .withColumnRenamed(spec.fields[1], "attribute").withColumn("table", F.lit(spec.table))
        for spec in (SCANS, *CHANGELOGS)
    ]
    return reduce(DataFrame.unionByName, decoded)


def _of_log(decoded: DataFrame, spec: TopicSpec) -> DataFrame:
    return decoded.where(F.col("table") == spec.table).withColumnRenamed("attribute", spec.fields[1])


def _of_topic(changes: DataFrame, topic: str) -> DataFrame:
    return changes.where(F.col("topic") == topic).withColumnRenamed("attribute", topic)


def still_needed(changes: DataFrame, frontier: datetime) -> DataFrame:
    """The changes that scans from ``frontier`` on can see: each key's value then, and all later ones."""
    later = Window.partitionBy("topic", "record_key").orderBy(*ARRIVAL_COLUMNS)
    replaced = F.coalesce(F.lead("appended_at").over(later) <= F.lit(frontier), F.lit(False))
    gone = F.col("is_null_value") & (F.col("appended_at") < F.lit(frontier))
    return changes.where("record_key IS NOT NULL").withColumn("_replaced", replaced).where(~F.col("_replaced") & ~gone).drop("_replaced")


def read_changes(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """All that lookups of batch ``batch_id`` need: the last merged changes before it and those since."""
    columns = _names(_CHANGES)
    bases = [b for b in published_batches(spark, f"{out_dir}/lookup-bases") if b < batch_id]
    recent = earlier_batches(spark, f"{out_dir}/lookups", _CHANGES, batch_id + 1, bases[-1] + 1 if bases else 0).select(*columns)
    return recent.unionByName(read_batch(spark, f"{out_dir}/lookup-bases", _CHANGES, bases[-1])) if bases else recent


def read_live_table(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """A lookup table as the last published batch leaves it, readable while the job runs."""
    batches = published_batches(spark, f"{out_dir}/lookups")
    changes = _of_topic(read_changes(spark, out_dir, batches[-1] if batches else 0), topic)
    return changelog.history(changes, ["idTrasaccion", topic]).where("valid_to IS NULL").drop("valid_to")


def live_checkout(
    spark: SparkSession,
    topic_dirs: dict[str, str],
    ends_dir: str,
    out_dir: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
) -> StreamingQuery:
    """Start the checkout program over the logs in ``topic_dirs`` (table name to folder).

    ``ends_dir`` receives log ends: rows of table, log_partition, end_offset and
    complete_to, saying that everything the partition held before that time lies
    below that offset.  Publish them for all partitions now and then; a quiet or
    lagging partition holds back the others' scans until then.

    With ``interval``, such as "10 seconds", the job runs on and starts a batch
    that often; without, it takes what is there and stops.  ``files_per_batch``
    bounds how much of each log a batch reads.  Started again with the same
    folders, it goes on where it stopped.
    """
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    job = LiveCheckout(out_dir, f"{checkpoint}/state", window_ms, grace_ms)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream = read_logs(spark, topic_dirs, ends_dir, files_per_batch)
    return stream.writeStream.foreachBatch(job.step).option("checkpointLocation", checkpoint).trigger(**trigger).start()
