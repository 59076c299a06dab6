"""Checkpointed streaming versions of the checkout jobs.

Topics are folders of parquet envelope files (a file-backed log); a Kafka
source with the same columns can replace ``read_topic_stream``.  Every job
takes the folders it reads, the folder it writes and a checkpoint folder, so
a stopped job restarts where it stopped.  ``run`` starts a query with the
``availableNow`` trigger and waits for it: it consumes what is there and
stops, which is also how a scheduled incremental job runs.

Jobs with several outputs use ``foreachBatch`` and publish each output per
batch atomically and idempotently (see :mod:`tillwise.streaming.publish`);
single-output aggregations use the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import ARRIVAL_COLUMNS, newest_first_join
from tillwise.operators import changelog, lookup, routing, upsert
from tillwise.plans.baskets import basket_records
from tillwise.plans.counts import COUNT_DAY, COUNT_KEYS
from tillwise.plans.run import STAGE_TOPICS
from tillwise.session import WRITE_OPTIONS, ensure_checkpoint_dir, ship_code, stored, write_settings
from tillwise.settings import CUSTOMERS, EXCLUDED_PLU, GRACE_MS, RUNNING_GRACE_MS, SCANS, WINDOW_MS, TopicSpec
from tillwise.sources import topics
from tillwise.sources.logs import ENVELOPE_SCHEMA
from tillwise.streaming.publish import publish_batch, publish_topics
from tillwise.streaming.records import new_records

STAGE_SCHEMA = {
    1: "key binary, value binary, record_key string, idTrasaccion string, cliente string, plu string, "
    "ts timestamp, appended_at timestamp, log_partition int, log_offset bigint",
}
STAGE_SCHEMA[2] = STAGE_SCHEMA[1] + ", almacen string"
STAGE_SCHEMA[3] = STAGE_SCHEMA[2] + ", caja string"


def prepare(spark: SparkSession) -> None:
    ensure_checkpoint_dir(spark)
    ship_code(spark)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder-backed topic as a stream of envelope rows, copies included."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*[f.name for f in ENVELOPE_SCHEMA.fields])


def start(stream: DataFrame, handle, checkpoint: str) -> StreamingQuery:
    """Run ``handle`` on each batch of a topic, every record of the log once."""

    def once(batch: DataFrame, batch_id: int) -> None:
        handle(new_records(batch, checkpoint, batch_id), batch_id)

    return (
        stream.writeStream.foreachBatch(once)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# -- ingest, routing and exclusion -------------------------------------------
def ingest_stream(spark: SparkSession, topic_dir: str, out_dir: str, checkpoint: str, spec: TopicSpec = SCANS) -> StreamingQuery:
    """Decode a topic continuously into ``typed`` rows and a ``quarantine``."""
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_topic(batch, spec).persist()
        publish_batch(topics.typed_rows(decoded, spec), f"{out_dir}/typed", batch_id)
        publish_batch(topics.reject_rows(decoded, spec), f"{out_dir}/quarantine", batch_id)
        decoded.unpersist()

    return start(read_topic_stream(spark, topic_dir), handle, checkpoint)


def route_stream(spark: SparkSession, topic_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Route scans continuously: the tap, one folder per branch, and a quarantine."""
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_topic(batch, SCANS).persist()
        tap = topics.typed_rows(decoded, SCANS).persist()
        publish_batch(tap, f"{out_dir}/tap", batch_id)
        rejects = topics.reject_rows(decoded, SCANS).unionByName(
            routing.as_rejects(routing.unroutable(topics.typed_rows(decoded, SCANS, raw=True)), SCANS.table)
        )
        publish_batch(rejects, f"{out_dir}/quarantine", batch_id)
        routed = routing.route(routing.routable(tap))
        for _prefix, name in [*routing.BRANCH_RULES, ("", routing.OTHER_BRANCH)]:
            publish_batch(routed.where(F.col("branch") == name), f"{out_dir}/branch_{name}", batch_id)
        tap.unpersist()
        decoded.unpersist()

    return start(read_topic_stream(spark, topic_dir), handle, checkpoint)


def exclude_stream(spark: SparkSession, topic_dir: str, out_dir: str, checkpoint: str, plu: str = EXCLUDED_PLU) -> StreamingQuery:
    """Filter a product out continuously: the tap, the kept scans and a quarantine."""
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_topic(batch, SCANS).persist()
        tap = topics.typed_rows(decoded, SCANS).persist()
        publish_batch(tap, f"{out_dir}/tap", batch_id)
        rejects = topics.reject_rows(decoded, SCANS).unionByName(
            routing.as_rejects(routing.untestable(topics.typed_rows(decoded, SCANS, raw=True)), SCANS.table)
        )
        publish_batch(rejects, f"{out_dir}/quarantine", batch_id)
        publish_batch(routing.exclude_product(routing.testable(tap), plu), f"{out_dir}/kept", batch_id)
        tap.unpersist()
        decoded.unpersist()

    return start(read_topic_stream(spark, topic_dir), handle, checkpoint)


# -- enrichment ----------------------------------------------------------------
def enrichment_stream(
    spark: SparkSession,
    topic_dir: str,
    lookup_tables: dict[str, str],
    out_dir: str,
    checkpoint: str,
    depth: int = 1,
    refresh_lookups: bool = False,
) -> StreamingQuery:
    """Enrich scans continuously and publish stages 1..``depth`` per batch.

    ``lookup_tables`` maps ``cliente``, ``almacen`` and ``caja`` to stored
    lookup tables (live rows: record_key, idTrasaccion, attribute).  They are
    read when the query starts, or again for every batch with
    ``refresh_lookups`` while other jobs keep them current.
    """
    prepare(spark)
    order = ["cliente", "almacen", "caja"][:depth]

    def load_chain() -> DataFrame:
        tables = []
        for topic in order:
            df = changelog.read_lookup(spark, lookup_tables[topic], ["idTrasaccion", topic])
            tables.append(df.select("record_key", "idTrasaccion", topic))
        return lookup.chain_tables(*tables)

    # The chain is stored once and its size checked once; when small enough it
    # is broadcast to every batch, so no batch shuffles it.
    chain_at_start = None
    if not refresh_lookups:
        chain_at_start = stored(load_chain(), "lookup-chain")
        if chain_at_start.count() <= lookup.BROADCAST_ROWS:
            chain_at_start = F.broadcast(chain_at_start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_topic(batch, SCANS).persist()
        publish_batch(topics.reject_rows(decoded, SCANS), f"{out_dir}/quarantine", batch_id)
        scans = topics.typed_rows(decoded, SCANS).where(~F.col("is_null_value")).drop("is_null_value")
        chain = load_chain() if refresh_lookups else chain_at_start
        rows = lookup.all_stage_rows(lookup.enrich(scans, chain), depth, STAGE_TOPICS)
        publish_topics(rows, out_dir, batch_id, [STAGE_TOPICS[stage] for stage in range(1, depth + 1)])
        decoded.unpersist()

    return start(read_topic_stream(spark, topic_dir), handle, checkpoint)


def read_stage_stream(spark: SparkSession, stage_dir: str, depth: int) -> DataFrame:
    """A published stage as a stream; only whole batches are ever visible."""
    return spark.readStream.schema(STAGE_SCHEMA[depth]).parquet(stage_dir)


# -- windows -------------------------------------------------------------------
def _append(rows: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write finished rows to a folder, each once."""
    with write_settings(rows.sparkSession):
        return (
            rows.writeStream.format("parquet")
            .options(**WRITE_OPTIONS)
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )


def _windowed(rows: DataFrame, window_ms: int, grace_ms: int) -> DataFrame:
    return rows.where(F.col("cliente").isNotNull()).withWatermark("ts", f"{grace_ms} milliseconds").groupBy(
        "cliente", F.window("ts", f"{window_ms} milliseconds")
    )


def basket_stream(
    spark: SparkSession,
    stage_dir: str,
    out_dir: str,
    checkpoint: str,
    depth: int = 1,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
) -> StreamingQuery:
    """Final baskets per customer and window, each written once when it closes.

    Spark's watermark moves between micro-batches rather than per record, so
    a basket may also hold records that a record-at-a-time clock would have
    dropped as late; it never misses one that such a clock accepts.
    """
    prepare(spark)
    last_fields = ["almacen", "caja"] if depth == 3 else []
    grouped = _windowed(read_stage_stream(spark, stage_dir, depth), window_ms, grace_ms)
    agg = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS], "plu")), asc=False).alias("_items"),
        F.max(F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS], "idTrasaccion", *last_fields)).alias("_last"),
        F.max("ts").alias("last_ts"),
    )
    result = agg.select(
        "cliente",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("_last.idTrasaccion").alias("idTrasaccion"),
        newest_first_join(F.col("_items"), "plu").alias("plu"),
        "last_ts",
        *[F.col(f"_last.{c}").alias(c) for c in last_fields],
    )
    records = basket_records(result, ["idTrasaccion", "cliente", "plu", *last_fields])
    return _append(records, out_dir, checkpoint)


def final_count_stream(
    spark: SparkSession, stage_dir: str, out_dir: str, checkpoint: str, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> StreamingQuery:
    """One count per customer and window, appended once when the window closes."""
    prepare(spark)
    agg = _windowed(read_stage_stream(spark, stage_dir, 1), window_ms, grace_ms).agg(
        F.count(F.lit(1)).alias("n_scans")
    )
    counts = agg.select(
        "cliente", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_scans"
    )
    return _append(counts, out_dir, checkpoint)


def running_count_stream(
    spark: SparkSession,
    stage_dir: str,
    table_path: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    grace_ms: int = RUNNING_GRACE_MS,
) -> StreamingQuery:
    """Running counts per customer and window, upserted into a stored table.

    Each trigger emits the counts that changed (update mode).  Counts only
    grow, so the count itself orders the updates: replaying a trigger after a
    restart changes nothing.
    """
    prepare(spark)
    agg = _windowed(read_stage_stream(spark, stage_dir, 1), window_ms, grace_ms).agg(
        F.count(F.lit(1)).alias("n_scans")
    )
    updates = agg.select(
        "cliente", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_scans"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert.append(batch, COUNT_KEYS, ["n_scans"], ["window_end"], table_path, COUNT_DAY)

    return (
        updates.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


# -- lookup tables ------------------------------------------------------------
def snapshot_stream(
    spark: SparkSession, topic_dir: str, table_path: str, quarantine_dir: str, checkpoint: str, spec: TopicSpec = CUSTOMERS
) -> StreamingQuery:
    """Keep a changelog's lookup table current by appending every micro-batch to it.

    The newest record of a key by arrival wins, so a replayed batch or an old
    copy never overrides a newer value and deleted keys stay deleted.
    """
    prepare(spark)
    payload = list(spec.fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_topic(batch, spec).persist()
        publish_batch(topics.reject_rows(decoded, spec), quarantine_dir, batch_id)
        changelog.append_to_snapshot(topics.typed_rows(decoded, spec), payload, table_path)
        decoded.unpersist()

    return start(read_topic_stream(spark, topic_dir), handle, checkpoint)
