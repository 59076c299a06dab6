"""Lookups of scans against compacted changelog tables.

The checkout program looks each scan's transaction up in the customer table,
then looks the customer row's own payload id up in the store table, then the
store row's payload id in the register table.  Each lookup is an inner,
many-to-one equi-join on exact text.

Rather than shuffle the scans three times (once per lookup key), the three
tables are first chained into one row per customer key.  The tables hold about
one row per transaction, several times fewer than the scans, so only that
chain moves three times and the scans move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import stored

# Stage names, in lookup order, as the published topics call them.
CUSTOMER_STAGE = "cliente"
STORE_STAGE = "almacen"
REGISTER_STAGE = "caja"

# Largest row count of a side that a join may broadcast after checking it
# (a lookup chain row is under 100 bytes, so this stays below 100 MB).
BROADCAST_ROWS = 1_000_000


def checked(small: DataFrame, label: str = "small-side", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``small`` in the shared folder, count it, and mark it for broadcast when it holds at most ``max_rows`` rows."""
    small = stored(small, label)
    return F.broadcast(small) if small.count() <= max_rows else small


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with ``small`` broadcast only when its materialised size allows it; otherwise both sides shuffle."""
    return big.join(checked(small, max_rows=max_rows), on, how)


def checked_chain(chain: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store the lookup chain once; mark it for broadcast when its row count allows.

    Left to the planner, a small scan input can be broadcast instead and the
    chain streamed; checking the chain keeps the scans the streamed side, so
    the join runs in as many tasks as the scans have partitions.  Beyond the
    limit both sides shuffle on the transaction id.
    """
    return checked(chain, "lookup-chain", max_rows)


def chain_tables(customers: DataFrame, stores: DataFrame | None = None, registers: DataFrame | None = None) -> DataFrame:
    """One row per customer key with the store and register its ids lead to.

    Columns: ``c_key``, ``c_id``, ``cliente`` and, when given, ``s_key``,
    ``s_id``, ``almacen``, ``r_key``, ``r_id``, ``caja``.  A null or missing
    store or register match leaves those columns null.
    """
    chain = customers.select(
        F.col("record_key").alias("c_key"), F.col("idTrasaccion").alias("c_id"), "cliente"
    )
    if stores is not None:
        s = stores.select(F.col("record_key").alias("s_key"), F.col("idTrasaccion").alias("s_id"), "almacen")
        chain = chain.join(s, F.col("c_id") == F.col("s_key"), "left")
    if registers is not None:
        r = registers.select(F.col("record_key").alias("r_key"), F.col("idTrasaccion").alias("r_id"), "caja")
        chain = chain.join(r, F.col("s_id") == F.col("r_key"), "left")
    return chain


def enrich(scans: DataFrame, chain: DataFrame, keep_misses: bool = False) -> DataFrame:
    """Attach the chained lookups to scans, keyed by the scan's ``idTrasaccion``.

    Adds ``stages``: how many lookups succeeded (0 to 3), and the ids and
    values of each stage.  Without ``keep_misses`` only scans that found their
    customer are kept.
    """
    scan_cols = list(scans.columns)
    joined = scans.join(
        chain, scans["idTrasaccion"] == chain["c_key"], "left" if keep_misses else "inner"
    )
    return joined.select(*scan_cols, *chain.columns, _reached(chain.columns).alias("stages"))


def _reached(columns: list[str]) -> Column:
    """How many lookups in a row found something, of those that ``columns`` has."""
    keys = [key for key in ("c_key", "s_key", "r_key") if key in columns]
    reached = F.lit(len(keys))
    for i, key in reversed(list(enumerate(keys))):
        reached = F.when(F.col(key).isNull(), F.lit(i)).otherwise(reached)
    return reached


def _whole_time(history: DataFrame) -> DataFrame:
    """A table's ``history`` with rows without a value (``held`` is false) for the times when a key had none.

    The rows of a key cover all time: a null ``valid_from`` means since ever.
    """
    rising = Window.partitionBy("record_key").orderBy("valid_from")
    before, after = F.lag("valid_to").over(rising), F.lead("valid_from").over(rising)
    span = lambda held, start, end: F.struct(F.lit(held).alias("held"), start.alias("valid_from"), end.alias("valid_to"))
    start, end = F.col("valid_from"), F.col("valid_to")
    spans = F.array(
        span(True, start, end),
        F.when(before.isNull() | (before < start), span(False, before, start)),
        F.when(end.isNotNull() & after.isNull(), span(False, end, F.lit(None).cast("timestamp"))),
    )
    values = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    spanned = history.select(*values, F.array_compact(spans).alias("_spans"))
    return spanned.select(*values, F.explode("_spans").alias("_span")).select(*values, "_span.*")


def chain_histories(histories: dict[str, DataFrame]) -> DataFrame:
    """What the chained lookups of every customer key gave at each past moment.

    ``histories`` maps ``cliente`` and, as wanted, ``almacen`` and ``caja`` to
    the tables' histories (see ``changelog.history``).  The rows are those of
    ``chain_tables``, each with the time it held for: from ``valid_from`` until
    just before ``valid_to`` (null if it still holds).  Those of a key don't
    overlap.
    """
    chain, key = None, None
    for prefix, (attribute, history) in zip("csr", histories.items()):
        if chain is None:
            chain = history.select(
                F.col("record_key").alias("c_key"), F.col("idTrasaccion").alias("c_id"), attribute, "valid_from", "valid_to"
            )
        else:
            value = lambda name: F.when(F.col("held"), F.col(name))
            held = _whole_time(history).select(
                F.col("record_key").alias("_key"), value("record_key").alias(f"{prefix}_key"),
                value("idTrasaccion").alias(f"{prefix}_id"), value(attribute).alias(attribute),
                F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
            )
            overlap = F.coalesce(F.col("_from") < F.col("valid_to"), F.lit(True)) & F.coalesce(F.col("valid_from") < F.col("_to"), F.lit(True))
            joined = chain.join(held, (F.col(key) == F.col("_key")) & overlap, "left")
            chain = joined.select(
                *[c for c in chain.columns if c not in ("valid_from", "valid_to")], f"{prefix}_key", f"{prefix}_id", attribute,
                F.greatest("valid_from", "_from").alias("valid_from"), F.least("valid_to", "_to").alias("valid_to"),
            )
        key = f"{prefix}_id"
    return chain


# Which lookups an enriched scan comes from: those of its arrival, those of today, or both alike.
THEN, NOW, BOTH = "then", "now", "both"


def enrich_as_of(scans: DataFrame, histories: dict[str, DataFrame], and_now: bool = False) -> DataFrame:
    """Like ``enrich``, but each scan sees the tables as they stood when it arrived.

    ``histories`` are those of ``chain_histories``.  They are chained before the
    scans are joined, so the scans move once.  With ``and_now``, scans are also
    joined to the tables as the histories leave them, and ``lookups`` tells
    which of the two a row comes from: ``then``, ``now`` or, if one row serves
    for both, ``both``.
    """
    chain = chain_histories(histories)
    columns = [*scans.columns, *[c for c in chain.columns if c not in ("valid_from", "valid_to")]]
    at, lasting = F.col("appended_at"), F.col("valid_to").isNull()
    current = (F.col("valid_from") <= at) & (lasting | (at < F.col("valid_to")))
    joined = scans.join(chain, (F.col("idTrasaccion") == F.col("c_key")) & ((current | lasting) if and_now else current))
    which = [F.when(current & lasting, BOTH).when(current, THEN).otherwise(NOW).alias("lookups")] if and_now else []
    return joined.select(*columns, _reached(columns).alias("stages"), *which)


def misses(enriched: DataFrame) -> DataFrame:
    """Scans lost at a lookup, with the stage that failed and the id it looked up."""
    stage = (
        F.when(F.col("stages") == 0, F.lit(CUSTOMER_STAGE))
        .when(F.col("stages") == 1, F.lit(STORE_STAGE))
        .otherwise(F.lit(REGISTER_STAGE))
    )
    lookup_id = (
        F.when(F.col("stages") == 0, F.col("idTrasaccion"))
        .when(F.col("stages") == 1, F.col("c_id"))
        .otherwise(F.col("s_id"))
    )
    return enriched.where(F.col("stages") < 3).select(
        stage.alias("stage"),
        lookup_id.alias("lookup_id"),
        "record_key",
        "plu",
        "ts",
        "log_partition",
        "log_offset",
    )


def as_of_lookup(scans: DataFrame, changes: DataFrame, attribute: str) -> DataFrame:
    """Attach the table row current when each scan arrived.

    ``changes`` are decoded changelog records (with ``is_null_value``).  For a
    scan, the candidate records share its transaction id as key and were
    appended at or before the scan; the last of them in arrival order decides,
    and a delete or no record at all drops the scan.

    Scans and changes are unioned and sorted per transaction id, so the work
    is one shuffle and a running window per id, never a pairing of every scan
    with every change.
    """
    change_rows = changes.where(F.col("record_key").isNotNull()).select(
        F.col("record_key").alias("_key"),
        F.col("appended_at").alias("_at"),
        F.lit(0).alias("_kind"),
        F.col("log_partition").alias("_p"),
        F.col("log_offset").alias("_o"),
        F.struct(
            F.col("is_null_value").alias("deleted"),
            F.col("idTrasaccion").alias("id"),
            F.col(attribute).alias("value"),
        ).alias("_change"),
        *[F.lit(None).cast(t).alias(c) for c, t in scans.dtypes],
    )
    scan_rows = scans.where(F.col("idTrasaccion").isNotNull()).select(
        F.col("idTrasaccion").alias("_key"),
        F.col("appended_at").alias("_at"),
        F.lit(1).alias("_kind"),
        F.col("log_partition").alias("_p"),
        F.col("log_offset").alias("_o"),
        F.lit(None).cast("struct<deleted:boolean,id:string,value:string>").alias("_change"),
        *[F.col(c) for c in scans.columns],
    )
    window = (
        Window.partitionBy("_key")
        .orderBy("_at", "_kind", "_p", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    current = F.last("_change", ignorenulls=True).over(window)
    seen = scan_rows.unionByName(change_rows).withColumn("_current", current)
    return seen.where(
        (F.col("_kind") == 1) & F.col("_current").isNotNull() & ~F.col("_current.deleted")
    ).select(
        *[F.col(c) for c in scans.columns if c != "idTrasaccion"],
        F.col("_current.id").alias("idTrasaccion"),
        F.col("_current.value").alias(attribute),
    )



def all_stage_rows(enriched: DataFrame, depth: int, topic_names: dict[int, str], kept: tuple[str, ...] = ()) -> DataFrame:
    """Every enriched row once per stage it reached, up to ``depth``, in one pass.

    Each output row carries its stage's ``topic``, the stage's payload id as
    ``idTrasaccion`` and only the fields that stage publishes (later fields
    are null).  ``value`` is the stage's keyed JSON.  Columns named in ``kept``
    stay.
    """
    ids = ["c_id", "s_id", "r_id"][:depth]
    reached = F.least(F.col("stages"), F.lit(depth))
    rows = enriched.where(F.col("stages") >= 1).withColumn("_stage", F.explode(F.sequence(F.lit(1), reached)))
    stage = F.col("_stage")
    payload_id = F.col(ids[0])
    for i, name in enumerate(ids[1:], start=2):
        payload_id = F.when(stage == i, F.col(name)).otherwise(payload_id)
    extra = {2: "almacen", 3: "caja"}
    cols = {"idTrasaccion": payload_id}
    for i in range(2, depth + 1):
        cols[extra[i]] = F.when(stage >= i, F.col(extra[i]))
    framed = rows.select(
        "record_key", "cliente", "plu", "ts", "appended_at", "log_partition", "log_offset", "_stage", *kept,
        *[c.alias(n) for n, c in cols.items()],
    )
    fields = ["idTrasaccion", "cliente", "plu"]
    value = None
    for i in range(1, depth + 1):
        json_i = F.to_json(F.struct(*[F.col(f) for f in fields + [extra[k] for k in range(2, i + 1)]]), {"ignoreNullFields": "false"})
        value = F.when(stage == i, json_i) if value is None else value.when(stage == i, json_i)
    topic = F.element_at(F.array(*[F.lit(topic_names[i]) for i in range(1, depth + 1)]), stage)
    return framed.select(
        F.encode(F.col("record_key"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        "record_key", "idTrasaccion", "cliente", "plu", "ts", "appended_at", "log_partition", "log_offset",
        *[extra[i] for i in range(2, depth + 1)],
        *kept,
        topic.alias("topic"),
    )
