"""Defaults of the checkout programs and the names of their topics."""

from __future__ import annotations

from dataclasses import dataclass

# Window size and grace of the basket programs, in milliseconds.
WINDOW_MS = 60_000
GRACE_MS = 1_000
# Grace of the running count: one day minus the window.
RUNNING_GRACE_MS = 86_340_000
# The product code that the exclusion program drops (the carrier bag).
EXCLUDED_PLU = "121"
# Branch labels of the routing program, tried in order: key prefix, label.
BRANCH_RULES = (("A", "A"), ("B", "B"))
OTHER_BRANCH = "C"
# How many customers the skew report lists.
HOT_CUSTOMERS = 20


@dataclass(frozen=True)
class TopicSpec:
    """A keyed log: its table name, wire topic name and payload fields."""

    table: str
    topic: str
    fields: tuple[str, ...]


SCANS = TopicSpec("scan_log", "plu", ("idTrasaccion", "plu"))
CUSTOMERS = TopicSpec("customer_log", "cliente", ("idTrasaccion", "cliente"))
STORES = TopicSpec("store_log", "almacen", ("idTrasaccion", "almacen"))
REGISTERS = TopicSpec("register_log", "caja", ("idTrasaccion", "caja"))
PLU_SETS = TopicSpec("plu_set_log", "pluSet", ("plus",))

CHANGELOGS = (CUSTOMERS, STORES, REGISTERS)
ALL_TOPICS = (SCANS, CUSTOMERS, STORES, REGISTERS, PLU_SETS)

# Output topics of the enrichment stages and of the two basket programs.
STAGE_CUSTOMER = "clientePlu"
STAGE_STORE = "clientePluAlma"
STAGE_REGISTER = "clientePluAlmaCaja"
CUSTOMER_BASKETS_TOPIC = "prueba1"
CHECKOUT_BASKETS_TOPIC = "prueba3"
COPY_TOPIC = "prueba"
