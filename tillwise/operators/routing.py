"""Routing by key prefix, product exclusion and the programs' printed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import null_as_text
from tillwise.settings import BRANCH_RULES, EXCLUDED_PLU, OTHER_BRANCH


Rules = tuple[tuple[str, str], ...]  # key prefix and branch, tried in order


def branch_label(key: str = "record_key", rules: Rules = BRANCH_RULES, other: str = OTHER_BRANCH) -> Column:
    """First matching rule wins: case-sensitive prefixes, then the catch-all."""
    label = F.lit(other)
    for prefix, name in reversed(rules):
        label = F.when(F.col(key).startswith(prefix), F.lit(name)).otherwise(label)
    return label


def routable(tap: DataFrame) -> DataFrame:
    return tap.where(F.col("record_key").isNotNull() & ~F.col("is_null_value"))


def unroutable(tap: DataFrame) -> DataFrame:
    reason = F.when(F.col("record_key").isNull(), F.lit("null key")).otherwise(F.lit("null value"))
    return tap.where(F.col("record_key").isNull() | F.col("is_null_value")).withColumn("reason", reason)


def route(rows: DataFrame, rules: Rules = BRANCH_RULES, other: str = OTHER_BRANCH) -> DataFrame:
    return rows.withColumn("branch", branch_label(rules=rules, other=other))


def testable(tap: DataFrame) -> DataFrame:
    return tap.where(~F.col("is_null_value") & F.col("plu").isNotNull())


def untestable(tap: DataFrame) -> DataFrame:
    reason = F.when(F.col("is_null_value"), F.lit("null value")).otherwise(F.lit("null plu"))
    return tap.where(F.col("is_null_value") | F.col("plu").isNull()).withColumn("reason", reason)


def exclude_product(rows: DataFrame, plu: str = EXCLUDED_PLU) -> DataFrame:
    """Rows whose product code is not exactly ``plu`` (text comparison)."""
    return rows.where(F.col("plu") != F.lit(plu))


def as_rejects(rows: DataFrame, topic: str) -> DataFrame:
    """Set-aside typed rows in the quarantine's shape, with the bytes that were sent."""
    return rows.select(
        F.lit(topic).alias("topic"),
        "log_partition",
        "log_offset",
        F.col("raw_key").alias("record_key"),
        F.col("raw_value").alias("value"),
        "ts",
        "reason",
    )


def key_plu_lines(rows: DataFrame, source: str) -> DataFrame:
    """``key: plu`` lines; a null key prints as null."""
    line = F.concat(null_as_text("record_key"), F.lit(": "), null_as_text("plu"))
    return rows.select(F.lit(source).alias("source"), "log_partition", "log_offset", line.alias("line"))


def value_text() -> Column:
    """A scan value printed as ``{idTrasaccion='X', plu='Y'}``, nulls as null."""
    return F.format_string("{idTrasaccion='%s', plu='%s'}", null_as_text("idTrasaccion"), null_as_text("plu"))


def value_lines(routed: DataFrame) -> DataFrame:
    """Each routed scan printed under the tap (by key) and under its branch label."""
    tap = routed.select(
        F.lit("tap").alias("source"),
        "log_partition",
        "log_offset",
        F.concat(F.col("record_key"), F.lit(": "), value_text()).alias("line"),
    )
    branch = routed.select(
        F.col("branch").alias("source"),
        "log_partition",
        "log_offset",
        F.concat(F.col("branch"), F.lit(": "), value_text()).alias("line"),
    )
    return tap.unionByName(branch)
