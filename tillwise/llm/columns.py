"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_row_key(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, bool]:
    """``docs`` as ``doc_id``, ``text`` and ``row``, a key of the row itself, and whether that is the id.

    It is where ids are unique.  Where ids repeat or are null, the key is a hash
    of id and text, which only rows equal in both share.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    unique = rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty()
    return rows.withColumn("row", F.col("doc_id") if unique else F.xxhash64("doc_id", "text")), unique


def words_of(text: Column) -> Column:
    """The words of ``text``: maximal runs without white space."""
    return F.array_remove(F.split(text, WORD_BREAK), "")
