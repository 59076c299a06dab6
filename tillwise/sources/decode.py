"""Strict decoding of topic values into typed rows plus a reject reason.

Valid values are a null value, the text ``null`` or UTF-8 text starting with
one JSON object (one array for set topics) whose members are exactly the
topic's fields, each a string, number, boolean or null.  Records timed before
1970 are invalid too.

Most values are written by well-behaved senders in one canonical shape,
``{"a":"...","b":"..."}`` with no escapes.  Those are recognised and split
with built-in JVM expressions.  Only the remaining values go through the
Arrow-batched pandas UDF that runs the strict per-value decoder.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import strict_json
from tillwise.session import ship_code


# Status column values for valid records; any other status is a reject reason.
OK = strict_json.OK
NULL = strict_json.NULL

# A JSON string body without quote, backslash or control characters.
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*)"'
# JSON white space, and one scalar token: plain string, number, true, false, null.
_WS = r"[ \t\n\r]*"
_SCALAR = r'("[^"\\\x00-\x1f]*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)'


def _canonical_pattern(first: str, second: str) -> str:
    """``{"first":"...","second":"..."}`` exactly, strings without escapes."""
    return r"^\{" + f'"{first}":' + _PLAIN_STRING + f',"{second}":' + _PLAIN_STRING + r"\}$"


def _member(name: str) -> str:
    return f'"{name}"' + _WS + ":" + _WS + _SCALAR


def _relaxed_pattern(first: str, second: str) -> str:
    """The two names once each, any JSON white space, scalar values, text after allowed."""
    return "^" + _WS + r"\{" + _WS + _member(first) + _WS + "," + _WS + _member(second) + _WS + r"\}"


def _scalar_text(token: Column) -> Column:
    """Text of a scalar token as the strict decoder gives it: strings unquoted, null as null."""
    return (
        F.when(token == "null", F.lit(None).cast("string"))
        .when(token.startswith('"'), F.substring(token, F.lit(2), F.length(token) - 2))
        .otherwise(token)
    )


def object_decoder(names: tuple[str, ...], lenient: bool = False):
    """The per-value decoder as a function of value columns: ``status`` and the fields ``names``."""
    fields = [T.StructField("status", T.StringType())] + [
        T.StructField(n, T.StringType()) for n in names
    ]
    schema = T.StructType(fields)

    @F.pandas_udf(schema)
    def decode_objects(values: pd.Series) -> pd.DataFrame:
        out = {f.name: [None] * len(values) for f in fields}
        for i in values.notna().to_numpy().nonzero()[0]:  # mostly few
            raw = values.iat[i]
            status, decoded = strict_json.decode_flat_object(raw, names, lenient)
            out["status"][i] = status
            if decoded is not None:
                for name, text in zip(names, decoded):
                    out[name][i] = text
        return pd.DataFrame(out)

    return decode_objects


def _set_udf():
    schema = T.StructType(
        [T.StructField("status", T.StringType()), T.StructField("plus", T.ArrayType(T.StringType()))]
    )

    @F.pandas_udf(schema)
    def decode_sets(values: pd.Series) -> pd.DataFrame:
        status = [None] * len(values)
        plus = [None] * len(values)
        for i, raw in enumerate(values):
            if raw is None:
                continue
            status[i], plus[i] = strict_json.decode_ordered_set(raw)
        return pd.DataFrame({"status": status, "plus": plus})

    return decode_sets


def _time_check(status: Column) -> Column:
    return F.when(F.col("ts") < F.timestamp_millis(F.lit(0)), F.lit("record time before 1970")).otherwise(
        status
    )


def decode_object_values(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add the decoded ``fields`` and a ``status`` column to envelope rows.

    ``status`` is ``ok``, ``null`` (a null value or the text null) or the reason
    the record is invalid; decoded fields are null unless the status is ok.
    """
    if len(fields) != 2:
        raise ValueError("object topics carry exactly two fields")
    ship_code(records.sparkSession)
    a, b = fields
    text = F.col("value").cast("string")
    usable = F.col("value").isNotNull() & F.is_valid_utf8(F.col("value"))
    canonical = (_canonical_pattern(a, b), _canonical_pattern(b, a))
    relaxed = (_relaxed_pattern(a, b), _relaxed_pattern(b, a))
    # Which decoder settles the value: the exact canonical shape, the relaxed
    # shape with the names in either order, or the per-value Python decoder.
    path = (
        F.when(~usable, F.lit("python"))
        .when(text.rlike(canonical[0]) | text.rlike(canonical[1]), F.lit("canonical"))
        .when(text.rlike(relaxed[0]), F.lit("forward"))
        .when(text.rlike(relaxed[1]), F.lit("backward"))
        .otherwise(F.lit("python"))
    )
    staged = records.withColumn("_path", path)
    slow_input = F.when(F.col("_path") == "python", F.col("value")).otherwise(F.lit(None).cast("binary"))
    staged = staged.withColumn("_slow", object_decoder(tuple(fields))(slow_input))

    # In the canonical shape the values lie before the 4th quote and before the last one.
    first_is_a = text.startswith('{"' + a + '"')
    start = F.when(first_is_a, F.lit(len(a) + 6)).otherwise(F.lit(len(b) + 6))
    first = F.substring_index(F.substring(text, start, F.length(text)), '"', 1)
    last = F.substring_index(F.substring_index(text, '"', -2), '"', 1)
    jvm_value = {
        a: F.when(F.col("_path") == "canonical", F.when(first_is_a, first).otherwise(last))
        .when(F.col("_path") == "forward", _scalar_text(F.regexp_extract(text, relaxed[0], 1)))
        .otherwise(_scalar_text(F.regexp_extract(text, relaxed[1], 2))),
        b: F.when(F.col("_path") == "canonical", F.when(first_is_a, last).otherwise(first))
        .when(F.col("_path") == "forward", _scalar_text(F.regexp_extract(text, relaxed[0], 2)))
        .otherwise(_scalar_text(F.regexp_extract(text, relaxed[1], 1))),
    }
    status = (
        F.when(F.col("value").isNull(), F.lit(NULL))
        .when(F.col("_path") != "python", F.lit(OK))
        .otherwise(F.col("_slow.status"))
    )
    out = staged.withColumn("status", _time_check(status))
    for name in fields:
        out = out.withColumn(
            name,
            F.when(F.col("status") != OK, F.lit(None).cast("string"))
            .when(F.col("_path") != "python", jvm_value[name])
            .otherwise(F.col(f"_slow.{name}")),
        )
    return out.drop("_path", "_slow")


def decode_set_values(records: DataFrame) -> DataFrame:
    """Add ``plus`` (distinct elements as compact JSON text) and ``status``."""
    ship_code(records.sparkSession)
    staged = records.withColumn("_slow", _set_udf()(F.col("value")))
    status = F.when(F.col("value").isNull(), F.lit(NULL)).otherwise(F.col("_slow.status"))
    return (
        staged.withColumn("status", _time_check(status))
        .withColumn(
            "plus",
            F.when(F.col("status") == OK, F.col("_slow.plus")).otherwise(
                F.lit(None).cast("array<string>")
            ),
        )
        .drop("_slow")
    )


def is_valid(status: str = "status") -> Column:
    return F.col(status).isin(OK, NULL)
