"""Mix the documents of several sources to target shares of the words.

Every source gets a weight and a share of all words by weight, but at most
``MOST_COPIES`` times its own words; what a full source can't take goes to the
others by weight.  A document of a source that needs, say, 1.3 times its words
is taken once and once more with probability 0.3.

Those fractions are rounded by pivotal sampling: two documents exchange words
of probability until one of them is certain, in or out, so the expected number
of words never changes.  Documents are rounded in buckets of bounded size; each
bucket leaves at most one undecided document, and these meet in a reduction
tree until a source has one left, which is rounded to the nearer side.  What its
words then leave of the target, single documents of fitting size make up.

All draws come from hashes of the ids: the same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import words_of
from tillwise.llm.words import mix
from tillwise.session import ship_code, stored

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)  # repeating, over the sources in code point order, null last
BUCKET = 1000  # documents rounded together, and fan-in of the tree
SWITCHES = 20  # documents that may change sides to meet a target
TOGETHER = 14  # documents of which all combinations are tried to meet it
EDGE = 1e-9

_UNITS = "source string, bucket long, id long, size long, chance double"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, n_docs and target.

    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(w) for w in WEIGHTS]), place % len(WEIGHTS))
    limit = F.col("source_size") * MOST_COPIES
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    filled = (
        totals.withColumn("weight", weight)
        .withColumn("fills_at", limit / F.col("weight"))  # level at which a source is full
        .withColumn(
            "level",
            (F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / F.sum("weight").over(after),
        )
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everyone)["level"])
    )
    target = F.least(limit.cast("double"), F.col("weight") * F.coalesce(F.col("level"), F.lit(0.0)))
    return filled.select("source", "source_size", "n_docs", target.alias("target"))


def round_bucket(units: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Round the chances of one bucket; at most one stays fractional unless ``last``."""
    # From long to short, so that few words are left undecided at the end.
    units = units.sort_values(["size", "id", "chance"], ascending=[False, True, True], kind="stable", ignore_index=True)
    sizes, chances = units["size"].to_numpy(float), units["chance"].to_numpy(float).copy()
    keys = units["id"].fillna(0).to_numpy(np.int64).view(np.uint64)
    keys = mix(mix(keys) + np.arange(len(units), dtype=np.uint64) + np.uint64(seed))
    draws = (keys >> np.uint64(11)).astype(float) / 2.0**53
    open_, result = -1, chances
    for i in range(len(units)):
        if not EDGE < result[i] < 1 - EDGE:
            result[i] = round(result[i])
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b = open_, i
        rise = min((1 - result[a]) * sizes[a], result[b] * sizes[b])  # words moved from b to a
        fall = min(result[a] * sizes[a], (1 - result[b]) * sizes[b])
        moved = rise if draws[i] * (rise + fall) < fall else -fall
        result[a] += moved / sizes[a]
        result[b] -= moved / sizes[b]
        open_ = -1
        for k in (a, b):
            if EDGE < result[k] < 1 - EDGE:
                open_ = k
            else:
                result[k] = round(result[k])
    if last:
        if open_ >= 0:
            result[open_] = round(result[open_])
        settle(result, sizes, float(units["chance"].to_numpy() @ sizes))
    units["chance"] = result
    return units


def settle(chosen: np.ndarray, sizes: np.ndarray, wanted: float) -> None:
    """Bring the words ``chosen`` nearer to ``wanted`` by changing the choice of a few documents.

    Single ones are added or left out while that helps.  Then, of ``TOGETHER``
    documents of all sizes, the combination that fits best is taken if it is nearer.
    """
    if not len(sizes):
        return
    for _ in range(SWITCHES):
        missing = wanted - chosen @ sizes
        left = np.abs(missing - np.where(chosen == 0, sizes, -sizes))
        best = int(np.argmin(left))
        if left[best] >= abs(missing):
            break
        chosen[best] = 1 - chosen[best]
    few = np.unique(np.linspace(0, len(sizes) - 1, TOGETHER).astype(int))  # sizes are in order
    sums = np.zeros(1)
    for size in sizes[few]:
        sums = np.append(sums, sums + size)
    rest = chosen @ sizes - chosen[few] @ sizes[few]
    best = int(np.argmin(np.abs(wanted - rest - sums)))
    if abs(wanted - rest - sums[best]) < abs(wanted - chosen @ sizes) - EDGE:
        chosen[few] = best >> np.arange(len(few)) & 1


def _rounding(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda units: round_bucket(units, seed, last)


def _rounded(units: DataFrame, most: int) -> DataFrame:
    """All ``units`` with whole chances; ``most`` bounds the buckets of a source."""
    done, level = None, 0
    while True:
        last = most <= 1
        out = stored(
            units.groupBy("source", "bucket").applyInPandas(_rounding(level, last), _UNITS), "rounded"
        )
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        certain = out.where(~undecided)
        done = certain if done is None else done.unionByName(certain)
        if last:
            return done
        most = -(-most // BUCKET)
        units = out.where(undecided).withColumn("bucket", F.pmod(F.xxhash64("bucket"), F.lit(most)) if most > 1 else F.lit(0).cast("long"))
        level += 1


def mix_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: id, source, size (words), source_size,
    target (of the source) and copies, from 0 to ``MOST_COPIES``.  A null text
    has no words; documents without words are taken once and add nothing.
    """
    ship_code(docs.sparkSession)
    size = F.size(words_of(F.coalesce(F.col(text), F.lit("")))).cast("long")
    sizes = stored(
        docs.select(F.col(key).cast("long").alias("id"), F.col(source).cast("string").alias("source"), size.alias("size")),
        "sizes",
    )
    targets = stored(source_targets(sizes), "targets")
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    rate = F.try_divide(F.col("target"), F.col("source_size"))
    rated = sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "id", sizes["source"], "size", "source_size", "n_docs", "target", rate.alias("rate")
    )
    buckets = F.ceil(F.col("n_docs") / BUCKET)
    units = rated.where("size > 0").select(
        "source", F.pmod(F.xxhash64("id"), buckets).alias("bucket"), "id", "size",
        (F.col("rate") - F.floor("rate")).alias("chance"),
    )
    extra = _rounded(units, -(-most // BUCKET))
    empty = sizes.where("size = 0").select("source", F.lit(0).cast("long").alias("bucket"), "id", "size", F.lit(1.0).alias("chance"))
    facts = targets.select(F.col("source").alias("_source"), "source_size", "target")
    whole = F.when(F.col("size") > 0, F.floor(F.try_divide(F.col("target"), F.col("source_size")))).otherwise(F.lit(0))
    return (
        extra.unionByName(empty)
        .join(facts, F.col("source").eqNullSafe(F.col("_source")))
        .select("id", "source", "size", "source_size", "target", (whole + F.col("chance")).cast("long").alias("copies"))
    )


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, columns unchanged."""
    counts = (
        mix_counts(docs, key, text, source)
        .groupBy(F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
        .agg(F.sort_array(F.collect_list("copies")).alias("_copies"))
    )  # one element per repeated row
    size = F.size(words_of(F.coalesce(F.col(text), F.lit("")))).cast("long")
    rows = docs.select(
        F.struct("*").alias("_row"), F.col(key).cast("long").alias("_key"), F.col(source).cast("string").alias("_from"), size.alias("_words")
    )
    nth = F.row_number().over(Window.partitionBy("_key", "_from", "_words").orderBy("_key")) - 1
    same = F.col("_key").eqNullSafe(F.col("_id")) & F.col("_from").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size"))
    taken = rows.withColumn("_nth", nth).join(counts, same)
    return taken.select("_row", F.explode(F.sequence(F.lit(0), F.get("_copies", F.col("_nth")))).alias("_copy")).where("_copy > 0").select("_row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its source's target and the words that the mix takes of it."""
    counts = mix_counts(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return counts.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
