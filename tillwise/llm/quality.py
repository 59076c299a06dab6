"""Quality rules as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a new policy (a choice of rules) or the effect
of leaving a rule out is a bitwise expression over the ledger and never reads
the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.columns import SPACES, let, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5  # words in a window that counts as repeated text
BULLETS = ("-", "*", "•", "‣", "▪", "●")  # at the start of a line
CUT_OFF = ("...", "…")  # at its end
BLANK_LINES = r"\n\s*\n"

# Rule by name, in the order of their bits: true where a document fails.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
    "run_together": "word_chars > 200 * n_words",
    "spaced_out": "word_chars < 2 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "repeated_paragraphs": "n_paragraphs >= 4 AND 100 * n_dup_paragraphs > 30 * n_paragraphs",
    "bullets": "n_lines >= 4 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 4 AND 100 * n_cut_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD_1 = Policy("standard-1", (*BASE.rules, "symbols", "repeated_lines", "run_together"))
STANDARD = Policy("standard-2", tuple(RULES))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more in the same text."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ranked,
            lambda r: F.filter(
                r, lambda x, i: (x["h"] == F.get(r, i - 1)["h"]) | (x["h"] == F.get(r, i + 1)["h"])
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        reach = let(
            starts,
            lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        ),
    )
    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measured`` of what the rules look at.

    A null text counts as empty: every measurement is 0.  Letters are those of
    any script; scripts without capitals have none to count.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    symbols = F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))
    trimmed = lambda part: F.btrim(part, F.lit(SPACES))
    lines = F.filter(F.split(whole, "\n"), lambda line: trimmed(line) != "")
    counts = let(
        words_of(whole),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(x, lambda line: F.left(trimmed(line), F.lit(1)).isin(*BULLETS))).cast("long").alias("n_bullet_lines"),
            F.size(F.filter(x, lambda line: trimmed(line).endswith(CUT_OFF[0]) | trimmed(line).endswith(CUT_OFF[1])))
            .cast("long")
            .alias("n_cut_lines"),
        ),
    )
    letter_counts = let(
        F.regexp_replace(whole, r"\P{L}+", ""),
        lambda x: F.struct(
            F.length(x).cast("long").alias("n_letters"),
            (F.length(x) - F.length(F.regexp_replace(x, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        ),
    )
    paragraph_counts = let(
        F.filter(F.split(whole, BLANK_LINES), lambda part: trimmed(part) != ""),
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_paragraphs"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_paragraphs"),
        ),
    )
    parts = docs.withColumns(
        {"_words": counts, "_lines": line_counts, "_letters": letter_counts, "_paragraphs": paragraph_counts}
    )
    return parts.withColumn(
        "measured",
        F.struct(
            "_words.n_words",
            "_words.word_chars",
            symbols.cast("long").alias("n_symbols"),
            "_lines.n_lines",
            "_lines.n_dup_lines",
            "_words.n_repeat_words",
            "_letters.*",
            "_paragraphs.*",
            "_lines.n_bullet_lines",
            "_lines.n_cut_lines",
        ),
    ).drop("_words", "_lines", "_letters", "_paragraphs")


def _failed() -> Column:
    """A bit per failed rule, from the measurements."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return failed.cast("long")


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: ``key``, every measurement, and ``failed``, a bit per failed rule.

    Repeated rows give repeated ledger rows; other columns of ``docs`` are ignored.
    """
    measured = measure(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text")
    return measured.select(F.col("_key").alias(key), "measured.*").withColumn("failed", _failed())


def kept(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policies: Sequence[Policy] = (BASE, STANDARD_1, STANDARD)) -> DataFrame:
    """What each rule of each policy does to a ledger.

    Returns policy, rule, ``rejected`` (documents failing the rule) and
    ``rejected_alone`` (documents that would be kept without it).  The ledger is
    first reduced to one row per combination of bits, at most 2 to the number
    of rules.
    """
    combinations = rows.groupBy("failed").agg(F.count("*").alias("n"))
    cases = F.array(
        *[
            F.struct(
                F.lit(p.version).alias("policy"),
                F.lit(rule).alias("rule"),
                F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"),
                F.lit(p.mask).cast("long").alias("mask"),
            )
            for p in policies
            for rule in p.rules
        ]
    )
    each = combinations.select("failed", "n", F.inline(cases))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")
    return each.groupBy("policy", "rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("rejected_alone"),
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns unchanged."""
    measured = measure(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text")
    return measured.select("_row", "measured.*").withColumn("failed", _failed()).where(kept(policy)).select("_row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base rules and of the standard policy."""
    rows = ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rows.withColumn("base_failed", ~kept(BASE)).withColumn("kept", kept(BASE) & kept(STANDARD))
