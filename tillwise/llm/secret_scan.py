"""Find secrets in texts: known shapes, and strings that pass as random.

Known shapes are assignments (``token = ...``), cloud access keys and long
lower-case hexadecimal runs.  Besides, every run of 20 or more characters that
keys are written in, with letters and digits mixed or with a capital right after
a small letter, goes through three tests of randomness over the smallest
alphabet that holds it: a chi-squared test of uniform use, a test of runs above
and below the middle, and a test of the correlation of neighbours.  Fisher's
method joins them to one p-value.

Runs whose randomness is refuted are ordinary text (paths, names, codes).  How
small a p-value must be for that is set per length class by the
Benjamini-Hochberg procedure over the whole corpus, so that at most
``false_dismissals`` of the dismissed runs are expected to be random; short
runs, which show less, are judged among runs of their own length.  The
procedure needs only counts per length class and binned p-value.

A null text counts as empty.  Positions are in code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.columns import let

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the smallest alphabet to the largest: pattern and alphabet.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7=]+$", UPPER + "234567"),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + UPPER),
    ("^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
    ("^[0-9A-Za-z_=-]+$", UPPER + LOWER + DIGITS + "-_"),
    ("^", UPPER + LOWER + DIGITS + "+/"),
)

BINS_PER_LOG = 8  # bins of p-values for each factor of e
MOST_BINS = 400
BLOCK = 200  # matches placed together
LENGTH_CLASSES = 16  # by powers of two; the last holds all longer runs

SPAN = "array<struct<start:int,kind:int,end:int>>"


def running(items: Column, value: Callable[[Column], Column], join: Callable[[Column, Column], Column], use: Callable[[Column, Column], Column]) -> Column:
    """``use(before, item)`` for each item, ``before`` joining the values of all items before it, from 0.

    Items are taken in blocks, since an array that grows by single items is
    copied for each of them.
    """
    zero, blocks = F.lit(0), F.ceil(F.size(items) / BLOCK).cast("int")

    def of_block(start: Column, block: Column) -> Column:
        add = lambda acc, item: F.concat(acc, F.array(join(F.element_at(acc, -1), value(item))))
        return let(F.aggregate(block, F.array(start), add), lambda before: F.transform(block, lambda item, i: use(F.get(before, i), item)))

    def of_blocks(parts: Column) -> Column:
        whole = lambda block: F.aggregate(block, zero, lambda acc, item: join(acc, value(item)))
        starts = F.aggregate(parts, F.array(zero), lambda acc, block: F.concat(acc, F.array(join(F.element_at(acc, -1), whole(block)))))
        return let(starts, lambda start: F.flatten(F.transform(parts, lambda block, i: of_block(F.get(start, i), block))))

    cut = F.transform(F.sequence(F.lit(1), blocks), lambda i: F.slice(items, (i - 1) * BLOCK + 1, BLOCK))
    return let(cut, of_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its position, as structs of start, end and match."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda part: F.length(part))
        sized = lambda g: F.transform(found, lambda m, i: F.struct(F.get(g, i).alias("gap"), F.length(m).alias("size"), m.alias("match")))
        at = lambda before, m: F.struct(
            (before + m["gap"]).alias("start"), (before + m["gap"] + m["size"]).alias("end"), m["match"].alias("match")
        )
        return let(let(gaps, sized), lambda sizes: running(sizes, lambda m: m["gap"] + m["size"], lambda a, b: a + b, at))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(m)))


def _spans(matches: Column, kind: str) -> Column:
    spans = F.transform(
        matches,
        lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")),
    )
    return F.coalesce(spans, F.array().cast(SPAN))


def known_spans(text: Column) -> Column:
    """Spans of the three known shapes, by start and then kind."""
    assigned = F.filter(
        _matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= 12
    )
    return F.sort_array(
        F.concat(
            _spans(assigned, "assign"), _spans(_matches(text, ACCESS), "access"), _spans(_matches(text, HEX), "hex")
        )
    )


def _log_tail(z: Column) -> Column:
    """Logarithm of the upper tail of the normal distribution (logistic approximation)."""
    z = F.greatest(F.lit(-6.0), F.least(F.lit(20.0), z))
    return -F.log1p(F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z))


def _two_sided(z: Column) -> Column:
    return F.least(F.lit(0.0), F.lit(math.log(2)) + _log_tail(F.abs(z)))


def randomness(token: Column) -> Column:
    """Minus the logarithm of the p-value that ``token`` is uniformly random."""

    def tested(case: Column) -> Column:
        values, size = case["values"], case["size"]
        n = F.size(values).cast("double")
        total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
        counts = F.transform(
            F.array_distinct(values),
            lambda v: F.pow(F.size(F.filter(values, lambda w: w == v)).cast("double"), F.lit(2.0)),
        )
        free = size - 1
        chi = F.greatest(F.lit(0.0), total(counts) * size / n - n) / free
        spread = F.lit(2.0) / (F.lit(9.0) * free)
        uniform = _log_tail((F.pow(chi, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))

        high = F.size(F.filter(values, lambda v: v * 2 >= size)).cast("double")
        low = n - high
        runs = 1 + F.size(
            F.filter(values, lambda v, i: (i > 0) & ((v * 2 >= size) != (F.get(values, i - 1) * 2 >= size)))
        )
        expected = 2 * high * low / n + 1
        variance = F.try_divide((expected - 1) * (expected - 2), n - 1)
        run = F.when(variance > 0, _two_sided(F.try_divide(runs - expected, F.sqrt(variance)))).otherwise(_log_tail(n))

        def correlation(mean: Column) -> Column:
            square = total(F.transform(values, lambda v: F.pow(v - mean, F.lit(2.0))))
            near = total(
                F.transform(values, lambda v, i: F.coalesce((v - mean) * (F.get(values, i + 1) - mean), F.lit(0.0)))
            )
            return F.try_divide(near, square)

        mean = total(F.transform(values, lambda v: v.cast("double"))) / n
        serial = F.coalesce(_two_sided(let(mean, correlation) * F.sqrt(n)), _log_tail(n))
        # Half of Fisher's statistic, which has six degrees of freedom.
        return let(-(uniform + run + serial), lambda half: half - F.log(1 + half + half * half / 2))

    symbols = F.split(F.rtrim(token, F.lit("=")), "")

    def indexed(alphabet: str) -> Column:
        places = F.transform(symbols, lambda c: F.instr(F.lit(alphabet), c) - 1)
        return F.struct(
            F.filter(places, lambda v: v >= 0).alias("values"), F.lit(float(len(alphabet))).alias("size")
        )

    cases = F.coalesce(*[F.when(token.rlike(pattern), indexed(alphabet)) for pattern, alphabet in ENCODINGS])
    return let(cases, lambda c: F.when(F.size(c["values"]) > 1, tested(c)).otherwise(F.lit(float(MOST_BINS))))


def random_runs(text: Column) -> Column:
    """Runs that could be keys: start, end, length class and bin of the p-value."""
    mixed = F.filter(
        _matches(text, RANDOM), lambda m: (m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]")) | m["match"].rlike("[a-z][A-Z]")
    )
    size = lambda m: m["end"] - m["start"]
    return F.transform(
        mixed,
        lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.least(F.lit(LENGTH_CLASSES), F.floor(F.log2(size(m).cast("double")))).cast("int").alias("length_class"),
            F.least(F.lit(MOST_BINS), F.floor(randomness(m["match"]) * BINS_PER_LOG)).cast("int").alias("bin"),
        ),
    )


def dismissal_bins(docs: DataFrame, text: str = "text", false_dismissals: float = 0.01) -> dict[int, int]:
    """Per length class, the first bin of p-values at which a run is ordinary text.

    Counts every run of ``docs``; what reaches the driver is one number for each
    of at most 17 length classes.
    """
    runs = docs.select(F.explode(random_runs(F.col(text))).alias("run"))
    counts = runs.groupBy("run.length_class", "run.bin").agg(F.count("*").alias("n"))
    cuts = counts.groupBy("length_class").agg(
        F.sort_array(F.collect_list(F.struct("bin", "n")), asc=False).alias("bins"), F.sum("n").alias("m")
    )  # at most 401 bins a class
    result = {}
    for row in cuts.collect():
        smaller = 0
        for item in row["bins"]:
            smaller += item["n"]
            if math.exp(-item["bin"] / BINS_PER_LOG) <= false_dismissals * smaller / row["m"]:
                result[row["length_class"]] = item["bin"]
    return result


def all_spans(text: Column, cuts: dict[int, int]) -> Column:
    """Known and random spans, by start and then kind."""
    refuted = F.lit(False)
    passed = random_runs(text)
    if cuts:
        limits = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])
        passed = F.filter(passed, lambda r: r["bin"] < F.coalesce(F.get(F.array(limits), F.lit(0))[r["length_class"]], F.lit(MOST_BINS + 1)))
    return F.sort_array(F.concat(known_spans(text), _spans(passed, "random")))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; no row is dropped."""
    cuts = dismissal_bins(docs, text)
    whole = F.col(text)

    def rebuilt(spans: Column) -> Column:
        # Before each span that starts after all earlier ones end: the text between, and the mark.
        piece = lambda before, s: F.when(
            s["start"] >= before, F.concat(F.substring(whole, before + 1, s["start"] - before), F.lit(mark))
        ).otherwise("")
        pieces = running(spans, lambda s: s["end"], lambda a, b: F.greatest(a, b), piece)
        rest = F.substring(whole, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(whole))
        return F.concat(F.array_join(pieces, ""), rest)

    clean = let(all_spans(whole, cuts), lambda s: F.when(F.size(s) > 0, rebuilt(s)).otherwise(whole))
    return docs.withColumn(text, clean)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of the known shapes, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = dismissal_bins(docs)

    def listed(spans: Column) -> Column:
        known = F.filter(spans, lambda s: s["kind"] < KINDS.index("random"))
        count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
        return F.struct(
            *[count(kind).alias(f"n_{kind}") for kind in KINDS],
            F.sha2(_listed(known), 256).alias("base_sha256"),
            _listed(spans).alias("spans"),
        )

    return docs.select("doc_id", let(all_spans(F.col("text"), cuts), listed).alias("found")).select("doc_id", "found.*")
