"""Credentials in text: fixed patterns, and random strings told from ordinary identifiers by character Markov models.

Everything is a column expression, so a scan needs no shuffle and each text is read where it lies.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.expressions import constants, let
from tidemark.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Characters of an assigned value, at least.
VALUE_CHARS = 6
#: Log-likelihood ratio (natural) from which a string counts as random: secrets are far rarer than identifiers.
RANDOM_SCORE = 15.0
#: Documents whose words teach the model ordinary identifiers, and random strings that teach it the other side.
SAMPLE_DOCS, SAMPLE_STRINGS = 500, 5_000
#: Least part that a character has in either model, and pairs that its part counts as in each row.
RARE_CHARACTER, PRIOR_PAIRS = 0.004, 5
MASK = "[SECRET]"
#: Matches whose lengths are summed together when offsets are found.
BLOCK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def running_sums(steps: Column) -> Column:
    """Sums of the array up to each of its elements; the array isn't empty."""
    def summed(steps: Column) -> Column:
        blocks = F.sequence(F.lit(0), ((F.size(steps) - 1) / BLOCK).cast("int"))
        return let(F.transform(blocks, lambda k: _sum(F.slice(steps, k * BLOCK + 1, F.lit(BLOCK)))), lambda sums: F.transform(
            steps, lambda _, i: _sum(F.slice(sums, F.lit(1), (i / BLOCK).cast("int")))
            + _sum(F.slice(steps, (i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1))))

    return let(steps, summed)


def _found(text: Column, pattern: str, value_group: int) -> Column:
    """All matches, what lies between them, and the part of each match that ``value_group`` names."""
    return F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern).alias("gaps"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("values"))


def spans(text: Column, kind: str, order: int, pattern: str, keep: Callable[[Column], Column], value_group: int = 0) -> Column:
    """Start and end (code points, end exclusive) of the matches whose value ``keep`` accepts."""
    def located(x: Column) -> Column:
        steps = F.zip_with(F.slice(x["gaps"], F.lit(1), F.size(x["found"])), x["found"], lambda g, f: F.length(g) + F.length(f))
        ends = F.arrays_zip(running_sums(steps).alias("end"), x["found"].alias("found"), x["values"].alias("value"))
        return F.transform(F.filter(ends, lambda m: keep(m["value"])), lambda m: F.struct(
            (m["end"] - F.length(m["found"])).alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return F.when(text.rlike(pattern), let(_found(text, pattern, value_group), located)).otherwise(none)


def random_strings(spark: SparkSession, n: int = SAMPLE_STRINGS) -> DataFrame:
    """``token``: strings without structure in the alphabets that keys are written in, by hashing numbers."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    return spark.range(n).select(F.explode(F.array(digest, coded, F.translate(coded, "+/=", ""), F.upper(F.translate(coded, "+/=", "")))).alias("token"))


def ordinary_identifiers(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``token``: words, and names composed of them, from a bounded sample of the documents without a pattern's match."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).distinct()
    texts = docs.join(F.broadcast(picked), "doc_id", "left_semi").filter(~F.col("text").rlike(f"{ASSIGN}|{ACCESS}|{HEX}"))
    words = texts.select(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), F.lit(0)).alias("w")).filter(F.size("w") > 1)
    pairs = F.zip_with(F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return (words.select(F.explode(pairs).alias("p"))
            .select(F.explode(F.array(F.concat_ws("_", F.lower("p.a"), F.lower("p.b")), F.concat(F.lower("p.a"), F.initcap("p.b")),
                                      F.concat_ws("-", "p.a", "p.b"), F.concat_ws("/", "p.a", "p.b"))).alias("token")))


def train(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log ratio of the two models' probabilities for each pair of characters of :data:`ALPHABET`, in its order."""
    labelled = random.select("token", F.lit(1).alias("label")).unionAll(ordinary.select("token", F.lit(0).alias("label")))
    pairs = labelled.filter(F.length("token") > 1).select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))).alias("pair"))
    counts = {(r["label"], r["pair"]): r["count"] for r in pairs.groupBy("label", "pair").count().collect()}

    size, rows, ends = Counter(), Counter(), Counter()
    for (label, pair), n in counts.items():
        size[label] += n
        rows[label, pair[0]] += n
        ends[label, pair[1]] += n

    def log_chance(label: int, a: str, b: str) -> float:
        alone = (ends[label, b] / max(size[label], 1) + RARE_CHARACTER) / (1 + RARE_CHARACTER * len(ALPHABET))
        return math.log((counts.get((label, a + b), 0) + PRIOR_PAIRS * alone) / (rows[label, a] + PRIOR_PAIRS))

    return [log_chance(1, a, b) - log_chance(0, a, b) for a in ALPHABET for b in ALPHABET]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of random string to identifier; strings of :data:`ALPHABET` only."""
    table = constants((round(x, 4) for x in ratios), "double")
    at = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                       lambda a, i: a + F.element_at(table, ((at(i) - 1) * len(ALPHABET) + at(i + 1)).cast("int")))


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Adds ``base_spans`` (patterns) and ``secret_spans`` (with random strings elsewhere), each sorted by start.

    Null text counts as empty and has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    always = lambda _: F.lit(True)
    base = F.array_sort(F.concat(
        spans(text, "assign", 0, ASSIGN, lambda v: F.length(v) >= VALUE_CHARS, 2), spans(text, "access", 1, ACCESS, always),
        spans(text, "hex", 2, HEX, always)))
    other = spans(text, "random", 3, CANDIDATE, lambda v: randomness(v, ratios) >= RANDOM_SCORE)
    apart = F.filter("random_spans", lambda r: ~F.exists("base_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (docs.withColumn("base_spans", base).withColumn("random_spans", other)
            .withColumn("secret_spans", F.array_sort(F.concat("base_spans", apart))).drop("random_spans"))


def redact(text: Column, ratios: list[float], mask: str = MASK) -> Column:
    """``text`` with every secret replaced; assigned values lose the value and keep the name."""
    def cut(text: Column, pattern: str, group: int, shown: Callable[[Column, Column], Column]) -> Column:
        whole = lambda x: F.array_join(F.zip_with(x["gaps"], F.arrays_zip(x["found"].alias("found"), x["values"].alias("value")), lambda g, m: F.concat(
            g, F.coalesce(shown(m["found"], m["value"]), F.lit("")))), "")
        return F.when(text.rlike(pattern), let(_found(text, pattern, group), whole)).otherwise(text)

    def assigned(found: Column, value: Column) -> Column:
        name = F.substring(found, F.lit(1), F.length(found) - F.length(value))
        return F.when(F.length(value) >= VALUE_CHARS, F.concat(name, F.lit(mask))).otherwise(found)

    hidden = lambda found, _: F.when(found.isNotNull(), F.lit(mask))
    rare = lambda found, _: F.when(randomness(found, ratios) >= RANDOM_SCORE, F.lit(mask)).otherwise(found)
    return let(let(let(cut(text, ASSIGN, 2, assigned), lambda t: cut(t, ACCESS, 0, hidden)), lambda t: cut(t, HEX, 0, hidden)),
               lambda t: cut(t, CANDIDATE, 0, rare))


def written(spans: str) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans_job(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a checksum of the patterns' spans, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    ratios = train(random_strings(spark), ordinary_identifiers(docs))
    number = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs, ratios).select("doc_id", number("assign"), number("access"), number("hex"),
                                     F.sha2(written("base_spans").cast("binary"), 256).alias("base_sha256"),
                                     written("secret_spans").alias("spans"))
