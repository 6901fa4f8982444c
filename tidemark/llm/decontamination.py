"""Benchmark passages in documents: SimHash fingerprints of item-sized windows, then exact similarity."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.expressions import constants, let, words
from tidemark.session import stage
from tidemark.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits that a window of that similarity hardly ever exceeds (9.6 expected of 64, deviation 2.9).
RADIUS = 18
#: First bit and width of the fingerprint's blocks.  Of two fingerprints within the radius, one block at least differs
#: in no more than ``RADIUS // len(BLOCKS)`` bits.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Shingles of items that are broadcast at a time (some 100 MB); more items are searched in several blocks.
BROADCAST_SHINGLES = 2_000_000


def folded_words(text: Column) -> Column:
    """Words in lower case, so that a passage is found in whatever letter case it was copied."""
    return words(F.lower(text))


def shingles(words: Column) -> Column:
    """Hashes of all runs of :data:`SHINGLE` words, in order; none for shorter texts."""
    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)),
                           lambda i: F.xxhash64(*(F.element_at(w, i + k) for k in range(SHINGLE))))
        return F.when(F.size(w) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashed)


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash; a shingle weighs as much as it has repetitions."""
    votes = lambda mask: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(h.bitwiseAND(mask) != 0, 1).otherwise(-1))
    masks = constants([*(1 << b for b in range(63)), -(1 << 63)])
    return F.aggregate(masks, F.lit(0).cast("long"), lambda bits, m: bits.bitwiseOR(F.when(votes(m) > 0, m).otherwise(F.lit(0))))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of shingles, each weighted by its repetitions."""
    count = lambda array, h: F.size(F.filter(array, lambda x: x == h))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_items(items: DataFrame) -> DataFrame:
    """``item_id``, ``n_words``, ``hashes`` and ``print`` of the items that have a shingle."""
    split = items.select("item_id", folded_words(F.col("text")).alias("words")).filter(F.size("words") >= SHINGLE)
    hashed = split.select("item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("hashes"))
    return hashed.dropDuplicates(["item_id", "hashes"]).withColumn("print", fingerprint(F.col("hashes")))


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of ``docs`` as long as an item and laid where a shingle of that item stands: the only ones that can be similar.

    Returns ``doc_id``, ``text_key``, ``start`` (word) and ``n_words``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = (docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(shingles(folded_words(F.col("text")))).alias("at", "shingle")))
    seeds = items.select("n_words", F.posexplode("hashes").alias("item_at", "shingle")).distinct()
    blocks = -(-seeds.count() // BROADCAST_SHINGLES)
    found = None
    for k in range(max(1, blocks)):
        part = seeds.filter(F.pmod("shingle", F.lit(max(1, blocks))) == k)
        hits = placed.join(F.broadcast(part), "shingle").select(
            "doc_id", "text_key", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"), "n_words")
        found = hits if found is None else found.unionAll(hits)
    return found.distinct()


def probes(value: Column, near: int = 0) -> Column:
    """Block number and value of each block of a fingerprint, and of all values within ``near`` bits of it."""
    def block(k: int, first: int, width: int) -> Column:
        own = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << b for b in bits) for n in range(near + 1) for bits in combinations(range(width), n)]
        return F.transform(constants(flips), lambda f: F.struct(
            F.lit(k).alias("block"), own.bitwiseXOR(f).alias("bits")))

    return F.concat(*(block(k, first, width) for k, (first, width) in enumerate(BLOCKS)))


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (word), ``n_words`` and ``similarity`` of the best window for each pair.

    Letter case does not count.  Null texts, texts and items with fewer than five words, and null items match nothing.
    Extra columns are ignored.
    """
    known = stage(benchmark_items(items), "benchmark_items")
    windows = stage(item_windows(docs, known), "benchmark_windows")
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_key")).alias("d")
    per_doc = windows.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n_words")).alias("windows")).alias("w")
    texts = (keyed.join(per_doc, F.expr("d.doc_id <=> w.doc_id AND d.text_key = w.text_key"))
             .select("d.doc_id", "windows", "d.text"))
    cut = (texts.select("doc_id", F.explode(let(folded_words(F.col("text")), lambda all_words: F.transform("windows", lambda w: F.struct(
        w["start"].alias("start"), w["n_words"].alias("n_words"),
        F.slice(all_words, w["start"] + 1, w["n_words"]).alias("words"))))).alias("w"))
        .select("doc_id", "w.start", "w.n_words", shingles(F.col("w.words")).alias("hashes")))
    prints = stage(cut, "window_shingles").withColumn("print", fingerprint(F.col("hashes")))
    prints = stage(prints, "window_prints")

    left = prints.select("doc_id", "start", "n_words", "hashes", "print", F.explode(probes(F.col("print"))).alias("probe"))
    right = known.select("item_id", "n_words", F.col("hashes").alias("item_hashes"), F.col("print").alias("item_print"),
                         F.explode(probes(F.col("print"), RADIUS // len(BLOCKS))).alias("probe"))
    near = (left.join(right, ["n_words", "probe"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .dropDuplicates(["doc_id", "item_id", "start", "n_words"]))
    sure = near.withColumn("similarity", similarity(F.col("hashes"), F.col("item_hashes"))).filter(F.col("similarity") >= least)
    best = sure.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity")


def benchmark_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item: a row for each pair, with the place and similarity of the passage."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
