"""Shards of near-equal bytes, cut at quantiles of a size-weighted key sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.expressions import constants
from tidemark.session import stage
from tidemark.sources.tables import read_table

SHARDS = 24
#: Bytes that a record counts beside those of its text.
RECORD_BYTES = 8
#: Sampled keys for each range, and rows that a range should hold at most.
SAMPLES, RANGE_ROWS = 64, 2_000_000
#: Equal texts stay in one shard while they fill at most this part of it.
WHOLE_GROUP = 0.01


def uniform(*columns) -> F.Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def boundaries(keyed: DataFrame, ranges: int, total: int) -> list[int]:
    """At most ``ranges - 1`` keys that cut the rows into ranges of near-equal size.

    A row is drawn with a chance in proportion to its size, so the sample has about ``SAMPLES`` keys for each range
    however many rows there are; a row larger than a step counts as many steps as it holds.
    """
    step = total / (SAMPLES * ranges)
    drawn = (keyed.filter(uniform("doc_id", "key", F.lit(1)) * step < F.col("size"))
             .select("key", F.greatest("size", F.lit(step)).alias("weight")))
    whole = drawn.groupBy().agg(F.sum("weight").alias("whole"))
    before = F.sum("weight").over(Window.orderBy("key")) - F.col("weight")
    cuts = (drawn.withColumn("before", before).crossJoin(F.broadcast(whole))
            .withColumn("cut", F.floor(F.col("before") * ranges / F.col("whole")))
            .filter("cut > 0").groupBy("cut").agg(F.min("key").alias("key")))
    return sorted({row["key"] for row in cuts.collect()})


def range_of(key: F.Column, cuts: list[int]) -> F.Column:
    """How many of the sorted ``cuts`` are at most ``key``, by binary search in a constant array."""
    if not cuts:
        return F.lit(0)
    bits = len(cuts).bit_length()
    padded = constants(cuts + [2**63 - 1] * (2**bits - 1 - len(cuts)))
    steps = F.array(*(F.lit(2**b) for b in reversed(range(bits))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.element_at(padded, at + step) <= key, step).otherwise(0))
    return F.least(found, F.lit(len(cuts)))


def assign_shards(docs: DataFrame, shards: int = SHARDS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``key``, ``shard`` and ``slot`` (from 0, without gaps) for each row.

    Rows are ordered by a hash of their text, so copies lie side by side.  Ranges of that order are cut at sampled
    quantiles; one that still holds more than twice its share is subdivided: a group of copies larger than a share by id,
    all other rows by text, so that small groups stay together.
    Exact range sizes then give each row its place in the whole, and shards are equal parts of it.  Null text has no bytes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = stage(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard_keys")
    rows, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(4 * shards, -(-rows // range_rows))
    ranged = keyed.withColumn("range", range_of(F.col("key"), boundaries(keyed, ranges, total) if total else []))

    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    parts = sizes.select("range", F.greatest(F.lit(1), F.ceil(F.col("bytes") * ranges / (2.0 * max(total, 1)))).cast("int").alias("parts"))
    sized = ranged.join(F.broadcast(parts), "range")
    large = (sized.filter("parts > 1").groupBy("key").agg(F.sum("size").alias("bytes"))
             .filter(F.col("bytes") * ranges > F.lit(total)).select("key", F.lit(True).alias("large")))
    dealt = F.when(F.col("large"), F.xxhash64("doc_id", F.lit(2))).otherwise(F.xxhash64("key", F.lit(2)))
    split = sized.join(F.broadcast(large), "key", "left").withColumn("part", F.pmod(dealt, F.col("parts")))
    block = ["range", "part"]
    blocks = split.groupBy(*block).agg(F.sum("size").alias("bytes"))
    blocks = blocks.select(*block, (F.sum("bytes").over(Window.orderBy(*block)) - F.col("bytes")).alias("base"))

    order = Window.partitionBy(*block).orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy(*block, "key")
    start = F.when(F.col("copies_bytes") * shards <= WHOLE_GROUP * total, F.col("copies_start")).otherwise(F.col("start"))
    placed = (split.withColumn("start", F.sum("size").over(order) - F.col("size"))
              .withColumn("copies_bytes", F.sum("size").over(copies)).withColumn("copies_start", F.min("start").over(copies))
              .join(F.broadcast(blocks), block)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor((F.col("base") + start) * shards / F.lit(max(total, 1)))).cast("int"))
              .select("doc_id", "size", "text_crc32", "key", *block, "shard"))
    placed = stage(placed, "shards")

    counts = placed.groupBy("shard", *block).agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", *block, (F.sum("n").over(Window.partitionBy("shard").orderBy(*block)) - F.col("n")).alias("first"))
    within = F.row_number().over(Window.partitionBy(*block, "shard").orderBy("key", "doc_id", "size"))
    return (placed.withColumn("row", within).join(F.broadcast(first), ["shard", *block])
            .select("doc_id", "size", "text_crc32", "key", "shard", (F.col("first") + F.col("row") - 1).cast("long").alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` with ``shard`` and ``slot`` below ``path``, a folder for each shard.

    Repeated rows are matched one to one, so each keeps a slot of its own.  All columns of ``docs`` are kept; where it has a ``shard`` or
    ``slot`` of its own, the new column gets an underscore in front.
    """
    def free(name: str) -> str:
        return free(f"_{name}") if name.lower() in {c.lower() for c in docs.columns} else name

    copy = F.row_number().over(Window.partitionBy("doc_id", "key").orderBy("doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("key"))
    same = F.expr("d.doc_id <=> p.doc_id AND d.key = p.key AND d.copy = p.copy")
    found = rows.withColumn("copy", copy).alias("d").join(placed.select("doc_id", "key", "shard", "slot", copy.alias("copy")).alias("p"), same)
    (found.select("d.row.*", F.col("p.shard").alias(free("shard")), F.col("p.slot").alias(free("slot")))
     .write.partitionBy(free("shard")).parquet(path))


def byte_shards_job(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with near-equal bytes in all shards."""
    return assign_shards(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
