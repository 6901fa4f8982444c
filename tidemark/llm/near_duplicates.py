"""Near-duplicate documents: a chosen-path similarity join on word shingles, checked exactly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import text_chunks, utf8
from tidemark.llm.components import components
from tidemark.llm.shingle_sets import WordHashes, mixed, shingle_set, signature
from tidemark.session import ship_package, stage
from tidemark.sources.tables import read_table

SIMILARITY = 0.8
#: Sampled tokens of a set; a path may go on with any of them.
TOKENS = 64
#: Part of pairs at the threshold that must meet in a bucket.
RECALL = 0.99
#: Documents for which paths of three tokens split unlike texts well; with more, paths grow.
PATH_BASE = 200_000
#: Most members of a bucket, or of a group, that one task compares with as many others.
BLOCK = 1024
#: Buckets with more than a block, largest first, that are dealt over several tasks; the others hold too few rows to matter.
DEALT_BUCKETS = 50_000
KNOWN_WORDS = 500_000
FACTORS = np.random.default_rng(5).integers(0, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def path_runs(depth: int, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met with chance ``recall``.

    A node goes on with each token with chance 1 / (similarity * tokens), so one common child is expected, and the
    chance that some common path reaches the end follows from that of the level below.
    """
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def paths(signatures: np.ndarray, run: int, depth: int, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed paths of one run: at each node, tokens are chosen by a hash of the path so far."""
    rows = np.arange(len(signatures))
    path = np.full(len(rows), mixed(np.array([run + 1], np.uint64))[0])
    position, limit = np.arange(1, TOKENS + 1, dtype=np.uint64), np.uint64(int(2**64 / (similarity * TOKENS)))
    for _ in range(depth):
        node, token = np.nonzero(mixed(path[:, None] + position * np.uint64(0x9E3779B97F4A7C15)) < limit)
        rows = rows[node]
        path = mixed(path[node] ^ mixed((token.astype(np.uint64) << np.uint64(32)) + signatures[rows, token]))
    return rows, path


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the whole text) and ``signature`` (null for a text without words)."""
    ship_package(docs.sparkSession)

    def run(batches):
        hashes = WordHashes()
        for part in text_chunks(batches):
            if len(hashes) > KNOWN_WORDS:
                hashes.clear()
            sets = [shingle_set(t.split(), hashes) for t in utf8(part)]
            signs = [signature(s, FACTORS).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(signs, pa.binary())],
                                             ["doc_id", "text_key", "signature"])

    return _keyed(docs).mapInArrow(run, "doc_id long, text_key string, signature binary")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.md5(text.cast("binary")).alias("text_key"))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest member reached from each of ``n`` members by the links a - b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _reached(signs: np.ndarray, least: int) -> np.ndarray:
    """For each row the first that it is connected with by rows whose signatures agree in ``least`` places.

    A row is compared only with those that no class has taken yet, so a bucket of copies takes time in line with its size.
    """
    root, left = np.arange(len(signs)), np.arange(len(signs))
    while len(left):
        first, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            row, front = front[0], front[1:]
            met = np.count_nonzero(signs[left] == signs[row], axis=1) >= least
            root[left[met]] = first
            front, left = np.concatenate([front, left[met]]), left[~met]
    return root


def candidate_links(texts: DataFrame, n: int, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links ``a`` - ``b`` that join all texts whose signatures agree within some bucket of a path.

    Buckets with one text say nothing; within the others each member is linked to the first that it is connected with,
    so a bucket returns no more links than members.  Large buckets are cut into parts, and every pair of parts is
    compared by itself.
    """
    depth = 3 + max(0, round(math.log(max(n, 1) / PATH_BASE, 4)))
    runs = path_runs(depth, recall)
    least = math.floor(TOKENS * similarity - 3 * math.sqrt(TOKENS * similarity * (1 - similarity)))

    def walk(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                signs = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32).reshape(-1, TOKENS)
                short, ids = mixed(signs.astype(np.uint64)).astype(np.uint8), part.column("text").to_numpy()
                for run in range(runs):
                    rows, path = paths(signs, run, depth, similarity)
                    short_rows = pa.array([r.tobytes() for r in short[rows]], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(ids[rows]), short_rows], ["path", "text", "sign"])

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            path = held.column("path").to_numpy()
            last = int(np.searchsorted(path, path[-1]))
            if last:
                yield linked(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield linked(held)

    def linked(table):
        path, ids = table.column("path").to_numpy(), table.column("text").to_numpy()
        signs = np.frombuffer(b"".join(table.column("sign").to_pylist()), np.uint8).reshape(-1, TOKENS)
        starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1], True])
        a, b = [], []
        for k in np.flatnonzero(np.diff(starts) > 1):
            own = ids[starts[k]:starts[k + 1]]
            root = _reached(signs[starts[k]:starts[k + 1]], least)
            far = np.flatnonzero(root != np.arange(len(own)))
            a.append(own[far])
            b.append(own[root[far]])
        none = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *a])), pa.array(np.concatenate([none, *b]))], ["a", "b"])

    walked = texts.select("text", "signature").mapInArrow(walk, "path long, text long, sign binary")
    sizes = walked.groupBy("path").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > BLOCK)
    large = stage(sizes.orderBy(F.desc("members"), "path").limit(DEALT_BUCKETS).select("path", parts("members").alias("parts")), "buckets")
    dealt = (walked.join(F.broadcast(large), "path", "left").withColumn("part", F.pmod(F.xxhash64("text"), "parts").cast("int"))
             .select("path", "text", "sign", F.explode_outer(part_pairs()).alias("pair")))
    own = F.when(F.col("pair").isNull(), F.col("path")).otherwise(F.xxhash64("path", "pair.first", "pair.second"))
    buckets = dealt.select(own.alias("path"), "text", "sign")
    return buckets.repartition("path").sortWithinPartitions("path").mapInArrow(compare, "a long, b long")


def parts(members: str) -> Column:
    """Parts of a group whose members are all compared: more of them as it grows, so that no pair of parts stands out."""
    return F.greatest(F.ceil(F.col(members) / BLOCK), F.floor(F.sqrt(members) / 4), F.lit(1)).cast("int")


def part_pairs() -> Column:
    """The pairs of parts, smaller one first, in which the rows of ``part`` of ``parts`` take part."""
    return F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("first"), F.greatest("part", other).alias("second")))


def exact_links(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Compares all texts of a group by their whole shingle sets.

    ``texts`` has ``text`` (id), ``copies``, ``body``, ``group`` and ``part``, ``parts``: large groups are cut into
    parts, and every pair of parts is a task of its own.  Returns a row for each text and task: ``n_links`` and
    ``n_linked`` (their documents) found there, and ``root``, the smallest text that those links reach.
    """
    ship_package(texts.sparkSession)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("text")
        hashes, ids = WordHashes(), table.column("text").to_numpy()
        part, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
        sets = [shingle_set(t.split(), hashes) for t in table.column("body").cast(pa.binary()).to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        tokens, number = np.unique(np.concatenate(sets), return_inverse=True)
        own = table.column("first")[0].as_py() == table.column("second")[0].as_py()
        mark, x, y = np.zeros(len(tokens), np.int32), [], []
        for i in range(len(ids) - 1):
            mine = number[starts[i]:starts[i] + sizes[i]]
            mark[mine] = 1
            common = np.add.reduceat(mark[number[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
            mark[mine] = 0
            near = common >= similarity * (sizes[i] + sizes[i + 1:] - common)
            if not own:
                near &= part[i + 1:] != part[i]
            found = np.flatnonzero(near) + i + 1
            x.append(np.full(len(found), i))
            y.append(found)
        a, b = (np.concatenate([np.zeros(0, np.int64), *v]).astype(np.int64) for v in (x, y))
        n = len(ids)
        return pa.table({
            "text": ids, "root": ids[_roots(a, b, n)], "n_links": np.bincount(a, minlength=n) + np.bincount(b, minlength=n),
            "n_linked": (np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)).astype(np.int64)})

    return (texts.withColumn("pair", F.explode(part_pairs())).select("text", "copies", "body", "group", "part", "pair.first", "pair.second")
            .groupBy("group", "first", "second").applyInArrow(compare, "text long, root long, n_links long, n_linked long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and links of each document.

    Returns a row for each row of ``docs``: ``doc_id``, ``class_id`` (smallest id that links or equal texts reach),
    ``n_links`` (other texts whose word shingles have a Jaccard similarity of ``similarity`` or more), ``n_linked``
    (other documents with such a text or an equal one).  Null text counts as empty; texts without words are equal to
    each other and like no other.  Rows without an id are left out.
    """
    drawn = stage(sketches(docs.filter("doc_id IS NOT NULL")), "sketches")
    texts = stage(drawn.groupBy("text_key").agg(F.min("doc_id").alias("text"), F.count(F.lit(1)).alias("copies"),
                                                F.min("signature").alias("signature")), "texts")
    worded = texts.filter("signature IS NOT NULL")
    groups = components(candidate_links(worded, worded.count(), similarity, recall))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = stage(groups.join(sizes, "component").join(texts.withColumnRenamed("text", "node"), "node").select(
        F.col("node").alias("text"), "text_key", "copies", F.col("component").alias("group"),
        parts("members").alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")), "members")
    bodies = _keyed(docs).toDF("text", "body", "text_key")
    compared = stage(exact_links(bodies.join(members.hint("merge"), ["text", "text_key"]), similarity), "compared")
    classes = components(compared.select(F.col("text").alias("a"), F.col("root").alias("b")))
    linked = compared.groupBy("text").agg(F.sum("n_links").alias("n_links"), F.sum("n_linked").alias("n_linked"))
    known = texts.join(linked, "text", "left").join(classes.withColumnRenamed("node", "text"), "text", "left").select(
        "text_key", F.coalesce("component", "text").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("n_linked", F.lit(0)) + F.col("copies") - 1).alias("n_linked"))
    return drawn.select("doc_id", "text_key").join(known, "text_key").select("doc_id", "class_id", "n_links", "n_linked")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, base, "documents"))
