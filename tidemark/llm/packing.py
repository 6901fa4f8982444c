"""Token sequences of one length, filled by multiway differencing."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import text_chunks, utf8
from tidemark.llm.tokenization import encoder
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

CAPACITY = 2048
#: Longest piece of what remains of a document after its full sequences; smaller pieces leave less padding.
PIECE = 512
#: Pieces that are packed together.
GROUP = 1024


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Positions of ``sizes`` in ``windows`` parts of near-equal sums, by Karmarkar and Karp's differencing.

    Each size begins as a partial partition with one filled part.  The two partitions with the largest spread are
    merged, fullest part with emptiest, until one is left.
    """
    heap, children = [], [None] * len(sizes)
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[0], nodes[0] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        merged = np.where(nodes >= 0, nodes, others)
        for k in np.flatnonzero((nodes >= 0) & (others >= 0)):
            merged[k] = len(children)
            children.append((int(nodes[k]), int(others[k])))
        order = np.argsort(-sums, kind="stable")
        sums, merged = sums[order], merged[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums, merged))
    parts = []
    for top in heap[0][3] if heap else ():
        part, todo = [], [int(top)] if top >= 0 else []
        while todo:
            node = todo.pop()
            if children[node] is None:
                part.append(node)
            else:
                todo += children[node]
        parts.append(sorted(part))
    return parts


def windows_for(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows tried, from the sum upwards, none of which exceeds ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        parts = balanced(sizes, windows)
        if all(sum(sizes[i] for i in part) <= capacity for part in parts):
            return [part for part in parts if part]
        windows += max(1, windows // 200)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, piece: int = PIECE, group: int = GROUP) -> DataFrame:
    """Each document's ids and an end id, cut into pieces that fill sequences of ``capacity`` ids.

    A row is a piece: ``doc_id``, ``start`` in its document, ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Full sequences are cut off a document first; what remains is cut
    into pieces of at most ``piece`` ids, and ``group`` of those at a time are packed where they are read, without
    a shuffle.  Null and empty texts hold the end id alone.  ``tokenizer`` is the path of a definition for
    the ``tokenizers`` library that white space separates.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(found):
        columns = list(zip(*found, strict=True))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches):
        encode, sequence, waiting = encoder(definition.value), TaskContext.get().partitionId() << 40, []

        def packed(pieces):
            nonlocal sequence
            out = []
            for part in windows_for([p[2] for p in pieces], capacity):
                offset = 0
                for i in part:
                    out.append((*pieces[i], sequence, offset))
                    offset += pieces[i][2]
                sequence += 1
            return rows(out)

        for part in text_chunks(batches, limit=1 << 20):
            full = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), encode(utf8(part)), strict=True):
                total, at = len(ids) // 4, 0
                while at < total:
                    size = capacity if total - at >= capacity else min(piece, total - at)
                    row = (doc, at, size, ids[4 * at:4 * (at + size)], total)
                    if size == capacity:
                        full.append((*row, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append(row)
                    at += size
            if full:
                yield rows(full)
            while len(waiting) >= group:
                yield packed(waiting[:group])
                waiting = waiting[group:]
        if waiting:
            yield packed(waiting)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def training_sequences(pieces: DataFrame, capacity: int = CAPACITY, padding: int = 0) -> DataFrame:
    """A row for each sequence: its ids, padded to ``capacity``, and the number of ids before the padding."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda x: x["ids"]), "")
    pad = F.hex(F.lit(padding.to_bytes(4, "little")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
            .select("sequence_id", "length", F.unhex(F.concat("ids", F.repeat(pad, (capacity - F.col("length")).cast("int")))).alias("ids")))


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces_job(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's ids went: a row for each piece, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, base, "documents"), tokenizer_path(tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
