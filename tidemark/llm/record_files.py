"""Files of token ids as length-delimited binary records, each with an index of offsets for reads in any order.

A record is framed as in the TFRecord format: the length of its payload (64 bits), the masked CRC-32C of that length, the
payload, and the masked CRC-32C of the payload; all numbers are little-endian.  A payload is a byte that tells whether the
document has an id, the id (64 bits), and the document's token ids with 16 bits each, or 32 where the vocabulary needs them.
The index beside a file holds the offset of each record and its number of ids, 64 bits each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.chunks import text_chunks, utf8
from tidemark.llm.packing import tokenizer_path
from tidemark.llm.tokenization import encoder
from tidemark.session import checkpoint, new_store_dir, ship_package
from tidemark.sources.tables import read_table

HEAD, FOOT, OWNER = 12, 4, struct.Struct("<?q")
#: Bytes of records that are read at a time, and index entries whose records are fetched together in a shuffled read.
READ_BYTES, FETCH = 8 << 20, 4096
#: Bytes whose checksum is computed in one row of a matrix.
BLOCK = 256


def _tables() -> np.ndarray:
    """CRC-32C of each byte value with 0 to 3 zero bytes behind it."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = (first >> np.uint32(1)) ^ (first & np.uint32(1)) * np.uint32(0x82F63B78)
    tables = [first]
    for _ in range(3):
        tables.append((tables[-1] >> np.uint32(8)) ^ first[tables[-1] & np.uint32(255)])
    return np.array(tables)


TABLES = _tables()


def _advance(state: np.ndarray, tables: np.ndarray = TABLES) -> np.ndarray:
    """Each state after four bytes that were added to it before."""
    return (tables[3][state & np.uint32(255)] ^ tables[2][(state >> np.uint32(8)) & np.uint32(255)]
            ^ tables[1][(state >> np.uint32(16)) & np.uint32(255)] ^ tables[0][state >> np.uint32(24)])


def _over_block() -> np.ndarray:
    """What a block of zero bytes turns each byte of a state into."""
    state = np.arange(256, dtype=np.uint32) << np.array([[24], [16], [8], [0]], np.uint32)
    for _ in range(BLOCK // 4):
        state = _advance(state)
    return state


OVER_BLOCK = _over_block()


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """CRC-32C of each part of at least four bytes, rotated and offset so that checksums may be checksummed again.

    Parts are cut into blocks, with zero bytes before the first, and the blocks of all parts advance together.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    data = np.frombuffer(b"".join(x for p, n in zip(parts, sizes.tolist(), strict=True) for x in (bytes(-n % BLOCK), p)), np.uint8).copy()
    start = first * BLOCK + -sizes % BLOCK
    data[start[:, None] + np.arange(4)] ^= 255
    words = np.ascontiguousarray(data.view("<u4").reshape(-1, BLOCK // 4).T)
    state = np.zeros(words.shape[1], np.uint32)
    for word in words:
        state = _advance(state ^ word)
    total = np.zeros(len(parts), np.uint32)
    order = np.argsort(-blocks, kind="stable")
    for k in range(int(blocks.max(initial=0))):
        order = order[:np.searchsorted(-blocks[order], -k)]
        total[order] = _advance(total[order], OVER_BLOCK) ^ state[first[order] + k]
    total = ~total
    return ((total >> np.uint32(15)) | (total << np.uint32(17))) + np.uint32(0xA282EAD8)


def framed(payloads: list[bytes]) -> list[bytes]:
    """Each payload between its length and the two checksums."""
    sizes = [struct.pack("<Q", len(p)) for p in payloads]
    heads, feet = (masked_checksums(x).astype("<u4").tobytes() for x in (sizes, payloads))
    return [b"".join((size, heads[k:k + 4], payload, feet[k:k + 4]))
            for k, size, payload in zip(range(0, 4 * len(sizes), 4), sizes, payloads, strict=True)]


def unframed(records: list[memoryview]) -> list[memoryview]:
    """The payloads of whole records; a damaged record is an error."""
    payloads = [r[HEAD:-FOOT] for r in records]
    for part, at in (([r[:8] for r in records], slice(8, HEAD)), (payloads, slice(-FOOT, None))):
        if masked_checksums(part).astype("<u4").tobytes() != b"".join(r[at] for r in records):
            raise ValueError("a record does not match its checksum")
    if any(struct.unpack("<Q", r[:8])[0] != len(p) for r, p in zip(records, payloads, strict=True)):
        raise ValueError("a record does not match its length")
    return payloads


def write_records(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the token ids of every document to files below ``folder``, in ascending order of ``doc_id``.

    Each text is encoded whole and followed by the end id; null and empty texts hold that id alone.  Documents without an id
    come first, and documents that share an id follow in the order of their partitions and then of a hash of their texts; so even a
    third of all rows under one id spreads over tasks.  Other columns of ``docs`` are not read.

    Returns a row for each file: ``number`` in the order of the documents, ``path``, ``width`` in bytes of an id, ``records``, ``ids``, and
    ``start``, the number of ids in all files before it.  The index has the same path with ``.index`` added.  A task names
    its file after its attempt and only returned files count, so a repeated task is harmless.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches):
        encode, task = encoder(definition.value), TaskContext.get()
        kind = np.dtype("<u2" if encode.highest < 1 << 16 else "<u4")
        store, root = fs.FileSystem.from_uri(folder)
        name, out, places, at = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}", None, [], 0
        for part in text_chunks(batches):
            ids = [np.frombuffer(i, "<u4").astype(kind).tobytes() for i in encode(utf8(part))]
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for record, own in zip(framed(_payloads(part.column("doc_id"), ids)), ids, strict=True):
                out.write(record)
                places.append((at, len(own) // kind.itemsize))
                at += len(record)
        if out:
            out.close()
            index = np.array(places, "<i8")
            with store.open_output_stream(f"{root}/{name}.index", compression=None) as beside:
                beside.write(index.tobytes())
            yield pa.RecordBatch.from_pydict({
                "number": pa.array([task.partitionId()]), "path": [f"{folder}/{name}"], "width": pa.array([kind.itemsize]),
                "records": pa.array([len(index)]), "ids": pa.array([int(index[:, 1].sum())])})

    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().alias("source"))
    files = checkpoint(keyed.repartitionByRange("doc_id", "source").sortWithinPartitions("doc_id", "source", F.xxhash64("text"))
                       .mapInArrow(run, "number long, path string, width long, records long, ids long"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _payloads(docs: pa.Array, ids: list[bytes]) -> list[bytes]:
    return [OWNER.pack(doc is not None, doc or 0) + own for doc, own in zip(docs.to_pylist(), ids, strict=True)]


def _documents(records: list[memoryview], width: int) -> tuple[pa.Array, pa.Array]:
    """Document ids, and token ids with 32 bits each."""
    payloads = unframed(records)
    owners = [OWNER.unpack(p[:OWNER.size]) for p in payloads]
    ids = [np.frombuffer(p[OWNER.size:], f"<u{width}").astype("<u4").tobytes() for p in payloads]
    return pa.array([doc if known else None for known, doc in owners], pa.int64()), pa.array(ids, pa.binary())


def _index(store: fs.FileSystem, at: str) -> np.ndarray:
    """Offset and number of ids of every record of a file."""
    with store.open_input_stream(f"{at}.index", compression=None) as read:
        return np.frombuffer(read.read(), "<i8").reshape(-1, 2)


def _runs(index: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Ranges of records of about ``READ_BYTES`` each, one record at least."""
    ends, at = np.cumsum(index[:, 1] * width), 0
    while at < len(index):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + READ_BYTES, side="right")))
        yield at, to
        at = to


def _views(data: bytes, offsets: np.ndarray, sizes: np.ndarray) -> list[memoryview]:
    view = memoryview(data)
    return [view[a:a + n] for a, n in zip(offsets.tolist(), sizes.tolist(), strict=True)]


def _sizes(ids: np.ndarray, width: int) -> np.ndarray:
    return ids * width + HEAD + OWNER.size + FOOT


def read_records(files: DataFrame) -> DataFrame:
    """Every document of ``files`` in their order: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids``."""
    ship_package(files.sparkSession)

    def run(batches):
        for batch in batches:
            for path, width, start in zip(*(batch.column(c).to_pylist() for c in ("path", "width", "start")), strict=True):
                store, at = fs.FileSystem.from_uri(path)
                index = _index(store, at)
                starts, sizes = start + np.cumsum(index[:, 1]) - index[:, 1], _sizes(index[:, 1], width)
                with store.open_input_file(at) as read:
                    for a, b in _runs(index, width):
                        base = int(index[a, 0])
                        data = read.read_at(int(index[b - 1, 0] + sizes[b - 1]) - base, base)
                        docs, ids = _documents(_views(data, index[a:b, 0] - base, sizes[a:b]), width)
                        yield pa.RecordBatch.from_arrays([docs, pa.array(starts[a:b]), pa.array(index[a:b, 1]), ids],
                                                         ["doc_id", "start", "n_tokens", "ids"])

    return _spread(files.select("path", "width", "start")).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_shuffled(files: DataFrame, seed: int) -> DataFrame:
    """Every document once in an order that ``seed`` decides: ``turn`` (ascending within and across partitions), ``doc_id``, ``ids``.

    Only index entries are shuffled; tasks then fetch the records of a few thousand entries at a time by their offsets.
    """
    ship_package(files.sparkSession)

    def entries(batches):
        for batch in batches:
            for number, path, width in zip(*(batch.column(c).to_pylist() for c in ("number", "path", "width")), strict=True):
                index = _index(*fs.FileSystem.from_uri(path))
                for a in range(0, len(index), 1 << 16):
                    part = index[a:a + (1 << 16)]
                    n = len(part)
                    yield pa.RecordBatch.from_pydict({
                        "number": pa.array([number] * n, pa.int64()), "path": pa.array([path] * n), "width": pa.array([width] * n, pa.int64()),
                        "offset": pa.array(part[:, 0]), "ids": pa.array(part[:, 1])})

    def fetch(batches):
        for batch in batches:
            for a in range(0, len(batch), FETCH):
                part = batch.slice(a, FETCH).to_pandas()
                found = {}
                for path, own in part.groupby("path"):
                    store, at = fs.FileSystem.from_uri(path)
                    own = own.sort_values("offset")
                    with store.open_input_file(at) as read:
                        sizes = _sizes(own["ids"].to_numpy(), int(own["width"].iloc[0]))
                        records = [memoryview(read.read_at(int(n), int(o))) for o, n in zip(own["offset"], sizes, strict=True)]
                    docs, ids = _documents(records, int(own["width"].iloc[0]))
                    found.update(zip(own.index, zip(docs.to_pylist(), ids.to_pylist(), strict=True), strict=True))
                docs, ids = zip(*(found[k] for k in part.index), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(part["turn"]), pa.array(docs, pa.int64()), pa.array(ids, pa.binary())], ["turn", "doc_id", "ids"])

    places = _spread(files.select("number", "path", "width")).mapInArrow(entries, "number long, path string, width long, offset long, ids long")
    turn = F.xxhash64("number", "offset", F.lit(seed))
    return (places.select(turn.alias("turn"), "path", "width", "offset", "ids").repartitionByRange("turn").sortWithinPartitions("turn")
            .mapInArrow(fetch, "turn long, doc_id long, ids binary"))


def _spread(files: DataFrame) -> DataFrame:
    """A task for each file, or for each few where there are very many."""
    return files.repartition(max(1, min(files.count(), 100_000)))


def token_records_job(spark: SparkSession, base: str, tokenizers: str | None = None, store: str | None = None) -> DataFrame:
    """Encode all documents, write them to record files and read those back: where each document's ids lie, with a checksum."""
    files = write_records(read_table(spark, base, "documents"), tokenizer_path(tokenizers), store or new_store_dir(spark, "token_records"))
    return read_records(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
