"""WARC archives: writing, turning whole-file gzip into one member per record with an offset index, and reading."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint, new_store_dir, ship_package
from tidemark.sources.tables import read_table

#: Payloads of at least so many bytes are stored once; later copies refer to the record that has them.
REVISIT_BYTES = 1000
#: Uncompressed bytes after which a task begins the next archive.
ARCHIVE_BYTES = 1 << 30
#: Tasks over which the copies of one payload are dealt when they look up the record to refer to.
SALTS = 16
BLOCK = 1 << 20
END = b"\r\n\r\n"


def page_roles(pages: DataFrame) -> DataFrame:
    """Adds ``payload``, ``digest`` (SHA-1, hex) and ``refers_to``: the largest ``page_id`` with an equal payload.

    ``refers_to`` is null for that page itself, for payloads under :data:`REVISIT_BYTES` and for null ids.
    """
    keyed = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
             .withColumn("digest", F.sha1("payload"))
             .withColumn("salt", F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(SALTS)).cast("int")))
    holders = (keyed.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1")
               .select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (keyed.join(holders, ["digest", "salt"], "left")
            .select("page_id", "url", "payload", "digest", F.when(F.col("holder") > F.col("page_id"), F.col("holder")).alias("refers_to")))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record, whose block ends after the HTTP headers."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    block = http + payload if refers_to is None else http
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + END + block + END


def headers(record: bytes) -> dict[str, str]:
    lines = record[:record.index(END)].decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """Blocks of what a gzip file holds, whether in one member or in many."""
    unzip = zlib.decompressobj(31)
    while data := source.read(BLOCK):
        while data:
            out = unzip.decompress(data, 4 * BLOCK)
            if out:
                yield out
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(31)


def records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records, each with the blank lines that end it; a cut-off record is an error."""
    held = bytearray()
    size = None
    for block in blocks:
        held += block
        while True:
            if size is None:
                end = held.find(END)
                if end < 0:
                    break
                size = end + 2 * len(END) + int(headers(bytes(held[:end + len(END)]))["content-length"])
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held:
        raise ValueError("the archive ends within a record")


def _gzip(level: int = 6):
    return zlib.compressobj(level, zlib.DEFLATED, 31)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`page_roles` as archives that are one gzip stream each; returns their ``archive`` paths.

    A task names its files after its attempt, and only the paths that it returns count, so a repeated task is harmless.
    """
    ship_package(pages.sparkSession)

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        task, done, out, size = TaskContext.get(), [], None, 0

        def close():
            out.write(zipped.flush())
            out.close()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        close()
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(done)}.warc.gz"
                    out, zipped, size = store.open_output_stream(f"{root}/{name}", compression=None), _gzip(), 0
                    done.append(f"{folder}/{name}")
                record = record_bytes(*row)
                out.write(zipped.compress(record))
                size += len(record)
        if out:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    return checkpoint(pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "archive string"))


def _spread(archives: DataFrame) -> DataFrame:
    """One task for each few archives: a gzip stream can only be read from its start."""
    return archives.repartition(max(1, min(archives.count(), 100_000)))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with every record as its own gzip member, and write an offset index beside it.

    The index is a text file with a line for each record: offset, length, type and record id, between tabs.
    Returns the paths ``archive`` and ``index`` and the number of ``records``.
    """
    ship_package(archives.sparkSession)

    def run(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                source, at = fs.FileSystem.from_uri(path)
                store, root = fs.FileSystem.from_uri(folder)
                name = f"{path.rsplit('/', 1)[-1].removesuffix('.warc.gz')}-{TaskContext.get().taskAttemptId()}"
                offset, lines = 0, 0
                with (source.open_input_stream(at, compression=None) as read,
                      store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out,
                      store.open_output_stream(f"{root}/{name}.idx", compression=None) as index):
                    for record in records(inflated(read)):
                        zipped, head = _gzip(), headers(record)
                        member = zipped.compress(record) + zipped.flush()
                        out.write(member)
                        index.write(f"{offset}\t{len(member)}\t{head['warc-type']}\t{head['warc-record-id']}\n".encode())
                        offset, lines = offset + len(member), lines + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}.warc.gz"]), pa.array([f"{folder}/{name}.idx"]), pa.array([lines], pa.int64())],
                    ["archive", "index", "records"])

    return checkpoint(_spread(archives).mapInArrow(run, "archive string, index string, records long"))


def read_records(normalised: DataFrame) -> DataFrame:
    """Every record, found by its offset in the index: ids, type, payload and the digest that the record states."""
    ship_package(normalised.sparkSession)
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "stated_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def page(name: str | None) -> int | None:
        number = (name or "")[len("<urn:page:"):-1]
        return int(number) if number else None

    def run(batches):
        for batch in batches:
            for path, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist(), strict=True):
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_stream(f"{at.removesuffix('.warc.gz')}.idx", compression=None) as lines:
                    places = [tuple(map(int, x.split(b"\t")[:2])) for x in lines.read().splitlines()]
                rows, size = [], 0
                with store.open_input_file(at) as read:
                    for offset, length in places:
                        record = zlib.decompress(read.read_at(length, offset), 31)
                        head, start = headers(record), record.index(END) + len(END)
                        inner = record.index(END, start) + len(END)
                        payload = record[inner:-len(END)]
                        rows.append((page(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], page(head.get("warc-refers-to")),
                                     int(headers(record[start:inner])["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"),
                                     payload if head["warc-type"] == "response" else None))
                        size += len(payload)
                        if size > 4 * BLOCK:
                            yield _batch(rows, names, kinds)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, names, kinds)

    return _spread(normalised).mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, stated_digest string, payload binary")


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)



def archived_pages_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Archive all pages, normalise the archives and read them back: a row for each page with its record's type."""
    folder = store or new_store_dir(spark, "archives")
    whole = write_archives(page_roles(read_table(spark, base, "pages")), folder)
    found = read_records(normalise_archives(whole, folder))
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("stated_digest"))
    size = F.when(F.col("record_type") == "response", F.octet_length("payload")).otherwise(F.col("payload_bytes"))
    return found.select("page_id", size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")
