"""Fill-in-the-middle texts by piece table: a model learns to write the middle of a document from what is around it.

A document is never copied while it is rearranged.  It is a list of pieces, each a range of an immutable buffer: the text or a
sentinel.  Cutting splits pieces, an arrangement orders them, and hashes and outputs read the pieces one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import text_chunks, utf8
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are rearranged, and of those the percentage that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: What each form holds: sentinels, and parts of the text by their number.
FORMS = {"psm": (PREFIX, 0, SUFFIX, 2, MIDDLE, 1), "spm": (SUFFIX, 2, PREFIX, 0, MIDDLE, 1)}


@dataclass(frozen=True)
class Piece:
    """Bytes ``start`` to ``end`` of a buffer that never changes."""

    buffer: bytes
    start: int
    end: int

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start:self.end]


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def cut(piece: Piece, places: Iterable[int]) -> list[Piece]:
    """The piece split at ascending byte ``places`` of its buffer."""
    edges = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [parts[x] if isinstance(x, int) else whole(x) for x in FORMS[form]]


def taken_apart(output: bytes, form: str) -> list[Piece]:
    """Prefix, middle and suffix of a rearranged text, in that order: the inverse of :func:`arranged`.

    The text holds no sentinel, so the first occurrence of each one ends the part before it.
    """
    first, a, second, b, third, c = FORMS[form]
    one = output.index(second, len(first))
    two = output.index(third, one + len(second))
    found = {a: Piece(output, len(first), one), b: Piece(output, one + len(second), two), c: Piece(output, two + len(third), len(output))}
    return [found[k] for k in range(3)]


def streamed_sha256(pieces: Iterable[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.view())
    return digest.hexdigest()


def code_point_places(text: bytes, counts: list[int]) -> list[int]:
    """Byte offsets after so many code points."""
    if text.isascii():
        return counts
    leads = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [int(leads[n]) if n < len(leads) else len(text) for n in counts]


def code_points(text: bytes) -> int:
    return len(text) if text.isascii() else int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draws(doc: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def plan(text: bytes, doc: int | None, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, list[int]]:
    """Code points of a text, its form, and the code points before its middle and before its suffix."""
    n, (one, two, share, order) = code_points(text), draws(doc, seed)
    if not text or share % 100 >= rearranged or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", []
    return n, "spm" if order % 100 < suffix_first else "psm", sorted((one % (n + 1), two % (n + 1)))


def _rows(table: DataFrame, columns: list[str], convert, schema: str) -> DataFrame:
    """``convert`` applied to each row's bytes of ``text`` and its other ``columns``, a few megabytes at a time."""
    ship_package(table.sparkSession)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            others = [part.column(c).to_pylist() for c in columns]
            rows = [convert(text, *own) for text, *own in zip(utf8(part), *others, strict=True)]
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in zip(names, zip(*rows, strict=True), strict=True)}).cast(target)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    target = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in schema.split(", ")])
    return table.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each document rearranged so that its middle comes last.

    Two cuts, drawn from a hash of ``seed`` and ``doc_id``, split a text into prefix, middle and suffix, any of which may be empty.
    ``form`` says what became of it: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), or ``plain`` for texts left as they
    are: ``100 - rearranged`` percent, empty ones, and those that hold a sentinel.  Returns ``doc_id``, ``n`` (code points), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain), ``text`` and ``sha256`` of that text.

    Null text counts as empty.  Documents without an id share their draws, as do rows that repeat an id.  Other columns are not read.
    """
    def convert(text, doc):
        n, form, places = plan(text, doc, seed, rearranged, suffix_first)
        pieces, sizes = [whole(text)], (None, None)
        if form != "plain":
            pieces, sizes = arranged(cut(pieces[0], code_point_places(text, places)), form), (places[0], places[1] - places[0])
        return doc, n, form, *sizes, b"".join(p.view() for p in pieces), streamed_sha256(pieces)

    return _rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), ["doc_id"], convert,
                 "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string, sha256 string")


def restore(rearranged: DataFrame, keep: list[str]) -> DataFrame:
    """The texts before :func:`fill_in_middle`, from ``text`` and ``form`` alone: columns ``keep``, ``restored`` and ``restored_sha256``."""
    def convert(text, form, *others):
        pieces = [whole(text)] if form == "plain" else taken_apart(text, form)
        return *others, b"".join(p.view() for p in pieces), streamed_sha256(pieces)

    kinds = dict(rearranged.dtypes)
    schema = ", ".join([*(f"{c} {'long' if kinds[c] == 'bigint' else kinds[c]}" for c in keep), "restored string", "restored_sha256 string"])
    return _rows(rearranged, ["form", *keep], convert, schema)


def middle_last_job(spark: SparkSession, base: str) -> DataFrame:
    """Rearrange all documents and restore them: form and sizes of the parts, with digests of both texts."""
    output = fill_in_middle(read_table(spark, base, "documents")).withColumnRenamed("sha256", "output_sha256")
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restore(output, kept).select(*kept, "restored_sha256")
