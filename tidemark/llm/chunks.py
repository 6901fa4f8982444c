"""Arrow batches of documents in pieces of bounded size, and word numbering inside a piece."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that ASCII white space consists of; ``bytes.split`` without arguments cuts at exactly these.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``limit`` bytes of ``column`` each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8; null is empty."""
    return [b or b"" for b in batch.column(column).cast(pa.binary()).to_pylist()]


class Numbering(dict):
    """Numbers new keys in the order in which they come up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def numbered(words: list[bytes], numbers: dict) -> np.ndarray:
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
