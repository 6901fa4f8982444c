"""Exact removal of passages that an earlier document has, by a depth-limited radix sort of suffixes.

Two equal strings of the threshold's length share an anchor: the position of the smallest hash of 20 bytes in them.
Only suffixes whose anchor occurs in several documents can be repeated, and only these are sorted, by most significant
digits of eight bytes, as far as the threshold.  Documents and anchors are dealt over buckets of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import Numbering, utf8
from tidemark.llm.shingle_sets import mixed
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

LENGTH = 50
ANCHOR = 20
BUCKET_BYTES = 8 << 20
#: Suffixes whose anchors are found together; their places fit the low bits of a hash.
CHUNK, LOW = 1 << 20, np.uint64((1 << 24) - 1)
LAST_ID = 2**63 - 1


class Documents:
    """The texts of one bucket as a single run of bytes, ordered by id and text."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [t for b in table.to_batches() for t in utf8(b)]
        self.rows, self.ids = table.column("doc_id"), table.column("doc_id").fill_null(LAST_ID).to_numpy()
        self.data = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]].astype(np.int64)

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last start of the suffixes that have one anchor in common, and a hash of the anchor."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for at in range(0, len(self.data) - LENGTH + 1, CHUNK):
            n = min(CHUNK, len(self.data) - LENGTH + 1 - at)
            words = np.ndarray((n + LENGTH - 8,), "<u8", self.data[at:at + n + LENGTH - 1], strides=(1,))
            size = n + LENGTH - ANCHOR
            with np.errstate(over="ignore"):
                hashes = (words[:size] * np.uint64(0x9E3779B97F4A7C15) + words[8:8 + size] * np.uint64(0xC2B2AE3D27D4EB4F)
                          + words[ANCHOR - 8:ANCHOR - 8 + size] * np.uint64(0x165667B19E3779F9))
                hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            least, width, span = (hashes & ~LOW) | np.arange(size, dtype=np.uint64), 1, LENGTH - ANCHOR + 1
            while 2 * width <= span:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            if width < span:
                least = np.minimum(least[:width - span], least[span - width:])
            anchor, whole = (least & LOW).astype(np.int64), np.ones(n, bool)
            for k in range(int(np.searchsorted(self.ends, at, "right")), int(np.searchsorted(self.starts, at + n))):
                whole[max(0, int(max(self.starts[k], self.ends[k] - LENGTH + 1)) - at):max(0, int(self.ends[k]) - at)] = False
            first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
            last, inside = np.r_[first[1:], n] - 1, whole[first]
            found.append((first[inside] + at, last[inside] + at, mixed(hashes[anchor[first[inside]]])))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def repeated(self, codes: np.ndarray, buckets: int):
        """Segments whose anchor is among the sorted ``codes``, each with the number of its text among distinct ones."""
        first, last, key = self.segments()
        code = anchor_codes(key, buckets)
        keep = np.zeros(len(code), bool)
        if len(codes):
            keep = codes[np.minimum(np.searchsorted(codes, code), len(codes) - 1)] == code
        first, last, code = first[keep], last[keep], code[keep]
        numbers, data = Numbering(), self.data
        text = np.fromiter((numbers[data[a:b]] for a, b in zip(first.tolist(), (last + LENGTH).tolist(), strict=True)), np.int64, len(first))
        return first, last, code, text


def anchor_codes(key: np.ndarray, buckets: int) -> np.ndarray:
    """An anchor's bucket in the high half, 32 bits of its hash in the low half."""
    return (key % np.uint64(buckets) << np.uint64(32)) | (key >> np.uint64(32))


def _split(code: np.ndarray) -> list[tuple[int, slice]]:
    """The buckets of sorted codes, and where each lies."""
    bucket = (code >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(code) else np.zeros(1, int)
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _codes(table: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(k, np.uint32) | (np.uint64(t) << np.uint64(32))
             for t, k in zip(table.column("anchors").to_pylist(), table.column("codes").to_pylist(), strict=True) if k is not None]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))


def equal_windows(data: bytes, at: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``at`` whose strings of ``length`` bytes are found more than once, and the number of each one's group.

    Most significant digits first: a digit is compared within groups that agree so far, only groups that it divides are
    sorted, and strings that are alone in their group leave.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        if not len(order):
            break
        digit = words[at[order] + depth]
        lead = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        divided = np.zeros(len(lead), bool)
        divided[group[digit != digit[lead][group]]] = True
        part = np.flatnonzero(divided[group])
        turn = part[np.lexsort((digit[part], group[part]))]
        order[part], digit[part] = order[turn], digit[turn]
        group = np.cumsum(np.r_[0, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])])
        keep = np.bincount(group)[group] > 1
        order, group = order[keep], group[keep]
        group = np.cumsum(np.r_[0, group[1:] != group[:-1]]) if len(group) else group
    return order, group


def remove_repeats(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_spans`` (removed runs) and ``kept`` (the remaining bytes) for each row.

    A byte goes if a string of :data:`LENGTH` bytes over it also starts in a document with a smaller id, judged on the
    input.  Null text is empty; a null id counts as the largest; rows with one id don't take from each other.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = max(8, -(-total // bucket_bytes))
    dealt = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket"))

    def anchors(key, table):
        own = Documents(table)
        first, _, hashed = own.segments()
        code, doc = anchor_codes(hashed, buckets), own.ids[np.searchsorted(own.ends, first, "right")]
        order = np.argsort(code, kind="stable")
        code, doc = code[order], doc[order]
        lead = np.flatnonzero(np.r_[True, code[1:] != code[:-1]]) if len(code) else np.zeros(0, int)
        several = doc[lead] != doc[np.r_[lead[1:], len(code)][:len(lead)] - 1]
        code = code[lead]
        return pa.Table.from_pylist([{"bucket": key[0].as_py(), "anchors": k, "codes": code[s].astype(np.uint32).tobytes(),
                                      "several": several[s].tobytes()} for k, s in _split(code)],
                                    pa.schema([("bucket", pa.int32()), ("anchors", pa.int32()), ("codes", pa.binary()), ("several", pa.binary())]))

    def shared(key, table):
        codes = [np.frombuffer(c, np.uint32) for c in table.column("codes").to_pylist()]
        several = np.frombuffer(b"".join(table.column("several").to_pylist()), bool)
        _, number = np.unique(np.concatenate(codes), return_inverse=True)
        twice = np.bincount(number, 1 + several) > 1
        keep = np.split(twice[number], np.cumsum([len(c) for c in codes])[:-1])
        return pa.table({"bucket": table.column("bucket"), "anchors": table.column("anchors"),
                         "codes": pa.array([c[k].tobytes() for c, k in zip(codes, keep, strict=True)], pa.binary())})

    def suffixes(key, table, codes):
        own = Documents(table)
        first, last, code, text = own.repeated(_codes(codes), buckets)
        _, lead = np.unique(text, return_index=True)
        lead = lead[np.argsort(code[lead], kind="stable")]
        doc, rows = own.ids[np.searchsorted(own.ends, first, "right")], []
        for k, s in _split(code[lead]):
            at = lead[s]
            rows.append({"bucket": key[0].as_py(), "anchors": k, "texts": text[at].astype(np.uint32).tobytes(),
                         "starts": (last[at] - first[at] + 1).astype(np.uint8).tobytes(), "docs": doc[at].tobytes(),
                         "bytes": b"".join([own.data[a:b] for a, b in zip(first[at].tolist(), (last[at] + LENGTH).tolist(), strict=True)])})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("anchors", pa.int32()), *(
            (n, pa.binary()) for n in ("texts", "starts", "docs", "bytes"))]))

    def earliest(key, table):
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        text, starts, doc = read("texts", np.uint32), np.concatenate(read("starts", np.uint8)).astype(np.int64), np.concatenate(read("docs", np.int64))
        data, ends = b"".join(table.column("bytes").to_pylist()), np.cumsum(starts)
        owner = np.repeat(np.arange(len(starts)), starts)
        within = np.arange(len(owner)) - np.repeat(ends - starts, starts)
        begin = np.r_[0, np.cumsum(starts + LENGTH - 1)[:-1]]
        order, group = equal_windows(data, begin[owner] + within)
        least = doc[owner]
        if len(order):
            lead = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            least[order] = np.minimum.reduceat(doc[owner[order]], lead)[group]
        first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])])
        last = np.r_[first[1:], len(owner)] - 1
        keep = least[first] < doc[owner[first]]
        first, last = first[keep], last[keep]
        cuts = np.searchsorted(owner[first], np.cumsum([len(t) for t in text]))
        text, rows = np.concatenate(text), []
        for bucket, a, b in zip(table.column("bucket").to_pylist(), np.r_[0, cuts[:-1]], cuts, strict=True):
            rows.append({"bucket": bucket, "texts": text[owner[first[a:b]]].tobytes(), "first": within[first[a:b]].astype(np.uint8).tobytes(),
                         "last": within[last[a:b]].astype(np.uint8).tobytes(), "docs": least[first[a:b]].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("texts", "first", "last", "docs"))]))

    def cut(key, table, known):
        own = Documents(table)
        first, last, _, text = own.repeated(_codes(known), buckets)
        doc, size = own.ids[np.searchsorted(own.ends, first, "right")], len(own.data)
        earlier = np.full(int(text.max(initial=-1)) + 1, LAST_ID)
        np.minimum.at(earlier, text, doc)
        own_copy = earlier[text] < doc
        read = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in known.column(name).to_pylist() if x is not None)])
        where, run_first, run_last, run_doc = read("texts", np.uint32), read("first", np.uint8), read("last", np.uint8), read("docs", np.int64)
        order = np.argsort(where, kind="stable")
        where, run_first, run_last, run_doc = where[order], run_first[order], run_last[order], run_doc[order]
        lo, hi = np.searchsorted(where, text), np.searchsorted(where, text, "right")
        segment = np.repeat(np.arange(len(text)), hi - lo)
        run = np.arange(len(segment)) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)
        taken = run_doc[run] < doc[segment]
        segment, run = segment[taken], run[taken]
        begin = np.concatenate([first[own_copy], first[segment] + run_first[run]])
        end = np.concatenate([last[own_copy], first[segment] + run_last[run]]) + LENGTH
        gone = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0
        data, kept, spans = np.frombuffer(own.data, np.uint8), [], []
        for a, b in zip(own.starts.tolist(), own.ends.tolist(), strict=True):
            part = gone[a:b]
            spans.append(int(part[:1].sum() + (part[1:] & ~part[:-1]).sum()))
            kept.append(data[a:b][~part].tobytes() if spans[-1] else own.data[a:b])
        return pa.table({"doc_id": own.rows, "n_bytes": pa.array(own.ends - own.starts), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    common = (dealt.groupBy("bucket").applyInArrow(anchors, "bucket int, anchors int, codes binary, several binary")
              .groupBy("anchors").applyInArrow(shared, "bucket int, anchors int, codes binary"))
    sorted_runs = (dealt.groupBy("bucket").cogroup(common.groupBy("bucket"))
                   .applyInArrow(suffixes, "bucket int, anchors int, texts binary, starts binary, docs binary, bytes binary")
                   .groupBy("anchors").applyInArrow(earliest, "bucket int, texts binary, first binary, last binary, docs binary"))
    known = common.unionByName(sorted_runs, allowMissingColumns=True)
    return dealt.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """What removing repeated passages takes from every document, and a checksum of what it leaves."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
