"""Interpolated modified Kneser-Ney scores of whole texts, from runs of three words counted in Spark.

Runs of three count as often as they occur; pairs and single words, to which the model falls back, count by the
number of distinct words before them.

Words are numbered first, frequent ones with small numbers, so that runs travel as a few bytes each.  The counts are stored as
sorted arrays of hashes, in files by range of contexts in the shared folder.  Tasks map those files into memory, so that a
model may be larger than the memory of a machine.  Hashes of runs have 32 bits: in a file of two million runs, one unseen run in
two thousand passes for one that was seen once.  Counts of single words are exact.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import Numbering, text_chunks, utf8
from tidemark.llm.shingle_sets import mixed
from tidemark.session import checkpoint, new_store_dir, ship_package
from tidemark.sources.tables import read_table

#: Stands for the end of a text, which counts as a token.
END = np.uint64(2)
#: Number of the beginning of a text; words that the model does not know have number 0.
START_NUMBER = 1
BUCKET_BYTES = 16 << 20
KNOWN_WORDS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two 32-bit numbers as one of 64 bits, ordered by the first."""
    return (first.astype(np.uint64) << _HALF) | second.astype(np.uint64)


def codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """32-bit hashes of contexts with a word behind them."""
    return mixed(mixed(context) * _STEP + word.astype(np.uint64)).astype(np.uint32)


class Lexicon:
    """The words that a process has met, each with a place, and columns of numbers by place.

    ``describe`` turns the sorted hashes of new words into those columns, so that each word is hashed and looked up once.
    """

    def __init__(self, describe: Callable[[np.ndarray], tuple[np.ndarray, ...]]):
        self.describe, self.places, self.columns = describe, Numbering(), None

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each token, and where each text's end is; A-Z count as lower case."""
        if len(self.places) > KNOWN_WORDS:
            self.places.clear()
        known = len(self.places)
        split = [t.lower().split() for t in texts]
        ends = np.cumsum([len(words) + 1 for words in split]) - 1
        place = np.full(ends[-1] + 1, self.places[b""])
        inner = np.ones(len(place), bool)
        inner[ends] = False
        place[inner] = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, len(place) - len(split))
        new = np.fromiter((xxhash.xxh64_intdigest(w) if w else END for w in islice(self.places, known, None)), np.uint64)
        order = np.argsort(new)
        back = np.empty(len(new), np.int64)
        back[order] = np.arange(len(new))
        found = [c[back] for c in self.describe(new[order])]
        self.columns = [np.r_[old, c] for old, c in zip(self.columns, found, strict=True)] if known else found
        return place, ends


def followed(word: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number before each token and the one before that; texts begin with :data:`START_NUMBER`."""
    starts = np.r_[0, ends[:-1] + 1]
    before = np.r_[word[:1], word[:-1]]
    before[starts] = START_NUMBER
    earlier = np.r_[before[:1], before[:-1]]
    earlier[starts] = START_NUMBER
    return before, earlier


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    lead = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[lead], np.add.reduceat(values[order].astype(np.int64), lead) if len(keys) else np.zeros(0, np.int64)


def merged(context: np.ndarray, word: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a context and a word, in their order, and the sums of their counts."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    lead = np.flatnonzero(np.r_[True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])][:len(word)])
    return context[lead], word[lead], np.add.reduceat(times[order].astype(np.int64), lead) if len(lead) else np.zeros(0, np.int64)


def small(counts: np.ndarray) -> np.ndarray:
    """The same counts in the narrowest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=1))))


def tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(seen: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2, and 3 or more."""
    one, two, three, four = seen
    if not (one and two and three):
        return np.array([0, 0.5, 0.5, 0.5])
    y = one / (one + 2 * two)
    return np.array([0, *np.clip([1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0.05, [0.95, 1.9, 2.9])])


def shrunk(*columns: np.ndarray) -> bytes:
    """32-bit columns of one length, compressed with bytes of equal weight side by side."""
    table = np.array(columns, "<u4")
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(*table.shape, 4).transpose(0, 2, 1)).tobytes(), 3)


def restored(parts: list[bytes], columns: int) -> np.ndarray:
    """The columns of several :func:`shrunk` tables, one after another."""
    tables = [np.zeros((columns, 0), np.uint32)]
    for part in parts:
        planes = np.frombuffer(zstandard.decompress(part), np.uint8).reshape(columns, 4, -1)
        tables.append(np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4").reshape(columns, -1))
    return np.concatenate(tables, axis=1)


def _by_bucket(bucket: np.ndarray, encode: Callable[[np.ndarray], bytes]) -> tuple[list[int], list[bytes]]:
    """What ``encode`` makes of the places of each bucket's entries, which keep their order."""
    order = np.argsort(small(bucket), kind="stable")
    ends = np.flatnonzero(np.r_[bucket[order][1:] != bucket[order][:-1], True][:len(bucket)]) + 1
    parts = np.split(order, ends[:-1]) if len(ends) else []
    return [int(bucket[part[0]]) for part in parts], [encode(part) for part in parts]


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> str:
    """A file of arrays one after another, behind their lengths and types; named after the task's attempt."""
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{name}-{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        head = "".join(f"{len(a):>15}{a.dtype.str}" for a in arrays).encode()
        out.write(f"{len(head):>8}".encode() + head)
        for a in arrays:
            out.write(np.ascontiguousarray(a).tobytes())
    return f"{folder}/{name}"


@lru_cache(maxsize=None)
def _mapped(path: str) -> list[np.ndarray]:
    """The arrays of a file, mapped where it lies or from a copy that is unlinked at once, so nothing stays behind."""
    store, at = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(at, np.uint8, "r")
    else:
        handle, copy = tempfile.mkstemp()
        with os.fdopen(handle, "wb") as out, store.open_input_stream(at, compression=None) as read:
            while block := read.read(1 << 20):
                out.write(block)
        data = np.memmap(copy, np.uint8, "r")
        os.unlink(copy)
    size, arrays = int(bytes(data[:8])), []
    head, start = bytes(data[8:8 + size]).decode(), 8 + size
    for k in range(0, size, 18):
        n, kind = int(head[k:k + 15]), np.dtype(head[k + 15:k + 18])
        arrays.append(np.ndarray((n,), kind, data, start))
        start += n * kind.itemsize
    return arrays


def keyed(sorted_codes: np.ndarray) -> list[np.ndarray]:
    """Sorted 32-bit codes in half the space: where each upper half begins, and the lower halves."""
    starts = np.searchsorted(sorted_codes, np.arange(1 << 16, dtype=np.uint64) << np.uint64(16))
    return [np.r_[starts, len(sorted_codes)].astype(np.uint32), sorted_codes.astype(np.uint16)]


def find(starts: np.ndarray, lower: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` among :func:`keyed` codes, and whether each is there."""
    upper, value = wanted >> np.uint32(16), wanted.astype(np.uint16)
    low, end = starts[upper].astype(np.int64), starts[upper + np.uint32(1)].astype(np.int64)
    if not len(lower) or not len(wanted):
        return low, np.zeros(len(wanted), bool)
    high = end.copy()
    for _ in range(int((end - low).max()).bit_length()):
        middle = (low + high) >> 1
        less = (low < high) & (lower[np.minimum(middle, len(lower) - 1)] < value)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
    return low, (low < end) & (lower[np.minimum(low, len(lower) - 1)] == value)


def located(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`find`, for codes that are few enough to be kept whole."""
    at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return at, known[at] == wanted if len(known) else np.zeros(len(wanted), bool)


def _followers(context: np.ndarray, word: np.ndarray, times: np.ndarray) -> list[np.ndarray]:
    """Codes of followers seen once, and of the others with their counts."""
    code, once = codes(context, word), times == 1
    order = np.argsort(code[~once], kind="stable")
    return [*keyed(np.sort(code[once])), code[~once][order], small(times[~once][order])]


def _seen(arrays: list[np.ndarray], code: np.ndarray) -> np.ndarray:
    """How often the followers with these codes were seen."""
    seen = find(*arrays[:2], code)[1].astype(np.int64)
    at, there = located(arrays[2], code)
    seen[there] = arrays[3][at[there]]
    return seen


def _spread(context: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted contexts; for each its total, and how many followers it has with a count of 1, 2, and more."""
    lead = np.flatnonzero(np.r_[True, context[1:] != context[:-1]][:len(context)])
    columns = np.array([times, times == 1, times == 2, times > 2], np.int64)
    return context[lead], np.add.reduceat(columns, lead, axis=1) if len(lead) else np.zeros((4, 0), np.int64)


@dataclass
class Words:
    """Files of word hashes, numbers and counts, by range of hashes; a number tells its range and its rank there."""

    bits: int
    files: dict[int, str]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of distinct sorted hashes."""
        number, count = np.zeros(len(hashes), np.uint32), np.zeros(len(hashes), np.int64)
        cuts = np.searchsorted(hashes >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1))
        for k, path in self.files.items():
            own = slice(cuts[k], cuts[k + 1])
            if cuts[k] < cuts[k + 1]:
                known, numbers, counts = _mapped(path)
                at, there = located(known, hashes[own])
                number[own], count[own] = np.where(there, numbers[at], 0), np.where(there, counts[at], 0)
        return number, count

    def bucket(self, context: np.ndarray) -> np.ndarray:
        """The file that holds a pair of words and what follows it."""
        return (mixed(context) >> np.uint64(64 - self.bits)).astype(np.int64)


@dataclass
class Model:
    """Files by bucket, and the totals that smoothing needs."""

    vocabulary: Words
    triple_files: dict[int, str]
    pair_files: dict[int, str]
    word_files: dict[int, str]
    tokens: int
    words: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_mass: float

    def _parts(self, bucket: np.ndarray, known: np.ndarray, files: dict[int, str]):
        bucket = small(np.where(known, bucket, 1 << self.vocabulary.bits))
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange((1 << self.vocabulary.bits) + 1))
        for k, path in files.items():
            if cuts[k] < cuts[k + 1]:
                yield order[cuts[k]:cuts[k + 1]], _mapped(path)

    def _ranks(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (numbers & np.uint32((1 << self.vocabulary.bits) - 1)).astype(np.int64), (numbers >> np.uint32(self.vocabulary.bits)).astype(np.int64)

    def log_chances(self, word: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """The model's log10 probability of each word after ``earlier`` and ``before``; all are numbers of words."""
        bucket, rank = self._ranks(word)
        kinds = np.zeros(len(word), np.int64)
        for rows, (before_it,) in self._parts(bucket, word > START_NUMBER, self.word_files):
            kinds[rows] = before_it[rank[rows]]
        lower = np.maximum(kinds - self.word_discounts[np.minimum(kinds, 3)], 0) + self.word_mass / (self.words + 1)
        chance = lower / self.pairs if self.pairs else np.full(len(word), 1.0)

        bucket, rank = self._ranks(before)
        bucket[before == START_NUMBER] = 0
        for rows, (totals, *arrays) in self._parts(bucket, before > 0, self.pair_files):
            totals = totals.reshape(4, -1)[:, rank[rows]]
            self._interpolate(chance, rows[totals[0] > 0], totals[:, totals[0] > 0], arrays, before.astype(np.uint64), word, self.pair_discounts)
        context = joined(earlier, before)
        for rows, arrays in self._parts(self.vocabulary.bucket(context), (earlier > 0) & (before > 0), self.triple_files):
            single, several, totals, followers = arrays[:2], arrays[2], arrays[3].reshape(4, -1), arrays[4:]
            code = codes(context[rows], np.zeros(1, np.uint32))
            spread = np.zeros((4, len(rows)), np.int64)
            spread[:2, find(*single, code)[1]] = 1
            place, there = located(several, code)
            spread[:, there] = totals[:, place[there]]
            known = spread[0] > 0
            self._interpolate(chance, rows[known], spread[:, known], followers, context, word, self.triple_discounts)
        return np.log10(chance)

    @staticmethod
    def _interpolate(chance, rows, spread, followers, context, word, taken) -> None:
        """Put the chances of ``rows`` in known contexts together from their own counts and the chances so far."""
        seen = _seen(followers, codes(context[rows], word[rows]))
        chance[rows] = (np.maximum(seen - taken[np.minimum(seen, 3)], 0) + taken[1:] @ spread[1:] * chance[rows]) / np.maximum(spread[0], seen)


def number_words(texts: DataFrame, folder: str, bits: int) -> tuple[Words, int, int]:
    """Count all words of ``texts.text`` and number them; also returns the number of distinct words and of all tokens."""
    def count(batches):
        lexicon = Lexicon(lambda hashes: (hashes,))
        for part in text_chunks(batches, limit=12 << 20):
            times = np.bincount(lexicon.read(utf8(part))[0])
            word, times = lexicon.columns[0][:len(times)][times > 0], times[times > 0]
            bucket, rows = _by_bucket(word >> np.uint64(64 - bits), lambda at: (word[at].tobytes(), shrunk(times[at])))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket, pa.int32()), "word": pa.array([r[0] for r in rows], pa.binary()),
                                              "times": pa.array([r[1] for r in rows], pa.binary())})

    def number(key, table):
        word, times = summed(np.frombuffer(b"".join(table.column("word").to_pylist()), np.uint64), restored(table.column("times").to_pylist(), 1)[0])
        rank = np.empty(len(word), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(1, len(word) + 1)
        numbers = (rank << bits) | key[0].as_py()
        if numbers.max() >> 32:
            raise OverflowError("more distinct words than 32-bit numbers")
        path = _write(folder, f"vocabulary-{key[0].as_py():05d}", [word, numbers.astype(np.uint32), small(times)])
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "path": [path], "words": [len(word)], "tokens": [int(times.sum())]})

    found = checkpoint(texts.mapInArrow(count, "bucket int, word binary, times binary").groupBy("bucket")
                       .applyInArrow(number, "bucket int, path string, words long, tokens long")).collect()
    return Words(bits, {r["bucket"]: r["path"] for r in found}), sum(r["words"] for r in found), sum(r["tokens"] for r in found)


def train(docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES) -> Model:
    """Count all runs of three tokens of ``docs.text`` and write the model's files to ``folder``."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, (total // bucket_bytes).bit_length())
    vocabulary, words, all_tokens = number_words(texts, folder, bits)
    mask = np.uint64((1 << bits) - 1)
    schema = "bucket int, runs binary, kind string, path string, tally array<long>"

    def sent(bucket: list[int], runs: list[bytes], files: list[tuple[int, str, str, list[int]]]) -> pa.Table:
        """Runs for the next step, and files that are done, whose rows pass through it."""
        n = len(bucket)
        own, kind, path, counts = zip(*files, strict=True) if files else ((), (), (), ())
        return pa.table({"bucket": pa.array([*bucket, *own], pa.int32()), "runs": pa.array([*runs, *[None] * len(own)], pa.binary()),
                         "kind": pa.array([None] * n + [*kind], pa.string()), "path": pa.array([None] * n + [*path], pa.string()),
                         "tally": pa.array([None] * n + [*counts], pa.list_(pa.int64()))})

    def received(table: pa.Table, columns: int) -> tuple[np.ndarray, list[tuple]]:
        rows = [tuple(r.values()) for r in table.to_pylist()]
        return restored([r[1] for r in rows if r[1] is not None], columns), [(r[0], *r[2:]) for r in rows if r[1] is None]

    def count(batches):
        lexicon = Lexicon(vocabulary.look_up)
        for part in text_chunks(batches, limit=12 << 20):
            place, ends = lexicon.read(utf8(part))
            word = lexicon.columns[0][place]
            before, earlier = followed(word, ends)
            context, word, times = merged(joined(earlier, before), word, np.ones(len(word), np.uint32))
            first = context >> _HALF
            yield sent(*_by_bucket(vocabulary.bucket(context), lambda at: shrunk(
                np.diff(first[at], prepend=np.uint64(0)), context[at], word[at], times[at])), []).to_batches()[0]

    def triples(key, table):
        parts = [restored([part], 4) for part in table.column("runs").to_pylist()]
        first = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts])
        _, middle, last, times = np.concatenate(parts, axis=1)
        context, word, times = merged(joined(first, middle), last, times)
        own, spread = _spread(context, times)
        code, single = codes(own, np.zeros(1, np.uint32)), spread[0] == 1
        order = np.argsort(code[~single], kind="stable")
        path = _write(folder, f"triples-{key[0].as_py():05d}", [
            *keyed(np.sort(code[single])), code[~single][order], small(spread[:, ~single][:, order].ravel()), *_followers(context, word, times)])
        # Nothing but the beginning stands before the beginning, so first words count as often as they occur.
        kinds = np.where(context == joined(np.array([START_NUMBER]), np.array([START_NUMBER])), times, 1)
        before, word, kinds = merged(context & np.uint64(2**32 - 1), word, kinds)
        bucket = np.where(before == START_NUMBER, 0, before & mask)
        return sent(*_by_bucket(bucket, lambda at: shrunk(before[at], word[at], kinds[at])), [(key[0].as_py(), "triples", path, [*tally(times), len(times)])])

    def pairs(key, table):
        (before, word, kinds), done = received(table, 3)
        if not len(word):
            return sent([], [], done)
        before, word, kinds = merged(before.astype(np.uint64), word, kinds)
        own, spread = _spread(before, kinds)
        dense = np.zeros((4, int(own.max() >> np.uint64(bits)) + 1), np.int64)
        dense[:, (own >> np.uint64(bits)).astype(np.int64)] = spread
        path = _write(folder, f"pairs-{key[0].as_py():05d}", [small(dense.ravel()), *_followers(before, word, kinds)])
        word, befores = summed(word, np.ones(len(word), np.int64))
        return sent(*_by_bucket(word & np.uint32(mask), lambda at: shrunk(word[at], befores[at])),
                    [*done, (key[0].as_py(), "pairs", path, [*tally(kinds), len(kinds)])])

    def singles(key, table):
        (word, befores), done = received(table, 2)
        if not len(word):
            return sent([], [], done)
        word, befores = summed(word, befores)
        dense = np.zeros(int(word.max() >> np.uint32(bits)) + 1, np.int64)
        dense[word >> np.uint32(bits)] = befores
        path = _write(folder, f"words-{key[0].as_py():05d}", [small(dense)])
        return sent([], [], [*done, (key[0].as_py(), "words", path, [*tally(befores), int((befores > 2).sum())])])

    runs = texts.mapInArrow(count, schema)
    for step in (triples, pairs, singles):
        runs = runs.groupBy("bucket").applyInArrow(step, schema)
    found = checkpoint(runs).collect()
    files = {kind: {r["bucket"]: r["path"] for r in found if r["kind"] == kind} for kind in ("triples", "pairs", "words")}
    by_triple, by_pair, by_word = (np.array([r["tally"] for r in found if r["kind"] == kind], np.int64).reshape(-1, 5).sum(0) for kind in files)
    taken = discounts(by_word[:4].tolist())
    return Model(vocabulary, files["triples"], files["pairs"], files["words"], all_tokens, words, int(by_pair[4]),
                 discounts(by_triple[:4].tolist()), discounts(by_pair[:4].tolist()), taken, float(taken[1:] @ by_word[[0, 1, 4]]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Scores of each whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (single words, add-one) and ``score``.

    Both scores are sums of log10 probabilities; perplexity is ``10 ** (-score / n_tokens)``.  Null text counts as empty
    and has its end as the only token.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        lexicon = Lexicon(model.vocabulary.look_up)
        for part in text_chunks(batches):
            place, ends = lexicon.read(utf8(part))
            word, count = (c[place] for c in lexicon.columns)
            chance, text = model.log_chances(word, *followed(word, ends)), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text, count > 0, n).astype(np.int64)),
                 pa.array(np.bincount(text, base, n)), pa.array(np.bincount(text, chance, n))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out() -> F.Column:
    """Every seventh document, by a hash of its id, teaches the model nothing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_scores_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Probability of every document under a model of all documents but the held-out ones."""
    docs = read_table(spark, base, "documents")
    model = train(docs.filter(~held_out()), store or new_store_dir(spark, "language_model"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
