"""Sets of hashed word shingles and their MinHash signatures, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered; emptied by its owner when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(words: list[bytes], hashes: WordHashes, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, a text without words has none."""
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(ids))
    n = len(ids) - width + 1
    key = ids[:n]
    for k in range(1, width):
        key = mixed(key * _STEP + ids[k:k + n])
    return np.unique(mixed(key))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``len(factors)`` hash functions, as 32-bit numbers."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    high = shingles.astype(np.uint32)
    best = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 4096):
        values = low[at:at + 4096, None] * factors + high[at:at + 4096, None]
        values ^= values >> np.uint32(15)
        best = np.minimum(best, (values * np.uint32(0x2C1B3C6D)).min(0))
    return best
