"""Counts and shape statistics of single documents, computed in numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np

from tidemark.llm.chunks import WHITE_SPACE

SYMBOLS = b"#*$%&|<>"

#: Byte classes: 0 other ASCII, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 symbol, 6 beyond ASCII.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[ord("a"):ord("z") + 1] = 1
BYTE_CLASS[ord("A"):ord("Z") + 1] = 2
BYTE_CLASS[ord("0"):ord("9") + 1] = 3
BYTE_CLASS[list(WHITE_SPACE)] = 4
BYTE_CLASS[list(SYMBOLS)] = 5
BYTE_CLASS[128:] = 6

STATISTICS = (
    "log_words", "mean_word_bytes", "sd_word_bytes", "distinct_words", "top_word", "word_entropy",
    "repeated_windows", "same_as_previous", "lower", "upper", "digits", "symbols", "other_ascii", "beyond_ascii",
    "words_per_line", "repeated_lines", "one_byte_words", "capitalised", "ends_in_mark",
)


def repeated_window_words(ids: np.ndarray, distinct: int, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words which the text holds twice or more."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    key, span = ids[:n], distinct
    for k in range(1, width):
        if span * distinct >= 2**63:
            seen, key = np.unique(key, return_inverse=True)
            span = len(seen)
        key, span = key * distinct + ids[k:k + n], span * distinct
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(width):
        covered[k:k + n] |= repeated
    return int(covered.sum())


def worded_lines(text: bytes) -> list[bytes]:
    return [x for x in text.split(b"\n") if x.strip()]


def statistics(text: bytes, words: list[bytes], ids: np.ndarray, distinct: int) -> list[float]:
    """The values of :data:`STATISTICS`; all zero for a text without words."""
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    sizes = np.fromiter(map(len, words), np.int64, n)
    counts = np.unique(ids, return_counts=True)[1]
    share = counts / n
    kinds = np.bincount(BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=7) / len(text)
    lines = worded_lines(text)
    first = np.frombuffer(b"".join([w[:1] for w in words]), np.uint8)
    last = np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8)
    return [
        float(np.log1p(n)), float(sizes.mean()), float(sizes.std()), len(counts) / n, float(share.max()),
        float(-(share * np.log(share)).sum()), repeated_window_words(ids, distinct) / n,
        float((ids[1:] == ids[:-1]).mean()) if n > 1 else 0.0, *(float(kinds[k]) for k in (1, 2, 3, 5, 0, 6)),
        n / len(lines), 1 - len(set(lines)) / len(lines), float((sizes == 1).mean()),
        float((BYTE_CLASS[first] == 2).mean()), float(np.isin(BYTE_CLASS[last], (0, 5)).mean()),
    ]
