"""Token ids of whole texts, with the ids of words remembered for as long as a worker process lives."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words and parts of words whose ids a process remembers, and the longest of them in bytes.
KNOWN_WORDS, KNOWN_BYTES = 600_000, 64
END_ID = 1
#: ASCII punctuation but for the apostrophe, which may belong to the letters after it.
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class _Parts(dict):
    """Ids of a part of a word as little-endian 32-bit numbers."""

    def __init__(self, tokenizer):
        super().__init__()
        self.encode = tokenizer.encode_batch_fast

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.encode([part], add_special_tokens=False)[0].ids, "<u4").tobytes()
        if len(part) <= KNOWN_BYTES:
            self[part] = ids
        return ids


class _Words(dict):
    """Ids of a word, put together from those of its letters and of the punctuation around them.

    The tokenizer always cuts between a Latin letter or digit and punctuation, so the ids are those of the whole word.
    """

    def __init__(self, parts: _Parts):
        super().__init__()
        self.parts = parts

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.strip(PUNCTUATION)
        if core and len(core) < len(text) and b"<|" not in word and _latin(core[0]) and _latin(core[-1]):
            at = text.index(core)
            ends = (text[:at], core, text[at + len(core):])
            ids = b"".join(self.parts[part] for part in ends if part)
        else:
            ids = self.parts[text]
        if len(word) <= KNOWN_BYTES:
            self[word] = ids
        return ids


def _latin(char: str) -> bool:
    return char < "Ā" and char.isalnum()


class Encoder:
    """Ids of whole texts as little-endian 32-bit numbers, each text followed by :data:`END_ID`.

    The tokenizer must ignore the case of letters, drop white space and never join text across it, and cut between letters and
    punctuation; then the ids of a text are those of its words.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.words, self.highest = _Words(_Parts(tokenizer)), max(tokenizer.get_vocab().values())

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        for known in (self.words, self.words.parts):
            if len(known) > KNOWN_WORDS:
                known.clear()
        find, end = self.words.__getitem__, np.array([END_ID], "<u4").tobytes()
        # Special tokens such as <|endoftext|> are the only text in which case matters.
        return [b"".join(map(find, (t if b"<|" in t else t.lower()).split())) + end for t in texts]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer ``definition``; tasks that a worker runs later find its words known."""
    return Encoder(definition)
