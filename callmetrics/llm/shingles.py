"""Sets of word shingles as hashes, computed for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once.
CHUNK_BYTES = 2_000_000
WORD_FACTOR, SHINGLE_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word factor and of its inverse modulo 2**64."""
    tables = []
    for factor in (WORD_FACTOR, pow(WORD_FACTOR, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles.

    Words are what white space parts, with A-Z in lower case. A text with fewer
    words is one shingle; null, empty and blank texts have none."""
    chunk, size = [], 0
    for i, text in enumerate(texts):
        chunk.append((text.as_py() or "").encode())
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield from _hashed(chunk, size, words)
            chunk, size = [], 0


def _hashed(texts: list[bytes], size: int, words: int) -> Iterator[np.ndarray]:
    letters = LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    space = SPACES[letters]
    edges = np.diff(space.view(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    powers, inverses = _powers(1 << max(21, (size - 1).bit_length()))
    sums = np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers[: len(letters)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    word = mixed((sums[ends - 1] - before) * inverses[starts])

    text_ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    text_starts = np.r_[0, text_ends[:-1]]
    left = np.repeat(text_ends, text_ends - text_starts) - np.arange(len(word))  # words to the end of the text
    hashes = np.zeros(len(word), dtype=np.uint64)
    padded = np.r_[word, np.zeros(words, dtype=np.uint64)]
    for k in range(words):
        hashes = hashes * np.uint64(SHINGLE_FACTOR) + np.where(left > k, padded[k : k + len(word)], np.uint64(0))
    hashes = mixed(hashes)
    for start, end in zip(text_starts, text_ends, strict=True):
        own = np.sort(hashes[start : max(start + 1, end - words + 1) if end > start else start])
        yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own
