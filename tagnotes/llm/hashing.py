"""Vectorised hashing of words and word shingles for whole batches of texts.

All values are 64-bit and depend on the bytes of the words alone, so equal words and equal
shingles get equal values in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 21  # texts are hashed together up to about this many bytes at a time

# Bytes that separate words: the ASCII white space characters.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about ``limit`` bytes each, with the index of their first text."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


def word_hashes(run: list[bytes], separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, with ``A-Z`` read as lower case.

    Returns the hashes of all words in order, and for each text the index of its first word plus
    a last entry with the number of words.
    """
    data = _LOWER[np.frombuffer(b" ".join(run) + b" ", dtype=np.uint8)]
    gap = separators[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts
    text_ends = np.cumsum([len(t) + 1 for t in run])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), bounds
    # Sum of byte * base^(position in the word), modulo 2^64.
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    inside = np.flatnonzero(~gap)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(firsts, lengths)
    sums = np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place], firsts)
    return mix(sums + lengths.astype(np.uint64)), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words; with fewer words, the whole sequence as one."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    total = words[: n - size + 1] * _BASE
    for k in range(1, size):
        total = (total ^ (total >> np.uint64(32))) * _BASE + words[k : n - size + 1 + k]
    return mix(total)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order."""
    for _, run in chunks(texts):
        words, bounds = word_hashes(run)
        every = shingle_hashes(words, size) if len(words) >= size else words
        for a, b in zip(bounds[:-1], bounds[1:]):
            found = np.sort(every[a : b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
