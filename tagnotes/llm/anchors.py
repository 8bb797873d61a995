"""Anchors: positions in byte strings that depend only on the bytes around them.

Of the hashes of all ``GRAM``-byte strings inside a window, the least marks an anchor. Two equal
windows therefore have their anchor at the same place, so places that share a long string always
share an anchor, while only a few positions in a hundred become one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 18


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every run of ``width`` values."""
    step = 1
    while step * 2 <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    hashed = (data.astype(np.uint64) + np.uint64(1)) * _BASE
    step = 1
    while step < GRAM:
        power = pow(int(_BASE), step, 1 << 64)
        hashed = hashed[:-step] * np.uint64(power) + hashed[step:]
        step *= 2
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    return hashed


def find_anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the positions and hashes of the anchors of all its strings of ``length`` bytes."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield from _anchors(run, length)
            run, size = [], 0
    yield from _anchors(run, length)


def _anchors(run: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    none = np.empty(0, np.int64), np.empty(0, np.uint64)
    ends = np.cumsum([len(t) for t in run], dtype=np.int64)
    if not len(ends) or ends[-1] < length:
        yield from (none for _ in run)
        return
    hashed = gram_hashes(np.frombuffer(b"".join(run), dtype=np.uint8))
    width = length - GRAM + 1
    least = _sliding(hashed, width, np.minimum)
    for end in ends[:-1]:  # no string runs from one text into the next
        least[max(0, end - length + 1) : end] = 0
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    places = np.flatnonzero(_sliding(padded, width, np.maximum) == hashed)
    cuts = np.searchsorted(places, ends)
    for start, a, b in zip(np.concatenate(([0], ends[:-1])), np.concatenate(([0], cuts[:-1])), cuts):
        yield places[a:b] - start, hashed[places[a:b]]
