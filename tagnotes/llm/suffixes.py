"""Strings of a minimum length that repeat in a text, by backward extension on its BWT.

The suffixes of the text are sorted, which gives its Burrows-Wheeler transform: the byte in front
of each suffix. A boundary stands between two neighbouring suffixes where their common prefix ends.
Putting the same byte in front of two suffixes makes their common prefix one longer, so all
boundaries for length ``n + 1`` follow from those for ``n`` in one sweep over the transform. The
sweeps go on breadth first until the minimum length is reached: suffixes that no boundary
separates by then begin with the same string of that length.
"""

from __future__ import annotations

import numpy as np

_BITS, _PACKED = 9, 7  # seven symbols of nine bits fit into a sort key


def _ranks(order: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each position by its key, and where in the order a new rank begins."""
    ordered = key[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(len(key), dtype=np.int64)
    rank[order] = np.cumsum(first)
    return rank, first


def sort_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Order of the suffixes by at least their first ``length + 1`` symbols.

    Also gives the boundaries that the last doubling of the sorted length began from, and that
    length, which is at most ``length``.
    """
    n = len(text)
    padded = np.concatenate((text.astype(np.int64), np.zeros(_PACKED, np.int64)))
    key = np.zeros(n, dtype=np.int64)
    for i in range(_PACKED):
        key = (key << _BITS) | padded[i : i + n]
    order = np.argsort(key)
    rank, first = _ranks(order, key)
    depth, known, known_depth = _PACKED, first, _PACKED
    while depth <= length:
        key = rank << 32
        key[: max(0, n - depth)] |= rank[depth:]
        order = np.argsort(key)
        ordered = rank[order]
        known, known_depth = np.concatenate(([True], ordered[1:] != ordered[:-1])), depth
        rank, _ = _ranks(order, key)
        depth *= 2
    return order, known, known_depth


def repeat_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and a class per place in it: equal where the first ``length`` symbols are.

    ``text`` holds symbols from 0 to 511.
    """
    if length < _PACKED:
        raise ValueError(f"length must be at least {_PACKED}")
    order, boundary, depth = sort_suffixes(text, length)
    front = text[order - 1]  # the transform; the text counts as a ring here
    source = np.argsort(front, kind="stable").astype(np.int32)  # where each suffix's tail stands
    led = front[source]
    lead = np.concatenate(([True], led[1:] != led[:-1]))
    for _ in range(depth, length):
        tail = np.cumsum(boundary, dtype=np.int32)[source]
        boundary = lead.copy()
        boundary[1:] |= tail[1:] != tail[:-1]
    return order, np.cumsum(boundary)


def repeated_bytes(pieces: list[bytes], owner: np.ndarray, start: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Runs (piece, from, to) of bytes covered by strings that also begin earlier.

    Piece ``i`` is the part of text number ``owner[i]`` from byte ``start[i]`` on; earlier means a
    smaller text number, or a smaller byte in the same text. Pieces may overlap.
    """
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    # A symbol of its own ends every piece, and a last one closes the ring.
    data = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes + 1) - 1
    data[ends] = 0
    order, classes = repeat_classes(data, length)
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    inside = np.arange(len(data)) - (ends - sizes)[piece]
    fits = inside + length <= sizes[piece]
    kept = fits[order]
    places, classes = order[kept], classes[kept]
    if not len(places):
        return []
    when = (owner[piece[places]] << 40) + start[piece[places]] + inside[places]
    heads = np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1])))
    earliest = np.minimum.reduceat(when, heads)
    again = places[when > np.repeat(earliest, np.diff(np.append(heads, len(places))))]
    change = np.zeros(len(data) + length + 1, dtype=np.int32)
    np.add.at(change, again, 1)
    np.add.at(change, again + length, -1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered)).view(np.int8)))
    firsts, lasts = edges[0::2], edges[1::2]
    owners = piece[firsts]
    return list(zip(owners.tolist(), inside[firsts].tolist(), (inside[firsts] + lasts - firsts).tolist()))
