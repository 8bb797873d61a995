"""A bit table that tells most non-members of a large set apart, in bounded memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 29  # the table has at most 2 ** MOST_BITS bits, 64 MB, whatever the size of the set
SPARE = 8  # bits for each member, at least, while the table can grow


class Membership:
    """Says for 64-bit hashes whether they may be in a set; it never denies a member.

    The table grows with the set up to a fixed size. Beyond it a larger set fills the table, and then
    more non-members pass. Use it to spare work before an exact join, never in place of one.
    """

    def __init__(self, members: DataFrame):
        """``members`` has one column of 64-bit hashes, whose low bits must be evenly spread."""
        (name,) = members.columns
        bits = min(MOST_BITS, max(16, (SPARE * members.count()).bit_length()))
        self._mask = (1 << bits) - 1
        words = (
            members.select(F.col(name).bitwiseAND(self._mask).alias("place"))
            .select(F.shiftright("place", 6).alias("w"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("b"))
            .groupBy("w").agg(F.bit_or("b").alias("b")).toArrow()
        )
        table = np.zeros(1 << (bits - 6), dtype=np.int64)
        table[words["w"].to_numpy()] = words["b"].to_numpy()
        self._table = members.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def may_hold(self, hashed: np.ndarray) -> np.ndarray:
        """Whether each of these hashes may be a member."""
        place = hashed.view(np.uint64) & np.uint64(self._mask)
        bits = self._table.value[(place >> np.uint64(6)).astype(np.int64)]
        return (bits >> (place & np.uint64(63))) & np.uint64(1) == 1
