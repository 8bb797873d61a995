"""Join helpers with explicit size checks and skew handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it is known to have at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``limit`` rows.

    Used for dimension-like inputs (the tag table). Above the limit the join stays a shuffle join
    and adaptive execution picks the strategy from runtime sizes.
    """
    return F.broadcast(df) if df.count() <= limit else df


def salt_column(key: Column, buckets: int) -> Column:
    """A bucket number in [0, buckets) spread by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def replicate(df: DataFrame, buckets: int, name: str = "_salt") -> DataFrame:
    """One copy of every row per bucket, for the narrow side of a salted join."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def salt_buckets(df: DataFrame) -> int:
    """Number of salt buckets: the shuffle width, so a hot key is spread over every task."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


# Pairs inside one key group are produced in blocks of about this many members per side.
PAIR_BLOCK = 2048


def pairs_within(df: DataFrame, keys: list[str], id_col: str, block: int = PAIR_BLOCK) -> DataFrame:
    """For every two rows that share ``keys``, the pair ``(a, b)`` of their ids with ``a < b``.

    Rows with equal ids give no pair; an id repeated in a group repeats its pairs.

    A group of ``n`` members has ``n(n-1)/2`` pairs, so a hot group must not land in one task.
    Members are dealt into ``s = ceil(n / block)`` slots by a hash of their id; slot ``i`` of
    one side meets slot ``j`` of the other in its own join key ``(keys, i, j)``, so each task
    produces at most about ``block^2`` pairs and every pair is produced exactly once (in the
    block of its two slots, in the ``a < b`` orientation). Small groups keep one slot, and
    groups of one row, which have no pairs, are dropped before the pairs are joined.
    """
    sizes = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(*keys, F.ceil(F.col("_n") / F.lit(block)).cast("int").alias("_s"))
    )
    slotted = df.select(*keys, id_col).join(sizes, keys).withColumn(
        "_slot", F.pmod(F.xxhash64(F.col(id_col)), F.col("_s")).cast("int")
    )
    every_slot = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = slotted.select(*keys, F.col(id_col).alias("_a"), F.col("_slot").alias("_i"),
                          every_slot.alias("_j"))
    right = slotted.select(*keys, F.col(id_col).alias("_b"), F.col("_slot").alias("_j"),
                           every_slot.alias("_i"))
    return (
        left.join(right, [*keys, "_i", "_j"])
        .where(F.col("_a") < F.col("_b"))
        .select(*keys, F.col("_a").alias("a"), F.col("_b").alias("b"))
    )
