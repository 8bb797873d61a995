"""Dense ranking of keys across the cluster, for surrogate ids.

New ids are the previous maximum plus a key's rank among the new keys in sort order. A window
with ``orderBy`` and no ``partitionBy`` would do this in one task, so the keys are instead range
partitioned and sorted, each partition numbers its rows, and the partitions' row counts give each
partition its offset. The numbered keys are written to a table in the shared checkpoint folder
and read back, because range bounds come from a sample and must not change if a lost partition
is recomputed; writing also runs the numbering exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagnotes.session import fresh_folder

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def rank_rows(keys: DataFrame, order_by: list[str], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based dense row number in ``order_by`` order (keys must be distinct)."""
    spark = keys.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = fresh_folder(spark, "ranks")
    (
        keys.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND((1 << _POS_BITS) - 1))
        .write.parquet(path)
    )
    numbered = spark.read.parquet(path)
    # One row per partition: this window sees at most `parts` rows.
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[c for c in numbered.columns if c not in ("_part", "_pos")],
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(rank_col),
    )


def number_after_max(ranked: DataFrame, table: DataFrame, rank_col: str = "_rank",
                     id_col: str = "id") -> DataFrame:
    """Replace ``rank_col`` by ``id_col`` = greatest id of ``table`` (0 when empty) + rank.

    The maximum is a one-row aggregate joined into the plan, so no separate job reads it.
    """
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_start")).withColumn("_one", F.lit(1))
    return (
        ranked.withColumn("_one", F.lit(1))
        .join(F.broadcast(top), "_one")
        .withColumn(id_col, (F.col("_start") + F.col(rank_col)).cast("bigint"))
        .drop("_one", "_start", rank_col)
    )
