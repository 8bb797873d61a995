"""Reading document tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.operators.ids import rank_rows
from tagnotes.session import fresh_folder
from tagnotes.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The text collection: doc_id, text, lang, source and n_chars."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This runs the work behind ``df`` once, cuts its lineage, and survives the loss of any
    executor, because the files lie in the folder that all machines share.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` on batches, which then gives the memory it no longer uses back to the machine.

    Python workers stay alive for later tasks. What they keep for themselves until then is missing to
    the stage that runs meanwhile.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Give every row a doc_id of its own, and keep the one it came with in the column _given_id.

    The new ids follow the order of the given ones; rows that share one are ordered by a hash of
    their text. Null ids stay null. Ids that are unique already are kept, so only a table with
    repeated ones is numbered, and written once with its numbers.
    """
    rows = docs.withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", F.col("doc_id").cast("long"))
    if not has_repeated_ids(docs):
        return rows
    # The place in the input tells equal rows apart and spreads them over tasks.
    placed = rows.withColumn("_hash", F.xxhash64("text")).withColumn("_place", F.monotonically_increasing_id())
    numbered = rank_rows(placed, ["doc_id", "_hash", "_place"], "_row")
    return numbered.withColumn("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("_row"))).select(*rows.columns)


def has_repeated_ids(docs: DataFrame) -> bool:
    """Whether several rows share a doc_id; null ids do not count."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where(F.col("doc_id").isNotNull())
    return ids.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count() > 0


def with_given_ids(rows: DataFrame) -> DataFrame:
    """Put back the doc_ids that ``with_row_ids`` replaced."""
    return rows.withColumn("doc_id", F.col("_given_id")).drop("_given_id")
