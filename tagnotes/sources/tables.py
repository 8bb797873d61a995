"""Reading the input tables of a vault: note files, the stored tables, searches and load settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    Large inputs already arrive in many splits and pass through untouched. A small table stored
    as one row group would otherwise run all its text work in a single task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def note_files(spark: SparkSession, folder: str) -> DataFrame:
    """The vault listing: path, modification_time, length and raw content of every file."""
    return spread(read_table(spark, folder, "note_files"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kb_records")


def tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kb_tags").select(
        F.col("id").cast("bigint").alias("id"), "name"
    )


def record_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kb_record_tags").select(
        F.col("record_id").cast("bigint").alias("record_id"),
        F.col("tag_id").cast("bigint").alias("tag_id"),
    )


def tag_searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tag_searches")


@dataclass(frozen=True)
class LoadSettings:
    """Settings of one load."""

    run_id: int
    run_ts_micros: int
    extensions: str = "md,txt"
    exclude_dirs: tuple[str, ...] = ()
    include_hidden: bool = False
    stop_at_next_block: bool = False
    keep_active_when_omitted: bool = False
    # Where in a path the names in exclude_dirs stand: 0 directly under the root, 2 under a shard.
    folder_level: int = 2

    def run_ts(self) -> Column:
        """The run's "now" as a timestamp literal."""
        return F.timestamp_micros(F.lit(self.run_ts_micros))

    def extension_set(self) -> frozenset[str] | None:
        """Parsed extension list; None means every file."""
        raw = self.extensions.strip()
        if raw == "*":
            return None
        return frozenset(e.strip().lower() for e in raw.split(","))


def load_runs(spark: SparkSession, folder: str) -> list[LoadSettings]:
    """All configured loads in run order. The settings table is a handful of rows."""
    rows = (
        read_table(spark, folder, "load_runs")
        .withColumn("run_ts_micros", F.unix_micros("run_ts"))
        .orderBy("run_id")
        .collect()
    )
    return [
        LoadSettings(
            run_id=int(r["run_id"]),
            run_ts_micros=int(r["run_ts_micros"]),
            extensions=r["extensions"],
            exclude_dirs=tuple(r["exclude_dirs"] or ()),
            include_hidden=bool(r["include_hidden"]),
            stop_at_next_block=bool(r["stop_at_next_block"]),
            keep_active_when_omitted=bool(r["keep_active_when_omitted"]),
        )
        for r in rows
    ]


def load_run(spark: SparkSession, folder: str, run_id: int) -> LoadSettings:
    """Settings of one configured load."""
    for s in load_runs(spark, folder):
        if s.run_id == run_id:
            return s
    raise KeyError(f"no load run {run_id}")
