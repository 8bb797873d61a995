"""The whole load: from raw files to merged store, change log, rejects and run statistics.

The judged blocks are written once into the run's folder and every later step reads them from
there, so the text work (decode, cut, parse) runs once per load and the later joins start from a
table with lineage cut. The run folder also makes a load restartable: finished steps leave a
complete table that a restart reuses instead of recomputing.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.operators.extract import extract_blocks
from tagnotes.operators.merge import (
    classify_changes,
    merge_records,
    merge_tags,
    replace_links,
    touched_tokens,
)
from tagnotes.operators.validate import accepted, judge_blocks, reject_report
from tagnotes.sources.files import (
    decode_documents,
    excluded_filter,
    filter_files,
    list_tree,
    reads,
    selected_files,
    skipped_files,
    with_content,
)
from tagnotes.sources.store import (
    TABLES,
    Store,
    assemble_version,
    conform,
    conform_table,
    filesystem,
    is_complete,
    path_exists,
    publish,
    read_store,
)
from tagnotes.sources.tables import LoadSettings


def judged_blocks(files: DataFrame, settings: LoadSettings) -> DataFrame:
    """Select, decode and cut the files, then judge every block."""
    docs = decode_documents(filter_files(files, settings))
    return judge_blocks(extract_blocks(docs, settings.stop_at_next_block))


def judged_for_loads(files: DataFrame, loads: list[LoadSettings], folder: str) -> dict[bool, DataFrame]:
    """Judged blocks of all files that any of the loads reads, by ``stop_at_next_block``.

    Loads of the same files differ only in which files they read and where a body ends. So the text
    work runs at most twice, and ``filter_files`` gives each load its blocks.
    """
    judged = {}
    for stop in sorted({s.stop_at_next_block for s in loads}):
        wanted = reduce(Column.__or__, [reads(s) for s in loads if s.stop_at_next_block == stop])
        blocks = judge_blocks(extract_blocks(decode_documents(files.where(wanted)), stop))
        judged[stop] = write_once(lambda: blocks, f"{folder}/blocks-{'short' if stop else 'whole'}", files.sparkSession)
    return judged


def run_stats(files: DataFrame, settings: LoadSettings, judged: DataFrame) -> DataFrame:
    """One row of counters: files selected and read, blocks found, stored and failed.

    ``total_files`` counts files passing the suffix and hidden-name selection, excluded folders
    included; ``processed_files`` those outside excluded folders. Stored blocks count every
    accepted version, so found = updated + failed.
    """
    file_counts = selected_files(files, settings).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(~excluded_filter(settings)).alias("processed_files"),
    ).withColumn("_k", F.lit(1))
    block_counts = judged.agg(
        F.count(F.lit(1)).alias("records_found"),
        F.count_if(F.col("reject_reason").isNull()).alias("records_updated"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("records_failed"),
    ).withColumn("_k", F.lit(1))
    return file_counts.join(block_counts, "_k").select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ("total_files", "processed_files", "records_found", "records_updated", "records_failed")]
    )


@dataclass
class LoadResult:
    """Everything one load produces."""

    store: Store
    judged: DataFrame
    changes: DataFrame
    rejects: DataFrame
    stats: DataFrame


def plan_load(store: Store, files: DataFrame, settings: LoadSettings,
              judged: DataFrame | None = None) -> LoadResult:
    """The load as DataFrames. Id assignment materialises the (small) sets of new keys."""
    if judged is None:
        judged = judged_blocks(files, settings)
    acc = accepted(judged)
    records = merge_records(
        store.records, acc, settings.run_ts(), settings.keep_active_when_omitted
    )
    tags = merge_tags(store.tags, acc)
    links = replace_links(store.record_tags, records, touched_tokens(acc), tags)
    return LoadResult(
        store=conform(Store(records, tags, links)),
        judged=judged,
        changes=classify_changes(acc, store.records),
        rejects=reject_report(judged),
        stats=run_stats(files, settings, judged),
    )


def _attempts(spark: SparkSession, path: str) -> list[str]:
    """Attempt folders under ``path``, oldest name first."""
    fs, root = filesystem(spark, path)
    if not fs.exists(root):
        return []
    return sorted(f"{path}/{st.getPath().getName()}" for st in fs.listStatus(root) if st.isDirectory())


def replay(store: Store, files: DataFrame, loads: list[LoadSettings], folder: str) -> Iterator[tuple[LoadSettings, LoadResult]]:
    """Run loads of the same files one after another, each on the store that the one before wrote."""
    judged = judged_for_loads(files, loads, folder)
    for settings in loads:
        result = run_load(store, files, settings, f"{folder}/run-{settings.run_id:06d}",
                          judged=filter_files(judged[settings.stop_at_next_block], settings))
        yield settings, result
        store = result.store


def load_folder(store: Store, root: str, settings: LoadSettings, run_folder: str) -> tuple[LoadResult, DataFrame]:
    """Load a folder of note files, and tell what became of every file in it.

    Only files that the settings select are opened. The second result has a row for each file below the
    root: path, length, outcome (``read`` or why it was skipped), and its blocks found and stored.
    """
    spark = store.records.sparkSession
    listing = list_tree(spark, root)
    result = run_load(store, with_content(filter_files(listing, settings), root), settings, run_folder, listing=listing)
    blocks = result.judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("found"), F.count_if(F.col("reject_reason").isNull()).alias("stored"))
    log = (
        listing.select("path", "length").join(skipped_files(listing, settings).select("path", "reason"), "path", "left")
        .join(blocks, "path", "left")
        .select("path", "length", F.coalesce("reason", F.lit("read")).alias("outcome"),
                *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("found", "stored")])
    )
    return result, log


def committed(spark: SparkSession, path: str) -> str | None:
    """The attempt folder that holds the committed copy of a table, or None."""
    return next((a for a in _attempts(spark, path) if path_exists(spark, f"{a}/_SUCCESS")), None)


def write_once(df_factory, path: str, spark: SparkSession) -> DataFrame:
    """Return the committed copy of a table under ``path``, writing one only if none exists.

    Each try writes into its own new attempt folder; Spark's ``_SUCCESS`` marker commits it. An
    interrupted try leaves an uncommitted folder that is ignored, never deleted or reused.
    """
    done = committed(spark, path)
    if done:
        return spark.read.parquet(done)
    target = f"{path}/{attempt_name()}"
    df_factory().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def attempt_name() -> str:
    """A new folder name; such names sort by age."""
    return f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_load(store: Store, files: DataFrame, settings: LoadSettings, run_folder: str,
             publish_version: bool = True, store_root: str | None = None,
             before_publishing: Callable[[DataFrame], object] | None = None,
             listing: DataFrame | None = None, judged: DataFrame | None = None) -> LoadResult:
    """Run a load into ``run_folder`` and return its written outputs.

    Layout: ``blocks`` (judged blocks), ``records``, ``tags``, ``record_tags``, ``rejects``,
    ``changes`` and ``stats``, each in committed attempt folders. A step whose table is already
    committed is neither redone nor planned again, so calling this again after an interruption
    finishes the load; with the same ``run_ts`` it gives the same tables (ids are a function of the
    data). Links are built from the written records and tags.

    The three tables form a new store version below ``store_root`` (by default ``store`` in the run
    folder). It becomes visible (``_PUBLISHED``) last, so until then readers keep reading the
    previous version. ``before_publishing`` gets the judged blocks and may write more next to it.
    ``listing`` has the files to count where ``files`` has only those that are worth reading.
    ``judged`` has the load's judged blocks when they are written already.
    """
    spark = files.sparkSession

    def once(name: str, make) -> DataFrame:
        return write_once(make, f"{run_folder}/{name}", spark)

    if judged is None:
        judged = once("blocks", lambda: judged_blocks(files, settings))
    acc = accepted(judged)
    records = once("records", lambda: conform_table(merge_records(
        store.records, acc, settings.run_ts(), settings.keep_active_when_omitted), "records"))
    tags = once("tags", lambda: conform_table(merge_tags(store.tags, acc), "tags"))
    once("record_tags", lambda: conform_table(
        replace_links(store.record_tags, records, touched_tokens(acc), tags), "record_tags"))
    rejects = once("rejects", lambda: reject_report(judged))
    changes = once("changes", lambda: classify_changes(acc, store.records))
    stats = once("stats", lambda: run_stats(files if listing is None else listing, settings, judged))

    root = store_root or f"{run_folder}/store"
    places = {name: committed(spark, f"{run_folder}/{name}") for name in TABLES}
    # Each version carries the run it came from, so a restart finds the one it made.
    made = f"-{hashlib.sha256(places['record_tags'].encode()).hexdigest()[:16]}"
    version = next((v for v in _attempts(spark, root) if v.endswith(made) and is_complete(spark, v)), None)
    if version is None:
        version = f"{root}/{attempt_name()}{made}"
        assemble_version(spark, version, places)
    if before_publishing:
        before_publishing(judged)
    if publish_version and not path_exists(spark, f"{version}/_PUBLISHED"):
        publish(spark, version)
    return LoadResult(read_store(spark, version), judged, changes, rejects, stats)
