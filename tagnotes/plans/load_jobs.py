"""Loads of a vault onto the stored tables, as jobs over a folder of input tables.

Each job takes a Spark session and a folder holding ``note_files``, ``kb_records``, ``kb_tags``,
``kb_record_tags`` and ``load_runs`` as Parquet tables, and returns a DataFrame. Jobs that write
(store versions, rejects, change logs, statistics) write below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.operators.extract import extract_blocks
from tagnotes.operators.history import changed_for_search, search_alerts
from tagnotes.operators.mending import mend_rejects
from tagnotes.operators.merge import (
    classify_changes,
    merge_records,
    merge_tags,
    replace_links,
    touched_tokens,
)
from tagnotes.operators.validate import accepted, judge_blocks
from tagnotes.plans.load import LoadResult, judged_blocks, plan_load, replay, run_load, run_stats, write_once
from tagnotes.schemas import RECORD_COLUMNS
from tagnotes.session import fresh_folder
from tagnotes.sources import tables
from tagnotes.sources.files import decode_documents, filter_files
from tagnotes.sources.store import Store, conform_table, empty_store, write_table
from tagnotes.sources.tables import LoadSettings

FIRST_RUN = 1


def stored(spark: SparkSession, folder: str) -> Store:
    """The stored record, tag and link tables of an input folder."""
    return Store(
        tables.records(spark, folder), tables.tags(spark, folder), tables.record_tags(spark, folder)
    )


def _judged(spark: SparkSession, folder: str, settings: LoadSettings) -> DataFrame:
    """Judged blocks of a load, written once so the text work is not repeated by later steps."""
    out = fresh_folder(spark, "blocks")
    return write_table(judged_blocks(tables.note_files(spark, folder), settings), out)


def _records(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)


def ingest_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole vault with the first configured load's settings onto the stored tables.

    Writes the new store version, the rejects, the change log and one statistics row, and
    returns the merged records.
    """
    settings = tables.load_run(spark, folder, FIRST_RUN)
    result = run_load(stored(spark, folder), tables.note_files(spark, folder), settings,
                      fresh_folder(spark, "ingest"))
    return _records(result.store.records)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the vault into an empty store: records, tags and links from nothing."""
    settings = tables.load_run(spark, folder, FIRST_RUN)
    result = run_load(empty_store(spark), tables.note_files(spark, folder), settings,
                      fresh_folder(spark, "initial"))
    return _records(result.store.records)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the files changed since the previous run, onto the stored tables.

    The window is (previous run time, this run time]; a file whose time stamp lies at or before
    the previous run is not read even when it arrived later. The window is written next to the
    run's outputs.
    """
    runs = {s.run_id: s for s in tables.load_runs(spark, folder)}
    settings, previous = runs[2], runs[1]
    files = tables.note_files(spark, folder)
    window = (F.col("modification_time") > previous.run_ts()) & (
        F.col("modification_time") <= settings.run_ts()
    )
    run_folder = fresh_folder(spark, "incremental")
    spark.range(1).select(
        previous.run_ts().alias("window_start"), settings.run_ts().alias("window_end")
    ).write.parquet(f"{run_folder}/window")
    result = run_load(stored(spark, folder), files.where(window), settings, run_folder)
    return _records(result.store.records)


def replay_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every configured load in run order, each on the store the previous one wrote."""
    store = stored(spark, folder)
    for _, result in replay(store, tables.note_files(spark, folder), tables.load_runs(spark, folder), fresh_folder(spark, "replay")):
        store = result.store
    return _records(store.records)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """A load that is stopped after its records are written and started again in the same run folder.

    The restart reuses every committed table, writes the rest once and publishes the new store
    version only when it is complete; the result equals an uninterrupted load.
    """
    settings = tables.load_run(spark, folder, FIRST_RUN)
    files, store, run_folder = tables.note_files(spark, folder), stored(spark, folder), fresh_folder(spark, "resumable")
    judged = write_once(lambda: judged_blocks(files, settings), f"{run_folder}/blocks", spark)
    write_once(lambda: conform_table(merge_records(store.records, accepted(judged), settings.run_ts(),
                                                   settings.keep_active_when_omitted), "records"),
               f"{run_folder}/records", spark)
    return _records(run_load(store, files, settings, run_folder).store.records)


def load_with_mended(store: Store, files: DataFrame, settings: LoadSettings, run_folder: str) -> LoadResult:
    """A load that also takes rejected entries whose headers can be mended, each at its place in load order.

    The other rejected entries stay in the run's rejects, with the reason that is left.
    """
    spark = files.sparkSession
    blocks = extract_blocks(decode_documents(filter_files(files, settings)), settings.stop_at_next_block)
    judged = write_once(lambda: judge_blocks(blocks), f"{run_folder}/as-written", spark)
    write_once(lambda: mend_rejects(judged, blocks.columns), f"{run_folder}/blocks", spark)
    return run_load(store, files, settings, run_folder)


def mend_rejected_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry that the first load rejects, with its mended values or the reason that is left."""
    settings = tables.load_run(spark, folder, FIRST_RUN)
    result = load_with_mended(stored(spark, folder), tables.note_files(spark, folder), settings, fresh_folder(spark, "mended"))
    left = F.col("reject_reason")
    return result.judged.where(F.col("first_reason").isNotNull()).select(
        "path", "block_pos", F.col("first_reason").alias("reject_reason"), left.alias("left_reason"),
        *[F.when(left.isNull(), F.col(c)).alias(c) for c in ("echo_token", "summary", "tags", "resources", "is_active")])


def saved_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Which records the first load makes appear in or vanish from each logged search."""
    settings, before = tables.load_run(spark, folder, FIRST_RUN), stored(spark, folder)
    after = run_load(before, tables.note_files(spark, folder), settings, fresh_folder(spark, "ingest")).store
    changed = write_table(changed_for_search(before, after), fresh_folder(spark, "changed"))
    return search_alerts(tables.tag_searches(spark, folder), changed)


def _accepted_run1(spark: SparkSession, folder: str):
    settings = tables.load_run(spark, folder, FIRST_RUN)
    return settings, accepted(_judged(spark, folder, settings))


def classify_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The success log of the first load: insert, update or re-dated update per version.

    Written next to the store version of the load.
    """
    _, acc = _accepted_run1(spark, folder)
    changes = classify_changes(acc, tables.records(spark, folder))
    return write_table(changes, fresh_folder(spark, "changes"))


def merge_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records after upserting the first load's accepted versions."""
    settings, acc = _accepted_run1(spark, folder)
    return _records(merge_records(tables.records(spark, folder), acc, settings.run_ts(), False))


def merge_records_keep_active(spark: SparkSession, folder: str) -> DataFrame:
    """As ``merge_records_job``, but an omitted active flag keeps the stored flag."""
    settings, acc = _accepted_run1(spark, folder)
    return _records(merge_records(tables.records(spark, folder), acc, settings.run_ts(), True))


def merge_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tag table after adding every tag name of the first load's accepted versions."""
    _, acc = _accepted_run1(spark, folder)
    return merge_tags(tables.tags(spark, folder), acc)


def replace_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """The link table after the first load replaced the links of every record it touched."""
    settings, acc = _accepted_run1(spark, folder)
    recs = merge_records(tables.records(spark, folder), acc, settings.run_ts(), False)
    tag_table = merge_tags(tables.tags(spark, folder), acc)
    return replace_links(tables.record_tags(spark, folder), recs, touched_tokens(acc), tag_table)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of the first load: files selected and read, blocks found, stored and failed."""
    settings = tables.load_run(spark, folder, FIRST_RUN)
    files = tables.note_files(spark, folder)
    return run_stats(files, settings, _judged(spark, folder, settings))


def load_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the first load changes per id: which fields, and creation time before and after."""
    settings, acc = _accepted_run1(spark, folder)
    before = tables.records(spark, folder)
    after = merge_records(before, acc, settings.run_ts(), False)
    fields = ["summary", "content", "resources", "created_at", "tags_cache", "is_active"]
    b = before.select("id", *[F.col(c).alias(f"b_{c}") for c in fields])
    joined = after.join(b, "id", "left")
    inserted = F.col("b_created_at").isNull()
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "id",
        "echo_token",
        F.when(inserted, "inserted").otherwise("updated").alias("status"),
        F.when(inserted, F.array(*[F.lit(c) for c in fields])).otherwise(changed).alias("changed"),
        F.col("b_created_at").alias("before_created_at"),
        F.col("created_at").alias("after_created_at"),
    ).where(F.size("changed") > 0)


def _digests(records: DataFrame) -> DataFrame:
    """Id and digest of every record, so that two states can be compared without moving their texts."""
    values = F.struct("echo_token", "summary", "content", "resources", F.unix_micros("created_at"), "tags_cache", "is_active")
    return records.select("id", F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256)).alias("digest"))


def tag_growth_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured load, applied in order: records inserted and updated, tags added, links
    after the run, and blocks rejected."""
    store = stored(spark, folder)
    files = tables.note_files(spark, folder)
    root = fresh_folder(spark, "growth")
    rows = None
    for settings, result in replay(store, files, tables.load_runs(spark, folder), root):
        new = result.store
        before = _digests(store.records).withColumnRenamed("digest", "before")
        rec = _digests(new.records).join(before, "id", "left").agg(
            F.count_if(F.col("before").isNull()).alias("inserted"),
            F.count_if(F.col("before") != F.col("digest")).alias("updated"),
        )
        tag_new = new.tags.join(store.tags.select("id"), "id", "left_anti").agg(
            F.count(F.lit(1)).alias("new_tags"))
        links = new.record_tags.agg(F.count(F.lit(1)).alias("links_after"))
        rej = result.rejects.agg(F.count(F.lit(1)).alias("rejected"))
        row = (
            rec.withColumn("_k", F.lit(1))
            .join(tag_new.withColumn("_k", F.lit(1)), "_k")
            .join(links.withColumn("_k", F.lit(1)), "_k")
            .join(rej.withColumn("_k", F.lit(1)), "_k")
            .select(F.lit(settings.run_id).cast("bigint").alias("run_id"),
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("inserted", "updated", "new_tags", "links_after", "rejected")])
        )
        rows = row if rows is None else rows.unionByName(row)
        store = new
    return write_table(rows, f"{root}/growth")


def filter_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files the second configured load reads (its suffix list, hidden names, excluded folders)."""
    settings = tables.load_run(spark, folder, 2)
    return filter_files(tables.note_files(spark, folder), settings).select(
        "path", "modification_time", "length"
    )


__all__ = [
    "ingest_notes", "initial_load", "incremental_ingest", "replay_load_runs",
    "resume_interrupted_load", "classify_changes_job", "merge_records_job",
    "merge_records_keep_active", "merge_tags_job", "replace_links_job", "run_report", "load_diff",
    "tag_growth_per_run", "filter_files_job", "plan_load",
]
