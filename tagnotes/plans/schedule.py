"""Scheduled loads, each continuing from the store version that was published last.

A schedule keeps everything below one root folder: published versions in ``versions``, and for each
run its tables, rejects, changes and statistics in ``runs``. A run is told neither which version is the newest
nor what earlier runs have read. It finds the version itself, and its window of files follows from
the configured run times. Versions that a stopped run left unfinished are passed over.

Each run also keeps the table ``touches``: for every token that a load of the schedule has written,
the last run that did. It is carried from run to run, so no older load is replayed to find records
that nobody edits any more. The table ``states`` has the records that a run has changed, as they are
after it. Together these tables are the history of all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.operators.history import new_states, number_states
from tagnotes.operators.merge import touched_tokens
from tagnotes.operators.validate import REASONS, accepted
from tagnotes.plans.load import LoadResult, attempt_name, committed, judged_blocks, run_load, write_once
from tagnotes.plans.load_jobs import stored
from tagnotes.schemas import RECORD_COLUMNS, RECORDS
from tagnotes.session import fresh_folder
from tagnotes.sources import tables
from tagnotes.sources.store import Store, current_version, publish, read_store, write_store
from tagnotes.sources.tables import LoadSettings

TOUCHES = "echo_token string, last_run_id long"


def window(runs: list[LoadSettings], run: LoadSettings) -> Column:
    """Whether a file belongs to a run: changed after all earlier runs, and not after this one."""
    earlier = [r.run_ts_micros for r in runs if r.run_id < run.run_id]
    changed = F.unix_micros("modification_time")
    inside = changed <= run.run_ts_micros
    return inside & (changed > max(earlier)) if earlier else inside


def start(spark: SparkSession, root: str, store: Store) -> None:
    """Publish the first version of a schedule, unless it has one."""
    if current_version(spark, f"{root}/versions") is None:
        version = f"{root}/versions/{attempt_name()}"
        write_store(store, version)
        publish(spark, version)


def continue_load(spark: SparkSession, root: str, files: DataFrame, runs: list[LoadSettings], run: LoadSettings) -> LoadResult:
    """Load a run's window of files onto the newest complete version and publish the next one.

    A run that was stopped continues with the version it had started from, and repeats no
    committed step. A run that has already published is not done again.
    """
    folder = f"{root}/runs/run-{run.run_id:012d}"
    newest = current_version(spark, f"{root}/versions")
    base = write_once(lambda: spark.createDataFrame([(newest,)], "version string"), f"{folder}/base", spark).first()["version"]
    before = read_store(spark, base)

    def keep_track(judged: DataFrame) -> None:
        write_once(lambda: _touches(spark, root, runs, run, judged), f"{folder}/touches", spark)
        after = spark.read.parquet(committed(spark, f"{folder}/records"))
        write_once(lambda: new_states(before.records, after, touched_tokens(accepted(judged))), f"{folder}/states", spark)

    return run_load(before, files.where(window(runs, run)), run, folder, store_root=f"{root}/versions",
                    before_publishing=keep_track)


def _touches(spark: SparkSession, root: str, runs: list[LoadSettings], run: LoadSettings, judged: DataFrame) -> DataFrame:
    """The last run that touched each token, up to and with this run."""
    now = touched_tokens(accepted(judged)).withColumn("last_run_id", F.lit(run.run_id).cast("long"))
    return last_touches(spark, root, [r for r in runs if r.run_id < run.run_id]).unionByName(now).groupBy("echo_token").agg(
        F.max("last_run_id").alias("last_run_id"))


def last_touches(spark: SparkSession, root: str, runs: list[LoadSettings]) -> DataFrame:
    """Token and last run id of everything that the given runs have touched."""
    for run in reversed(runs):
        done = committed(spark, f"{root}/runs/run-{run.run_id:012d}/touches")
        if done:
            return spark.read.parquet(done)
    return spark.createDataFrame([], TOUCHES)


def history(spark: SparkSession, root: str, runs: list[LoadSettings]) -> DataFrame:
    """Every state of every record with the time it held, up to the last of the given runs that is done."""
    states = None
    for run in runs:
        folder = f"{root}/runs/run-{run.run_id:012d}"
        done = committed(spark, f"{folder}/states")
        if not done:
            break
        if states is None:
            first = spark.read.parquet(committed(spark, f"{folder}/base")).first()["version"]
            states = read_store(spark, first).records.select(
                "*", F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("timestamp").alias("valid_from"))
        states = states.unionByName(spark.read.schema(RECORDS).parquet(done).select(
            "*", F.lit(run.run_id).cast("long").alias("run_id"), run.run_ts().alias("valid_from")))
    if states is None:
        raise ValueError(f"no load of the schedule {root} is done")
    return number_states(states)


def run_all(spark: SparkSession, root: str, store: Store, files: DataFrame, runs: list[LoadSettings]) -> Store:
    """Start a schedule from ``store``, do every run in order and return the last version."""
    start(spark, root, store)
    for run in runs:
        continue_load(spark, root, files, runs, run)
    return read_store(spark, current_version(spark, f"{root}/versions"))


def stale_records(records: DataFrame, touches: DataFrame, runs: list[LoadSettings], last: int) -> DataFrame:
    """Active records that none of the ``last`` latest runs has touched, with the run that last did."""
    recent = sorted((r.run_id for r in runs), reverse=True)[:last]
    return (
        records.where("is_active").join(touches, "echo_token", "left")
        .where(F.col("last_run_id").isNull() | ~F.col("last_run_id").isin(recent))
        .select("id", "echo_token", "summary", "created_at", "last_run_id")
    )


def reject_trend(files: DataFrame, runs: list[LoadSettings]) -> DataFrame:
    """Per run and reject reason: blocks found in the run's window, and how many it rejects.

    Every reason has a row for every run. ``share`` is null for a run that finds no blocks.
    """
    spark = files.sparkSession
    judged = None
    for run in runs:
        mine = judged_blocks(files.where(window(runs, run)), run).select(
            F.lit(run.run_id).cast("long").alias("run_id"), "reject_reason")
        judged = mine if judged is None else judged.unionByName(mine)
    every = spark.createDataFrame([(r.run_id, reason) for r in runs for reason in REASONS], "run_id long, reject_reason string")
    if judged is None:
        return every.selectExpr("*", "0L AS found", "0L AS rejected", "CAST(NULL AS double) AS share")
    counted = judged.groupBy("run_id", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("run_id").agg(F.sum("n").alias("found"))
    return every.join(found, "run_id", "left").join(counted, ["run_id", "reject_reason"], "left").select(
        "run_id", "reject_reason", F.coalesce("found", F.lit(0)).alias("found"), F.coalesce("n", F.lit(0)).alias("rejected"),
        (F.coalesce("n", F.lit(0)) / F.col("found")).alias("share"))


# Jobs over a folder of input tables.

RECENT_RUNS = 3


def continue_published_store(spark: SparkSession, folder: str) -> DataFrame:
    """The records after all configured loads, each continuing from the version published before."""
    store = run_all(spark, fresh_folder(spark, "schedule"), stored(spark, folder), tables.note_files(spark, folder),
                    tables.load_runs(spark, folder))
    return store.records.select(*RECORD_COLUMNS)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past and present state of every record over all configured loads, with the time it held."""
    runs, root = tables.load_runs(spark, folder), fresh_folder(spark, "schedule")
    run_all(spark, root, stored(spark, folder), tables.note_files(spark, folder), runs)
    return history(spark, root, runs)


def stale_active_records(spark: SparkSession, folder: str) -> DataFrame:
    """Active records that none of the last three configured loads has touched."""
    runs, root = tables.load_runs(spark, folder), fresh_folder(spark, "schedule")
    store = run_all(spark, root, stored(spark, folder), tables.note_files(spark, folder), runs)
    return stale_records(store.records, last_touches(spark, root, runs), runs, RECENT_RUNS)


def reject_trend_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """How many blocks each configured load rejects for each reason."""
    return reject_trend(tables.note_files(spark, folder), tables.load_runs(spark, folder))
